"""Day-of-week seasonality model for each center, used for forecasting and outlier detection.

Reports contain spikes, zeros and corrections, so the model uses medians. Each center has few
observations per weekday, so its estimates are shrunk toward the weekly pattern of all centers.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    median,
    sqrt,
    struct,
    weekday,
    when,
)

from depotflow.functions.times import DAY
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.schemas import QUANTITY_COLUMNS
from depotflow.session import materialize, materialize_with_metric
from depotflow.sources.tables import Table

logger = logging.getLogger(__name__)

# `normal` holds expected values by weekday, from Monday; `spread` is the typical relative deviation.
WEEKDAY_MODEL_SCHEMA = """
    wh_id bigint, office_id bigint, metric string, normal array<double>, spread double, mean double
"""

OUTLIER_THRESHOLD = 6.0

# Prior weight of the global weekly pattern, as an equivalent number of observations per weekday.
_PATTERN_WEIGHT = 12

# Converts median absolute deviation to standard deviation, assuming normally distributed noise.
_MAD_TO_STDDEV = 1.4826

_OFFICE_KEYS = ["wh_id", "office_id"]
_SERIES_KEYS = [*_OFFICE_KEYS, "metric"]


def build_daily_series(reports: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one `total` per center, day and metric, summed across offices with nulls as 0."""
    return (
        reports.groupBy("wh_id", "dt_date")
        .agg(*(expr(f"nvl(sum({name}), 0) as {name}") for name in metrics))
        .unpivot(["wh_id", "dt_date"], list(metrics), "metric", "total")
        .withColumn("office_id", lit(None).cast("bigint"))
    )


def build_office_series(reports: DataFrame) -> DataFrame:
    """Return one `total` per center, office, day and metric, taking the maximum to deduplicate."""
    return (
        reports.groupBy(*_OFFICE_KEYS, "dt_date")
        .agg(*(F.max(name).alias(name) for name in QUANTITY_COLUMNS))
        .unpivot([*_OFFICE_KEYS, "dt_date"], list(QUANTITY_COLUMNS), "metric", "total")
        .filter("total is not null")
    )


def fit_weekday_model(series: DataFrame) -> DataFrame:
    """Fit the model and return one `WEEKDAY_MODEL_SCHEMA` row per center, office and metric."""
    weekday_medians = materialize(_compute_weekday_medians(series))
    seasonal_factors = (
        weekday_medians.filter("level > 0")
        .groupBy("metric", "weekday")
        .agg(expr("avg(greatest(own, 0) / level) as factor"))
        .groupBy("metric")
        .agg(expr("map_from_entries(collect_list((weekday, factor))) as pattern"))
    )
    observed_term = "nvl(seen[day].n_days * seen[day].own, 0)"
    prior_term = f"{_PATTERN_WEIGHT} * level * nvl(pattern[day], 1)"
    weighted_mean = f"({observed_term} + {prior_term}) / (nvl(seen[day].n_days, 0) + {_PATTERN_WEIGHT})"
    return (
        weekday_medians.groupBy(*_SERIES_KEYS, "level", "spread", "mean")
        .agg(expr("map_from_entries(collect_list((weekday, (n_days, own)))) as seen"))
        # Safe to broadcast: there is only one row per metric.
        .join(broadcast(seasonal_factors), "metric", "left")
        .selectExpr(
            *_SERIES_KEYS,
            f"transform(sequence(0, 6), day -> greatest({weighted_mean}, 0)) as normal",
            f"{_MAD_TO_STDDEV} * spread as spread",
            "mean",
        )
    )


def with_expected_totals(series: DataFrame, model: DataFrame) -> DataFrame:
    """Add the model columns and `expected` total, dropping series that are not in the model."""
    joined = series.join(model, ["wh_id", "metric"])
    return joined.selectExpr("*", "normal[weekday(dt_date)] as expected")


def backtest_export_forecast(
    reports: DataFrame, start_date: date, model_table: Table
) -> DataFrame:
    """Train on data before `start_date`, save the model, and forecast one week from that date.

    Each row includes the `actual` total and a `baseline`, the center's mean over the training
    period. Logs the mean absolute error of both the forecast and the baseline.
    """
    series = build_daily_series(reports, ["qty_export"])
    model_table.replace(fit_weekday_model(series.filter(col("dt_date") < start_date)))
    holdout = series.filter(col("dt_date").between(start_date, start_date + 6 * DAY))
    forecasts, errors = materialize_with_metric(
        with_expected_totals(holdout, model_table.read()).selectExpr(
            "wh_id",
            "dt_date",
            "total as actual",
            "mean as baseline",
            "expected as forecast",
        ),
        expr("array(avg(abs(forecast - actual)), avg(abs(baseline - actual)))"),
    )
    logger.info("mean absolute error: forecast %s, baseline %s", *errors)
    return forecasts


def compute_outlier_scores(
    reports: DataFrame, incomplete_date: date, model_table: Table
) -> DataFrame:
    """Score each report by the quantity that deviates most from its office's expected value.

    `score` is an absolute robust z-score, with the scale floored at Poisson counting noise. A small
    relative change at a large office and a single item at a small office therefore both score low.
    Null quantities are ignored, and a report with only nulls scores 0. `is_open_day` flags reports
    on or after `incomplete_date`, whose counts may still be partial.
    """
    model_table.replace(fit_weekday_model(build_office_series(reports)))
    office_key = struct(*_OFFICE_KEYS).alias("office")
    params_by_metric = expr(
        "map_from_entries(collect_list((metric, (normal, spread)))) as usual"
    )
    office_models = materialize(
        model_table.read().groupBy(office_key).agg(params_by_metric)
    )

    def score_metric(metric: str) -> Column:
        params = col("usual")[metric]
        expected = params["normal"][weekday("dt_date")]
        stddev = greatest(params["spread"] * expected, sqrt(expected + 1))
        return struct(
            (F.abs(col(metric) - expected) / stddev).alias("score"),
            when(isnotnull(metric), metric).alias("metric"),
            col(metric).alias("observed"),
            expected.alias("expected"),
        )

    return (
        skew_aware_join(reports.select("*", office_key), office_models, ["office"])
        .withColumn("worst", greatest(*map(score_metric, QUANTITY_COLUMNS)))
        .select(*_OFFICE_KEYS, "dt_date", "dt_load", "worst.*")
        .fillna({"score": 0.0})
        .withColumn("is_outlier", col("score") > OUTLIER_THRESHOLD)
        .withColumn("is_open_day", col("dt_date") >= incomplete_date)
    )


def _compute_weekday_medians(series: DataFrame) -> DataFrame:
    """Compute each series' weekday medians (`own`) and its overall `level`, `spread` and `mean`.

    A series has at most one value per day, so window partitions stay small.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)
    series_stats = {
        "level": avg("own").over(series_window),
        "spread": expr("median(abs(total - own) / greatest(own, 1))").over(
            series_window
        ),
        "mean": avg("total").over(series_window),
    }
    return (
        series.withColumn("weekday", weekday("dt_date"))
        .repartition(*_SERIES_KEYS)
        .withColumn(
            "own", median("total").over(Window.partitionBy(*_SERIES_KEYS, "weekday"))
        )
        .withColumns(series_stats)
        .groupBy(*_SERIES_KEYS, "weekday", "own", *series_stats)
        .agg(count("*").alias("n_days"))
    )
