"""Approximate state log metrics computed from bounded-size sketches."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
    unix_date,
    zeroifnull,
)

from depotflow.functions.sketches import estimate_distinct_count, build_distinct_sketch
from depotflow.functions.times import MILLISECOND, elapsed
from depotflow.operators.lookups import get_item_products
from depotflow.session import materialize_with_metric
from depotflow.sources.tables import Days

ITEM_SKETCHES_SCHEMA = "wh_id bigint, dt_date date, n_rows bigint, items binary"

# Target maximum latency between a state change and its arrival in the log.
LAG_TARGET = timedelta(minutes=1)

# The relative rank error of a quantile is at most about 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def build_item_sketches(log: DataFrame) -> DataFrame:
    """Return the row count and a distinct-count sketch (`items`) per warehouse and day."""
    return log.groupBy("wh_id", to_date("dt").alias("dt_date")).agg(
        count("*").alias("n_rows"), build_distinct_sketch("shk_id").alias("items")
    )


def estimate_active_items(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct item counts per warehouse."""
    rolling_window = (
        Window.partitionBy("wh_id").orderBy(unix_date("dt_date")).rangeBetween(-6, 0)
    )
    return sketches.withColumn(
        "week", hll_union_agg("items").over(rolling_window)
    ).select(
        "wh_id",
        "dt_date",
        "n_rows",
        estimate_distinct_count(col("items")).alias("items_1d"),
        estimate_distinct_count(col("week")).alias("items_7d"),
    )


def estimate_active_items_in_range(sketches: DataFrame, date_range: Days) -> DataFrame:
    """Estimate the distinct item count per warehouse over the given date range."""
    n_items = estimate_distinct_count(hll_union_agg("items")).alias("n_items")
    return sketches.filter(date_range.cover("dt_date")).groupBy("wh_id").agg(n_items)


def estimate_load_lag_quantiles(log: DataFrame) -> DataFrame:
    """Estimate scan-to-load lag quantiles per warehouse and count rows exceeding `LAG_TARGET`."""
    quantiles = percentile_approx("lag_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        log.withColumn("lag_ms", elapsed(col("dt"), col("dt_load"), MILLISECOND))
        .groupBy("wh_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("lag_ms") > LAG_TARGET // MILLISECOND).alias("n_over_minute"),
            quantiles.alias("ms"),
        )
        .selectExpr(
            "* except (ms)", "ms[0] as p50_ms", "ms[1] as p95_ms", "ms[2] as p99_ms"
        )
    )


def find_frequent_products(
    log: DataFrame, products: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return products that account for at least `min_share` of the log rows with a known product.

    Rows are pre-aggregated by item before the lookup join, which also avoids skew from hot barcodes.
    The remaining aggregation is too small to benefit from a sketch, so the counts are exact.
    """
    product_counts, n_total = materialize_with_metric(
        log.groupBy("shk_id")
        .count()
        .join(get_item_products(products), "shk_id")
        .groupBy("nm_id")
        .agg(F.sum("count").alias("n_rows_estimate")),
        zeroifnull(F.sum("n_rows_estimate")),
    )
    frequent_products = product_counts.filter(
        col("n_rows_estimate") >= min_share * n_total
    )
    return frequent_products.withColumn("n_total", lit(n_total).cast("bigint"))
