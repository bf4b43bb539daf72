"""Read-only mart audits: load history, latest changes, and drift from the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_agg, col, count, count_distinct, lit, to_date

from depotflow.functions.times import timestamp_literal
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.operators.latest import latest_per_key, get_max_timestamp
from depotflow.plans.mart.loading import (
    MART_KEY,
    MART_RECENCY_COLUMNS,
    aggregate_daily_exports,
)


def summarize_load_history(versions: DataFrame) -> DataFrame:
    """Summarize each load's row count and date range, and flag reruns and schedule gaps.

    `ran_again` is true if the next load ran on the same day. `n_days_skipped` counts the days
    with no load between this load and the next.
    """
    loads = versions.groupBy("dt_load").agg(
        count("*").alias("n_rows"),
        count_distinct("wh_id").alias("n_warehouses"),
        F.min("dt_date").alias("first_day"),
        F.max("dt_date").alias("last_day"),
    )
    # Only the date of the next load matters, so an array of each day's last load time is enough.
    last_load_per_day = versions.groupBy(to_date("dt_load")).agg(
        F.max("dt_load").alias("day_end")
    )
    next_load = "array_min(filter(day_ends, day_end -> day_end > dt_load))"
    days_to_next = f"date_diff(date({next_load}), date(dt_load))"
    return loads.withColumn(
        "day_ends", last_load_per_day.agg(array_agg("day_end")).scalar()
    ).selectExpr(
        *loads.columns,
        f"{days_to_next} <=> 0 as ran_again",
        f"greatest({days_to_next} - 1, 0) as n_days_skipped",
    )


def get_latest_load_changes(versions: DataFrame) -> DataFrame:
    """Return the latest load's rows, each with the `previous_total` it replaced, if any."""
    is_latest_load = col("dt_load") == timestamp_literal(get_max_timestamp(versions))
    latest_load = versions.filter(is_latest_load).drop("dt_load")
    # A load covers only the last few days, so most of the mart can be filtered out.
    min_date = latest_load.agg(F.min("dt_date")).scalar()
    earlier_loads = versions.filter(~is_latest_load & (col("dt_date") >= min_date))
    previous_versions = latest_per_key(earlier_loads, MART_KEY, MART_RECENCY_COLUMNS)
    previous_totals = previous_versions.selectExpr(
        *MART_KEY, "total_qty_export as previous_total"
    )
    return skew_aware_join(latest_load, previous_totals, MART_KEY)


def detect_drift(versions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the keys where the mart and its source differ, within their overlapping date range."""
    min_date = F.min("dt_date")
    max_date = F.max("dt_date")
    date_ranges = reports.agg(min_date, max_date).union(
        versions.agg(min_date, max_date)
    )
    in_overlap = lit(True)
    for start, end in date_ranges.collect():
        in_overlap &= col("dt_date").between(lit(start), lit(end))
    source_totals = aggregate_daily_exports(reports.filter(in_overlap)).toDF(
        *MART_KEY, "source_total"
    )
    mart = latest_per_key(versions.filter(in_overlap), MART_KEY, MART_RECENCY_COLUMNS)
    finding = """
        case
            when mart_total is null then 'missing_in_mart'
            when source_total is null then 'missing_in_source'
            when source_total != mart_total then 'different'
        end as finding
    """
    mart_totals = mart.selectExpr(*MART_KEY, "total_qty_export as mart_total")
    return (
        source_totals.join(mart_totals, list(MART_KEY), "full")
        .selectExpr(
            "*", "nvl(source_total, 0) - nvl(mart_total, 0) as difference", finding
        )
        .filter("finding is not null")
    )
