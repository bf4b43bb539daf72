"""Data quality metrics for the sorting centres' daily reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lead,
    least,
    lit,
    struct,
    unix_date,
)

from depotflow.functions.sketches import estimate_distinct_count, build_distinct_sketch
from depotflow.functions.times import interval
from depotflow.operators.quantiles import compute_exact_statistics
from depotflow.schemas import QUANTITY_COLUMNS
from depotflow.session import Steps
from depotflow.sources.tables import Table

# Map each quality table column to the report column it is computed from.
DISTINCT_COUNT_METRICS = {"wh_ids": "wh_id", "office_id": "office_id"}
LOW_COUNT_METRICS = {
    "export_0": "qty_export",
    "arrived_0": "qty_arrived",
    "sort_0": "qty_sort",
    "third_party_shipment_0": "qty_third_party_shipment",
    "received_shks_0": "received_shks_qty",
}
DAILY_QUALITY_SCHEMA = """
    dt_date date, wh_ids bigint, office_id bigint, export_0 bigint, arrived_0 bigint, sort_0 bigint,
    third_party_shipment_0 bigint, received_shks_0 bigint
"""

# A report is late if it misses the next morning's mart load.
REPORT_DEADLINE = timedelta(days=1, hours=6, minutes=15)


def is_non_positive(column: str) -> Column:
    """Check whether a quantity is zero or negative, which is unexpected for an active centre."""
    return col(column) < 1


def open_quality_table(spark: SparkSession, path: str) -> Table:
    """Open the table that stores `compute_daily_metrics` output, sorted by date."""
    return Table(spark, path, DAILY_QUALITY_SCHEMA, sort_by=["dt_date"])


def compute_daily_metrics(reports: DataFrame) -> DataFrame:
    """Count distinct warehouses and offices, and each quantity's non-positive values, per day."""
    return reports.groupBy("dt_date").agg(
        *(
            count_distinct(column).alias(name)
            for name, column in DISTINCT_COUNT_METRICS.items()
        ),
        *(
            count_if(is_non_positive(column)).alias(name)
            for name, column in LOW_COUNT_METRICS.items()
        ),
    )


def create_quality_table(reports: DataFrame, table: Table) -> DataFrame:
    """Create the quality table, which must not exist yet, and return its rows, latest day first."""
    table.create(table.in_ranges(compute_daily_metrics(reports)))
    return table.read().orderBy(desc("dt_date"))


def refresh_quality_table(reports: DataFrame, table: Table, state_path: str) -> int:
    """Recompute only the days whose reports changed, and return the table's row count.

    `state_path` stores each day's report count and latest load time for change detection.
    """
    state_table = Table(
        table.spark, state_path, "dt_date date, n_rows bigint, last_load timestamp_ntz"
    )
    with Steps() as steps:
        agg_exprs = count("*").alias("n_rows"), F.max("dt_load").alias("last_load")
        current_state = steps.store(reports.groupBy("dt_date").agg(*agg_exprs))
        unchanged = table.read().join(
            current_state.intersect(state_table.read()), "dt_date", "semi"
        )
        changed_dates = [
            row.dt_date
            for row in current_state.join(unchanged, "dt_date", "anti").collect()
        ]
        recomputed = compute_daily_metrics(
            reports.filter(col("dt_date").isin(changed_dates))
        )
        n_days = table.replace(table.in_ranges(unchanged.unionByName(recomputed)))
        state_table.replace(current_state)
    return n_days


def estimate_distinct_counts(reports: DataFrame) -> DataFrame:
    """Return daily row counts and sketch-based estimates of distinct warehouses and offices."""
    estimates = [
        estimate_distinct_count(build_distinct_sketch(column)).alias(name)
        for name, column in DISTINCT_COUNT_METRICS.items()
    ]
    return reports.groupBy("dt_date").agg(count("*").alias("n_rows"), *estimates)


def compute_warehouse_scores(reports: DataFrame) -> DataFrame:
    """Return each centre's failures per check, duplicate count and share of rows passing all checks."""
    quantities = array(*QUANTITY_COLUMNS)
    deadline = col("dt_date").cast("timestamp_ntz") + interval(REPORT_DEADLINE)
    violations = {
        "n_incomplete": expr(
            " or ".join(f"{c} is null" for c in ("office_id", *QUANTITY_COLUMNS))
        ),
        "n_negative": least(*QUANTITY_COLUMNS, lit(0)) < 0,
        "n_all_zero": quantities == lit([0] * len(QUANTITY_COLUMNS)),
        "n_late": col("dt_load") > deadline,
    }
    return (
        reports.groupBy(*reports.columns)
        .agg(count("*").alias("copies"))
        .withColumns(violations)
        .groupBy("wh_id")
        .agg(
            expr("sum(copies) as n_rows"),
            *(expr(f"sum(if({name}, copies, 0)) as {name}") for name in violations),
            expr("sum(copies - 1) as n_repeats"),
            expr(
                f"sum(if({' or '.join(violations)}, 0, copies)) / sum(copies) as clean_share"
            ),
        )
    )


def profile_columns(reports: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts, min, max, mean and median per day and numeric column."""
    unpivoted = reports.unpivot(
        "dt_date", ["wh_id", "office_id", *QUANTITY_COLUMNS], "column_name", "value"
    )
    return compute_exact_statistics(
        unpivoted, ["dt_date", "column_name"], "value", [50], merge_equal=True
    ).selectExpr(
        "dt_date",
        "column_name",
        "n_rows",
        "n_rows - n_values as n_null",
        "n_distinct",
        "min_value",
        "max_value",
        "mean_value",
        "p50 as median_value",
    )


def find_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find date ranges with no report between each centre's first date and the table's last."""
    next_report_date = lead("dt_date").over(
        Window.partitionBy("wh_id").orderBy("dt_date")
    )
    max_date = reports.agg(F.max("dt_date")).scalar()
    return (
        reports.select("wh_id", "dt_date")
        .distinct()
        .withColumns({"next_report": next_report_date, "final_day": max_date})
        .selectExpr(
            "wh_id",
            "dt_date + 1 as first_day",
            "nvl(next_report - 1, final_day) as last_day",
            "date_diff(last_day, dt_date) as n_days",
            "next_report is null as still_silent",
        )
        .filter("n_days > 0")
    )


def compute_low_share_alerts(
    reports: DataFrame, baseline_days: int = 14, factor: int = 2
) -> DataFrame:
    """Flag days when a quantity's share of non-positive values exceeds `factor` times its baseline."""

    def build_counts_struct(column: str) -> Column:
        n_low = count_if(is_non_positive(column)).alias("n_low")
        return struct(count(column).alias("n_values"), n_low).alias(column)

    metric_window = Window.partitionBy("metric").orderBy(unix_date("dt_date"))
    baseline_window = metric_window.rangeBetween(-baseline_days, -1)
    # Cross-multiply as decimals so that the shares are compared exactly.
    exceeds_threshold = f"n_low * usual_values::decimal(19) > {factor} * usual_low * n_values::decimal(19)"
    return (
        reports.groupBy("dt_date")
        .agg(*map(build_counts_struct, QUANTITY_COLUMNS))
        .unpivot("dt_date", list(QUANTITY_COLUMNS), "metric", "counts")
        .select("dt_date", "metric", "counts.*")
        .withColumn("usual_low", F.sum("n_low").over(baseline_window))
        .withColumn("usual_values", F.sum("n_values").over(baseline_window))
        .selectExpr(
            "* except (usual_low, usual_values)",
            "try_divide(n_low, n_values) as low_share",
            "try_divide(usual_low, usual_values) as baseline_share",
            f"nvl({exceeds_threshold}, false) as alert",
        )
    )
