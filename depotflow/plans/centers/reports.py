"""Export reports for sorting centers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    least,
    lit,
    row_number,
    struct,
    trunc,
    unix_date,
    zeroifnull,
)

from depotflow.operators.hot_keys import skew_aware_join
from depotflow.operators.lookups import get_partner_centers
from depotflow.session import materialize


def build_monthly_report(reports: DataFrame) -> DataFrame:
    """Aggregate exports, arrivals, office counts and day counts by center and month.

    Includes subtotals and a grand total. Rows are pre-aggregated by center, month and office, with
    days encoded as a bitmask, so far fewer rows are replicated across the four grouping sets.
    """
    month = trunc("dt_date", "month").alias("month")
    aggregations = [
        _sum_or_zero("qty_export"),
        _sum_or_zero("qty_arrived"),
        bit_or("days").alias("days"),
    ]
    office_totals = (
        reports.withColumn("days", expr("shiftleft(1L, day(dt_date))"))
        .groupBy("wh_id", month, "office_id")
        .agg(*aggregations)
    )
    grouping_sets_expr = """
        stack(
            4,
            'warehouse_month', wh_id, month,
            'warehouse', wh_id, null,
            'month', null, month,
            'total', null, null
        ) as (grain, wh_id, month_start)
    """
    group_keys = ["grain", "wh_id", "month_start"]
    # Emit each row twice per grouping set: once to aggregate by month and once to count offices.
    month_office_expr = """
        stack(
            2,
            month, null, days, qty_export, qty_arrived,
            null, office_id, 0L, 0L, 0L
        ) as (month, office_id, days, qty_export, qty_arrived)
    """
    return (
        office_totals.selectExpr(grouping_sets_expr, "* except (wh_id)")
        .selectExpr(*group_keys, month_office_expr)
        .groupBy(*group_keys, "month", "office_id")
        .agg(*aggregations)
        .groupBy(*group_keys)
        .agg(
            _sum_or_zero("qty_export", "total_qty_export"),
            _sum_or_zero("qty_arrived", "total_qty_arrived"),
            count("office_id").alias("n_offices"),
            F.sum(bit_count("days")).alias("n_days"),
        )
    )


def rank_weekly_top_centers(
    reports: DataFrame, warehouse_names: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's top centers by exports, with their previous-week totals and ranks.

    No single task ranks all centers for a week. The top N are selected with a limit that Spark
    applies before the shuffle, and previous ranks are computed by counting higher-ranked centers.
    """
    week_start = trunc("dt_date", "week").alias("week_start")
    totals = materialize(
        reports.groupBy(week_start, "wh_id").agg(_sum_or_zero("qty_export", "total"))
    )
    rank = row_number().over(
        Window.partitionBy("week_start").orderBy(desc("total"), "wh_id")
    )
    previous_totals = totals.selectExpr(
        "week_start + 7 week_start", "wh_id", "total previous_total"
    )
    top_centers = materialize(
        totals.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(previous_totals, ["week_start", "wh_id"], "left")
    )
    name_lookup = warehouse_names.groupBy("wh_id").agg(F.min("wh_name").alias("name"))
    return (
        top_centers.join(
            _compute_previous_ranks(top_centers, previous_totals),
            ["week_start", "wh_id"],
            "left",
        )
        .join(name_lookup, "wh_id", "left")
        .selectExpr(
            "week_start",
            "place",
            "wh_id",
            "nvl(name, '') as wh_name",
            "total as total_qty_export",
            "previous_total",
            "previous_place",
        )
    )


def compute_backlog(reports: DataFrame) -> DataFrame:
    """Compute each center's daily backlog of items that have arrived but are not yet exported.

    A balance floored at 0 equals the cumulative sum minus its running minimum (capped at 0),
    so no iteration over days is needed. Each window partition holds one row per day.
    """
    daily_window = Window.partitionBy("wh_id").orderBy("day_no")
    balance = F.sum(col("arrived") - col("exported")).over(daily_window)
    running_min = least(F.min("balance").over(daily_window), lit(0))
    return (
        reports.groupBy("wh_id", "dt_date")
        .agg(
            _sum_or_zero("qty_arrived", "arrived"),
            _sum_or_zero("qty_export", "exported"),
        )
        .withColumn("day_no", unix_date("dt_date"))
        .withColumn("balance", balance)
        .withColumn("backlog", col("balance") - running_min)
        .withColumn(
            "exported_7d", F.sum("exported").over(daily_window.rangeBetween(-6, 0))
        )
        .drop("day_no", "balance")
    )


def compute_exports_per_employee(
    reports: DataFrame, staff: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compute each partner center's exports per employee per reported day."""
    employee_counts = staff.groupBy("wh_id").agg(
        count_distinct("employee_id").alias("n_employees")
    )
    export_totals = reports.groupBy("wh_id").agg(
        count_distinct("dt_date").alias("n_days"),
        _sum_or_zero("qty_export", "total_qty_export"),
    )
    rate_expr = (
        "try_divide(total_qty_export, n_employees * n_days) as export_per_employee_day"
    )
    return (
        get_partner_centers(warehouses)
        .join(employee_counts, "wh_id", "left")
        .join(export_totals, "wh_id", "left")
        .fillna(0)
        .selectExpr("*", rate_expr)
    )


def _sum_or_zero(column: str, alias: str | None = None) -> Column:
    return zeroifnull(F.sum(column)).alias(alias or column)


def _compute_previous_ranks(
    top_centers: DataFrame, previous_totals: DataFrame
) -> DataFrame:
    """Compute each top center's previous-week rank by counting centers ranked at or above it."""
    top_centers_by_week = (
        top_centers.filter("previous_total is not null")
        .groupBy("week_start")
        .agg(collect_list(struct("wh_id", "previous_total")).alias("leaders"))
    )
    rank_condition = "(leader.previous_total, wh_id) <= (previous_total, leader.wh_id)"
    return (
        skew_aware_join(previous_totals, top_centers_by_week, ["week_start"], "inner")
        .selectExpr(
            "week_start", f"inline(filter(leaders, leader -> {rank_condition}))"
        )
        .groupBy("week_start", "wh_id")
        .agg(count("*").cast("int").alias("previous_place"))
    )
