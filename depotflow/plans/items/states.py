"""Current item states and state history."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    row_number,
    struct,
    to_date,
)

from depotflow.functions.times import HOUR, elapsed, timestamp_literal
from depotflow.operators.latest import latest_per_key
from depotflow.operators.lookups import get_partner_centers
from depotflow.operators.sliced_window import SlicedWindow
from depotflow.schemas import DISPATCHED, HANDED_OVER, LOST, STATE_LOG_SCHEMA
from depotflow.session import materialize
from depotflow.sources.keyed_tables import KeyedTable

# Scan time determines an item's latest row; the other columns are only tie-breakers.
ITEM_RECENCY_COLUMNS = ("dt", "dt_load", "is_deleted", "state_id", "wh_id")

FINAL_STATES = (HANDED_OVER, LOST)

CURRENT_STATES_SCHEMA = "shk_id bigint, state_id string, wh_id bigint, dt timestamp_ntz"
STATE_HISTORY_SCHEMA = """
    shk_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, state_id string, wh_id bigint,
    n_scans bigint
"""


def get_latest_rows(log: DataFrame) -> DataFrame:
    """Return the latest row for each item, including tombstones."""
    return latest_per_key(log, ["shk_id"], ITEM_RECENCY_COLUMNS)


def get_current_states(log: DataFrame) -> DataFrame:
    """Return the current state and warehouse of each non-deleted item."""
    return (
        get_latest_rows(log)
        .filter("is_deleted = 0")
        .select("shk_id", "state_id", "wh_id", "dt")
    )


def open_item_states(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of latest rows. It keeps tombstones so a stale row cannot undo a delete."""
    return KeyedTable(spark, path, STATE_LOG_SCHEMA, ["shk_id"], ITEM_RECENCY_COLUMNS)


def merge_increment(state_table: KeyedTable, increment: DataFrame) -> DataFrame:
    """Idempotently upsert new log rows into the state table.

    Returns each item in the increment with its `change_type` and its latest row after the merge.
    """

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select("shk_id", struct(*ITEM_RECENCY_COLUMNS).alias(alias))

    change_type = """
        case
            when not is_newer then 'none'
            when old.is_deleted = 0 then if(new.is_deleted = 0, 'update', 'delete')
            else if(new.is_deleted = 0, 'insert', 'none')
        end as change_type
    """
    merged = materialize(
        pack_as_struct(get_latest_rows(increment), "new")
        .join(pack_as_struct(state_table.read(), "old"), "shk_id", "left")
        .selectExpr("*", "old is null or new > old as is_newer")
        .selectExpr(
            "shk_id", "is_newer", change_type, "if(is_newer, new, old) as latest"
        )
        .select("shk_id", "is_newer", "change_type", "latest.*")
    )
    state_table.merge(merged.filter("is_newer"))
    return merged.select("shk_id", "change_type", "state_id", "wh_id", "dt")


def build_state_history(log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each item's state and warehouse; a delete closes a period."""
    window = SlicedWindow(log.select("shk_id", *ITEM_RECENCY_COLUMNS), ["shk_id"])
    intervals = (
        window.with_next()
        # Deduplicate rows with the same `dt`, keeping the last.
        .filter("is_deleted = 0 and dt is distinct from next.dt").selectExpr(
            "*", "dt as valid_from", "next.dt as valid_to", "1L as n_scans"
        )
    )
    periods = _merge_adjacent_intervals(intervals, ["shk_id", "slice_no"])
    if window.is_cut is None:
        return periods.drop("is_outer")

    # Only the first and last periods of a slice can extend into an adjacent slice.
    is_slice_boundary = window.is_cut & col("is_outer")
    periods = materialize(
        periods.withColumn("may_go_on", is_slice_boundary).drop("is_outer")
    )
    merged = _merge_adjacent_intervals(periods.filter("may_go_on"), ["shk_id"]).drop(
        "is_outer"
    )
    return periods.filter("not may_go_on").drop("may_go_on").unionByName(merged)


def compute_daily_stock(log: DataFrame) -> DataFrame:
    """Compute end-of-day stock per warehouse for each date present in the log.

    To avoid exploding items into one row per day, each in-stock interval emits +1 at its start and
    -1 at its end, and stock is the running sum. Window partitions hold at most one row per day.
    """
    with_date = log.withColumn("dt_date", to_date("dt"))
    by_item = Window.partitionBy("shk_id").orderBy("dt_date")
    by_warehouse = Window.partitionBy("wh_id").orderBy("since")
    calendar = (
        with_date.select("dt_date").distinct().agg(collect_list("dt_date")).scalar()
    )
    days_covered = (
        "filter(calendar, day -> day >= since and (until is null or day < until))"
    )
    return (
        latest_per_key(with_date, ["shk_id", "dt_date"], ITEM_RECENCY_COLUMNS)
        .withColumn("until", lead("dt_date").over(by_item))
        .filter((col("is_deleted") == 0) & _state_not_in(DISPATCHED, *FINAL_STATES))
        .selectExpr("wh_id", "stack(2, dt_date, 1, until, -1) as (since, change)")
        .filter("since is not null")
        .groupBy("wh_id", "since")
        .agg(
            F.sum(F.sum("change")).over(by_warehouse).alias("n_items"),
            lead("since").over(by_warehouse).alias("until"),
        )
        .filter("n_items > 0")
        .withColumn("calendar", calendar)
        .selectExpr("wh_id", f"explode({days_covered}) as dt_date", "n_items")
    )


def find_longest_idle_items(
    log: DataFrame,
    warehouses: DataFrame,
    now: datetime,
    idle_threshold: timedelta = 72 * HOUR,
    top_n: int = 10,
) -> DataFrame:
    """Find open items at each partner center with no scan for longer than `idle_threshold`.

    Returns the `top_n` longest-idle items per center; `n_stuck` is the count before that limit.
    """
    is_idle = col("dt") < timestamp_literal(now - idle_threshold)
    idle_items = get_current_states(log).filter(is_idle & _state_not_in(*FINAL_STATES))
    counts = idle_items.groupBy("wh_id").agg(count("*").alias("n_stuck"))
    # Spark also applies a row_number limit before the shuffle, so large centers stay cheap.
    rank = row_number().over(Window.partitionBy("wh_id").orderBy("dt", "shk_id"))
    idle_hours = elapsed(col("dt"), timestamp_literal(now), HOUR).alias("idle_hours")
    return (
        idle_items.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(counts, "wh_id")
        .join(get_partner_centers(warehouses), "wh_id")
        .select("wh_id", "place", "shk_id", "state_id", "dt", idle_hours, "n_stuck")
    )


def _state_not_in(*state_ids: str) -> Column:
    return col("state_id").isNull() | ~col("state_id").isin(*state_ids)


def _merge_adjacent_intervals(intervals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge each group's contiguous intervals with the same state and warehouse into periods.

    `is_outer` flags a group's first and last periods. Each period comes from running totals at its
    last interval, so one sort suffices; a groupBy would hold all of a task's periods in memory.
    """
    window = Window.partitionBy(*group).orderBy("valid_from")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start, end = (
        struct(ts_col, "state_id", "wh_id") for ts_col in ("valid_from", "valid_to")
    )
    interval_columns = {
        "opens": ~lag(end).over(window).eqNullSafe(start),
        "next_start": lead(start).over(window),
        "n_so_far": F.sum("n_scans").over(running_window),
    }
    period_columns = {
        "opened": F.max(expr("if(opens, valid_from, null)")).over(running_window),
        "n_before": F.max(expr("if(opens, n_so_far - n_scans, null)")).over(
            running_window
        ),
    }
    return (
        intervals.withColumns(interval_columns)
        .withColumns(period_columns)
        .filter(~col("next_start").eqNullSafe(end))
        .selectExpr(
            "shk_id",
            "opened as valid_from",
            "state_id",
            "wh_id",
            # An interval with a null start time leaves its period open-ended.
            "if(valid_from is null, null, valid_to) as valid_to",
            "n_so_far - n_before as n_scans",
            "n_before = 0 or next_start is null as is_outer",
        )
    )
