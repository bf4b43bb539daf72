"""Load the mart of daily export totals per warehouse from the centres' reports."""

import logging
from collections.abc import Callable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from depotflow.functions.times import (
    EPOCH,
    MICROSECOND,
    SECOND,
    timestamp_literal,
    utc_now,
)
from depotflow.operators.hot_keys import HotKeys
from depotflow.operators.latest import with_load_time
from depotflow.schemas import EXPORT_MART_SCHEMA
from depotflow.session import materialize
from depotflow.sources.files import Location
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.tables import Batch, Days

logger = logging.getLogger(__name__)

MART_KEY = ("wh_id", "dt_date")

# A key's current row comes from its latest load, with ties broken by the highest total.
MART_RECENCY_COLUMNS = ("dt_load", "total_qty_export")

# Writes a load's rows to a sink as the given batch and returns the number of rows written.
DeliveryCallback = Callable[[DataFrame, Batch], int]

# Writer IDs for tracking stored and delivered loads in the mart. The batch number is the load time.
_STORED = "stored-load"
_DELIVERED = "delivered-load"


class IncrementalLoad(NamedTuple):
    """An incremental load's high-water mark (the first date it aggregates) and load timestamp."""

    mark: date
    loaded_at: datetime


def open_mart(spark: SparkSession, path: str) -> KeyedTable:
    """Open the date-partitioned mart at `path`. The table is created by the first load."""
    return KeyedTable(
        spark,
        path,
        EXPORT_MART_SCHEMA,
        MART_KEY,
        MART_RECENCY_COLUMNS,
        day_of="dt_date",
    )


def aggregate_daily_exports(reports: DataFrame) -> DataFrame:
    """Compute `total_qty_export` per warehouse and day across all offices, treating nulls as 0."""
    return reports.groupBy(*MART_KEY).agg(
        expr("nvl(sum(qty_export), 0) as total_qty_export")
    )


def plan_load(mart: KeyedTable, run_at: datetime | None = None) -> IncrementalLoad:
    """Plan the next load, using the mart's latest date as the high-water mark.

    That date is reprocessed because it was incomplete when last loaded. The load timestamp is
    later than that of previous loads, even if the clock is behind.
    """
    return _plan_next_load(mart.versions.read(mart.versions.last_days()), run_at)


def merge_load(
    mart: KeyedTable,
    reports: DataFrame,
    load: IncrementalLoad,
    batch: Batch | None = None,
) -> None:
    """Aggregate reports from the high-water mark onward and upsert the totals into the mart."""
    totals = aggregate_daily_exports(reports.filter(col("dt_date") >= load.mark))
    n_rows = mart.merge(with_load_time(totals, load.loaded_at), batch)
    logger.info("loaded %d totals from %s on", n_rows, load.mark)


def read_load_rows(mart: KeyedTable, load: IncrementalLoad) -> DataFrame:
    """Read one load's rows from the mart, pruning partitions before its high-water mark."""
    recent_versions = mart.versions.read(Days(first=load.mark))
    return recent_versions.filter(col("dt_load") == timestamp_literal(load.loaded_at))


def refresh_mart(
    mart: KeyedTable, reports: DataFrame, run_at: datetime | None = None
) -> IncrementalLoad:
    """Run the next load. Use `repair_late_days` for reports dated before the high-water mark."""
    load = plan_load(mart, run_at)
    merge_load(mart, reports, load)
    return load


def refresh_and_deliver(
    mart: KeyedTable, reports: DataFrame, deliver: DeliveryCallback
) -> int:
    """Refresh the mart, deliver the new load's stored rows, and return the number delivered.

    If an earlier run stored a load but failed to deliver it, that load is delivered first.
    """
    n_backlog_rows = _deliver_last_load(mart, deliver)
    load = plan_load(mart)
    load_micros = (load.loaded_at - EPOCH) // MICROSECOND
    _high_water_mark_file(mart, load_micros).remember(load.mark.isoformat)
    merge_load(mart, reports, load, Batch(_STORED, load_micros))
    return n_backlog_rows + _deliver_last_load(mart, deliver)


def rebuild_mart(mart: KeyedTable, reports: DataFrame) -> int:
    """Rebuild the mart from the full history. The old data stays readable until this completes."""
    totals = aggregate_daily_exports(reports.filter(col("dt_date") >= EPOCH.date()))
    return mart.replace(with_load_time(totals))


def catch_up(
    mart: KeyedTable, reports: DataFrame, run_times: list[datetime]
) -> list[IncrementalLoad]:
    """Backfill one load per run time, using only the reports that had arrived by that time."""
    return [
        refresh_mart(
            mart, reports.filter(col("dt_load") <= timestamp_literal(run_at)), run_at
        )
        for run_at in sorted(run_times)
    ]


def repair_late_days(mart: KeyedTable, reports: DataFrame) -> DataFrame:
    """Recompute keys before the high-water mark that are missing or have late-arriving reports.

    Returns the repaired keys with `old_total`, the new total and `n_late_rows`.
    """
    has_rows = not mart.versions.read().isEmpty()
    high_water_mark, loaded_at = _plan_next_load(mart.versions.read())
    existing_totals = mart.read().toDF(*MART_KEY, "old_total", "mart_load")
    totals_by_arrival = (
        reports.filter(lit(has_rows) & (col("dt_date") < high_water_mark))
        .groupBy(*MART_KEY, "dt_load")
        .agg(F.sum("qty_export").alias("qty_export"), count("*").alias("n_rows"))
    )
    repairs = materialize(
        HotKeys(reports, MART_KEY)
        .join(totals_by_arrival, existing_totals)
        .groupBy(struct(*MART_KEY, "old_total").alias("stored"))
        .agg(
            expr("nvl(sum(qty_export), 0) as total_qty_export"),
            expr("sum(if(dt_load <= mart_load, 0, n_rows)) as n_late_rows"),
        )
        .filter("n_late_rows > 0")
        .select("stored.*", "total_qty_export", "n_late_rows")
    )
    mart.merge(with_load_time(repairs, loaded_at))
    return repairs


def _plan_next_load(
    versions: DataFrame, run_at: datetime | None = None
) -> IncrementalLoad:
    high_water_mark, last_loaded_at = versions.agg(
        F.max("dt_date"), F.max("dt_load")
    ).first()
    loaded_at = run_at or utc_now()
    if last_loaded_at and loaded_at <= last_loaded_at:
        loaded_at = last_loaded_at + SECOND
    return IncrementalLoad(high_water_mark or EPOCH.date(), loaded_at)


def _high_water_mark_file(mart: KeyedTable, load_micros: int) -> Location:
    return mart.versions.location / f"_marks/{load_micros}.json"


def _deliver_last_load(mart: KeyedTable, deliver: DeliveryCallback) -> int:
    load_micros = mart.versions.last_batch(_STORED)
    if load_micros == mart.versions.last_batch(_DELIVERED):
        return 0
    batch = Batch(_DELIVERED, load_micros)
    high_water_mark = date.fromisoformat(
        _high_water_mark_file(mart, load_micros).read_json()
    )
    n_rows = deliver(
        read_load_rows(
            mart, IncrementalLoad(high_water_mark, EPOCH + load_micros * MICROSECOND)
        ),
        batch,
    )
    mart.versions.note(batch)
    return n_rows
