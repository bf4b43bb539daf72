"""Maintenance of tables partitioned by load day: retention, compaction and storage statistics."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, to_date

from depotflow.sources.tables import Days, Table

logger = logging.getLogger(__name__)

RETENTION_DAYS = 14


def get_expired_days(now: datetime, retention_days: int = RETENTION_DAYS) -> Days:
    """Return the range of load days that started at least `retention_days` before `now`."""
    return Days(last=now.date() - timedelta(days=retention_days))


def count_rows_per_load_day(table: Table, days: Days) -> DataFrame:
    """Return the row count `n_rows` for each `load_day` in `days`."""
    load_day = to_date("dt_load").alias("load_day")
    return table.read(days).groupBy(load_day).agg(count("*").alias("n_rows"))


def delete_expired_rows(
    table: Table, now: datetime, retention_days: int = RETENTION_DAYS
) -> dict[date, int]:
    """Delete expired rows and return the number deleted per load day.

    Entire daily partitions are dropped, so retained partitions are not rewritten.
    """
    if getattr(table, "day_of", None) != "dt_load":
        raise ValueError("only a table that is stored by load day has a retention")
    expired_days = get_expired_days(now, retention_days)
    deleted_counts = dict(
        sorted(count_rows_per_load_day(table, expired_days).collect())
    )
    if deleted_counts:
        table.drop(expired_days)
    for day, n_rows in deleted_counts.items():
        logger.info(
            "removed from %s %d rows loaded on %s", table.location.uri, n_rows, day
        )
    return deleted_counts


def run_maintenance(
    tables: Sequence[Table], now: datetime, retention_days: int = RETENTION_DAYS
) -> list[dict[date, int]]:
    """Apply retention, compact partitions as needed, and return each table's deleted row counts.

    Each step is atomic, so a retry after a failure performs only the remaining work.
    """
    deleted_counts = []
    for table in tables:
        deleted_counts.append(delete_expired_rows(table, now, retention_days))
        if uncompacted_days := table.uncompacted_days():
            table.compact(uncompacted_days)
        table.free_replaced()
    return deleted_counts


def summarize_storage(table: Table) -> DataFrame:
    """Return row, load, item and file counts and the barcode range for each load day."""
    df = table.read().selectExpr(
        "*", "date(dt_load) as load_day", "_metadata.file_path as file"
    )
    item_stats = df.groupBy("load_day").agg(
        count("*").alias("n_rows"),
        count_distinct("shk_id").alias("n_items"),
        F.min("shk_id").alias("min_shk_id"),
        F.max("shk_id").alias("max_shk_id"),
    )
    # Aggregate separately: three distinct counts in one aggregation would triple its input rows.
    load_stats = (
        df.select("load_day", "dt_load", "file")
        .distinct()
        .groupBy("load_day")
        .agg(
            expr("count(distinct dt_load) n_loads"),
            expr("count(distinct file) n_files"),
        )
    )
    return item_stats.join(load_stats, "load_day").select(
        "load_day",
        "n_rows",
        "n_loads",
        "n_items",
        "min_shk_id",
        "max_shk_id",
        "n_files",
    )
