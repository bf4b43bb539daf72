"""Commands for running built-in queries and for inspecting and maintaining stored tables."""

import inspect

from pyspark.sql import SparkSession

from depotflow.catalog import QUERIES
from depotflow.functions.times import utc_now
from depotflow.sources.csv_files import write_result
from depotflow.sources.keyed_tables import open_table, query_tables
from depotflow.sources.tables import Days

_MAX_DISPLAY_ROWS = 20


def query(
    spark: SparkSession,
    name: str,
    data: str,
    target: str | None = None,
    rows: int = _MAX_DISPLAY_ROWS,
) -> None:
    """Run a built-in query and preview the result, or write it to the new directory `target`."""
    if name not in QUERIES:
        raise SystemExit(f"there is no query {name!r}; see `depotflow list-queries`")
    result_df = QUERIES[name](spark, data)
    if target:
        result_df.write.parquet(target)
    else:
        result_df.show(rows, truncate=False)


def list_queries(spark: SparkSession) -> None:
    """List the built-in queries."""
    for name, function in QUERIES.items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def show(spark: SparkSession, table: str, rows: int = _MAX_DISPLAY_ROWS) -> None:
    """Preview the rows of a stored table."""
    open_table(spark, table).read().show(rows, truncate=False)


def sql(
    spark: SparkSession,
    text: str,
    tables: str,
    csv: str | None = None,
    rows: int = _MAX_DISPLAY_ROWS,
) -> None:
    """Run the SQL query `text` and preview the result, or write it to the new directory `csv`.

    `tables` lists the stored tables as NAME=PATH,NAME=PATH. Only currently valid rows are visible.
    """
    result_df = query_tables(
        spark, text, dict(pair.split("=", 1) for pair in tables.split(","))
    )
    if csv:
        write_result(result_df, csv)
    else:
        result_df.show(rows, truncate=False)


def compact(spark: SparkSession, table: str, last_days: int | None = None) -> None:
    """Compact a table's many small loads into a few sorted files.

    For a date-partitioned table, `last_days` limits compaction to today and that many prior days.
    """
    date_range = (
        None
        if last_days is None
        else Days(first=utc_now().date()).widened(before=last_days)
    )
    open_table(spark, table).compact(date_range)


def list_unused(spark: SparkSession, table: str) -> None:
    """List a table's unreferenced directories. Run only while the table has no active writers."""
    for directory in open_table(spark, table).unused_folders():
        print(directory)
