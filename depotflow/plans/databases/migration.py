"""Migrate the export report to another database: copy and verify its sources, build its mart."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, when, zeroifnull

from depotflow.operators.latest import with_load_time
from depotflow.operators.multisets import RowMismatchError, require_same_rows
from depotflow.plans.mart.loading import aggregate_daily_exports
from depotflow.schemas import EXPORT_MART_SCHEMA, INPUT_SCHEMAS, QUANTITY_COLUMNS
from depotflow.sources.inputs import read_input
from depotflow.sources.relational import StoredTable, open_database_table

REPORT_SOURCES = ("center_daily", "warehouses", "warehouse_names")
MART_TABLE = "mart"

_SUM_COLUMNS = (*QUANTITY_COLUMNS, "total_qty_export")


def migrate_report(
    spark: SparkSession,
    source: str,
    target: str,
    table_names: Sequence[str] = REPORT_SOURCES,
) -> DataFrame:
    """Copy missing input tables to the target, build the mart there, and profile the results.

    Non-empty tables are never modified, so a rerun only validates. Raises `RowMismatchError` if any
    copies differ from their source, listing all of them, or if the mart totals do not match.
    """
    target_tables = {
        name: open_database_table(spark, target, name, INPUT_SCHEMAS[name])
        for name in table_names
    }
    mismatched_tables = []
    for name, table in target_tables.items():
        try:
            _copy_and_verify(table, read_input(spark, source, name))
        except RowMismatchError:
            mismatched_tables.append(name)
    if mismatched_tables:
        raise RowMismatchError(
            f"these copies differ from their source: {', '.join(mismatched_tables)}"
        )

    migrated = {name: table.read() for name, table in target_tables.items()}
    if "center_daily" in migrated:
        mart = open_database_table(spark, target, MART_TABLE, EXPORT_MART_SCHEMA)
        if _is_missing_or_empty(mart):
            mart.replace(
                with_load_time(aggregate_daily_exports(migrated["center_daily"]))
            )
        migrated[MART_TABLE] = mart.read().drop("dt_load")
        source_totals = aggregate_daily_exports(
            read_input(spark, source, "center_daily")
        )
        require_same_rows(source_totals, migrated[MART_TABLE], "building of the mart")
    return profile_tables(migrated)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts per table and column, plus a `total` for quantities."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def _is_missing_or_empty(table: StoredTable) -> bool:
    return not table.exists() or table.read().isEmpty()


def _copy_and_verify(target_table: StoredTable, source_df: DataFrame) -> None:
    source_df = source_df.select(*target_table.schema.names)
    if _is_missing_or_empty(target_table):
        target_table.replace(source_df)
    require_same_rows(source_df, target_table.read(), "copy")


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', string({name}), {name if name in _SUM_COLUMNS else 'bigint(null)'}"
        for name in df.columns
    )
    unpivot_expr = (
        f"stack({len(df.columns)}, {stack_args}) as (column_name, value, amount)"
    )
    # A zero-weight placeholder row ensures the columns of an empty table appear in the profile.
    placeholder = df.sparkSession.range(1).select().to(df.schema.toNullable())
    total = when(col("column_name").isin(*_SUM_COLUMNS), zeroifnull(F.sum("amount")))
    return (
        df.selectExpr(unpivot_expr, "1L as n")
        .union(placeholder.selectExpr(unpivot_expr, "0L"))
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            expr("sum(n) as n_rows"),
            expr("sum(if(value is null, n, 0)) as n_null"),
            count_distinct("value").alias("n_distinct"),
            total.alias("total"),
        )
    )
