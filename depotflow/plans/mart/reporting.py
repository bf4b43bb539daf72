"""Export mart rows with a row index to a JDBC or file-based reporting table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from depotflow.operators.numbering import with_row_index
from depotflow.plans.mart.loading import MART_KEY, refresh_and_deliver
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.relational import JDBC_SCHEME, StoredTable, open_relational
from depotflow.sources.tables import Batch, Table

REPORT_SCHEMA = (
    "index bigint, wh_id bigint, dt_date timestamp_ntz, total_qty_export bigint"
)

DEFAULT_TABLE = "export_report"


def open_report(
    spark: SparkSession, url_or_path: str, table: str = DEFAULT_TABLE
) -> StoredTable:
    """Open the database `table` for a `jdbc:` URL, or a file-based table for any other path."""
    if url_or_path.startswith(JDBC_SCHEME):
        return open_relational(spark, url_or_path, table, REPORT_SCHEMA)
    return Table(spark, url_or_path, REPORT_SCHEMA)


def to_report_rows(df: DataFrame) -> DataFrame:
    """Cast `dt_date` to a midnight timestamp to match the reporting table schema."""
    return df.withColumn("dt_date", col("dt_date").cast("timestamp_ntz"))


def export_load(report: StoredTable, load: DataFrame, batch: Batch) -> int:
    """Append one load's rows with a zero-based index ordered by warehouse and date."""
    return report.append(_numbered(load), batch)


def load_and_export(mart: KeyedTable, reports: DataFrame, report: StoredTable) -> int:
    """Run the daily mart load and export only that load's rows."""
    return refresh_and_deliver(mart, reports, partial(export_load, report))


def export_whole_mart(mart: KeyedTable, report: StoredTable) -> int:
    """Overwrite the reporting table with the mart's current rows, indexed as in `export_load`."""
    return report.replace(_numbered(mart.read()))


def _numbered(df: DataFrame) -> DataFrame:
    return to_report_rows(with_row_index(df.select(*MART_KEY, "total_qty_export")))
