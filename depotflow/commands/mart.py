"""Commands for the export mart, the reporting table and the data quality table.

`report` is either a directory or a JDBC URL used together with a `table` name. Database credentials
come from the session config; see `relational.open_relational`.
"""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from depotflow.plans.landing.layers import Layer
from depotflow.plans.mart import documents, loading, reporting
from depotflow.plans.mart.daily_run import LEASE_HOURS, DailyRun
from depotflow.plans.mart.loading import open_mart
from depotflow.plans.mart.reporting import DEFAULT_TABLE, open_report
from depotflow.plans.quality.metrics import create_quality_table, open_quality_table
from depotflow.sources.inputs import read_input
from depotflow.sources.keyed_tables import open_table


def adopt_mart(spark: SparkSession, mart: str, files: str) -> None:
    """Register an existing mart's Parquet files in this mart without copying them."""
    open_mart(spark, mart).versions.adopt(files)


def load_mart(
    spark: SparkSession,
    data: str,
    mart: str,
    report: str | None = None,
    table: str = DEFAULT_TABLE,
    json_folder: str | None = None,
) -> None:
    """Refresh the mart and, if `report` is given, append the new load to the reporting table.

    Rows are either numbered and written directly, or sent as JSON arrays saved in `json_folder`.
    """
    mart_table = open_mart(spark, mart)
    reports_df = read_input(spark, data, "center_daily")
    if not report:
        loading.refresh_mart(mart_table, reports_df)
    elif json_folder:
        documents.load_and_send_documents(
            mart_table, reports_df, open_report(spark, report, table), json_folder
        )
    else:
        reporting.load_and_export(
            mart_table, reports_df, open_report(spark, report, table)
        )


def rebuild_mart(spark: SparkSession, data: str, mart: str) -> None:
    """Rebuild the mart from the full history."""
    loading.rebuild_mart(
        open_mart(spark, mart), read_input(spark, data, "center_daily")
    )


def repair_mart(spark: SparkSession, data: str, mart: str) -> None:
    """Recompute the aggregates for previously loaded days that have late-arriving reports."""
    loading.repair_late_days(
        open_mart(spark, mart), read_input(spark, data, "center_daily")
    )


def export_mart(
    spark: SparkSession, mart: str, report: str, table: str = DEFAULT_TABLE
) -> None:
    """Overwrite the reporting table with a full export of the mart."""
    reporting.export_whole_mart(
        open_mart(spark, mart), open_report(spark, report, table)
    )


def import_json(
    spark: SparkSession,
    data: str,
    report: str,
    records: str,
    table: str = DEFAULT_TABLE,
) -> None:
    """Append each new JSON document to the reporting table atomically.

    Import statuses and rejected documents are stored in the `records` directory.
    """
    documents.import_documents(
        read_input(spark, data, "import_docs"),
        open_report(spark, report, table),
        documents.ImportTables(spark, records),
    )


def insert_absent(spark: SparkSession, data: str, mart: str, records: str) -> None:
    """Insert rows from the JSON documents whose keys are missing from the mart."""
    documents_df = read_input(spark, data, "import_docs")
    documents.insert_missing_keys(
        documents_df, open_mart(spark, mart), documents.ImportTables(spark, records)
    )


def create_quality(spark: SparkSession, data: str, quality: str) -> None:
    """Create the daily quality metrics table, which must not exist, and show the latest days."""
    reports_df = read_input(spark, data, "center_daily")
    create_quality_table(reports_df, open_quality_table(spark, quality)).show()


def daily_run(
    spark: SparkSession,
    run_at: datetime,
    data: str,
    mart: str,
    report: str,
    quality: str,
    stage: str,
    records: str,
    table: str = DEFAULT_TABLE,
    lease_hours: int = LEASE_HOURS,
    current: str | None = None,
    log: str | None = None,
) -> None:
    """Load and export the mart, refresh the quality table, and delete expired stage rows.

    If the `current` layer or the enriched `log` is given, its expired rows are deleted too, and it
    is compacted along with the stage layer.

    Completed tasks are tracked in the `records` directory, so rerunning with the same `run_at`
    resumes the run. It won't start while another run holds an unexpired lease; after killing a
    run, set `lease_hours` to 0.
    """
    extra_tables = [open_table(spark, path) for path in (current, log) if path]
    DailyRun(
        run_at=run_at,
        reports=read_input(spark, data, "center_daily"),
        mart=open_mart(spark, mart),
        report=open_report(spark, report, table),
        quality=open_quality_table(spark, quality),
        stage=Layer(spark, stage),
        folder=records,
        lease=timedelta(hours=lease_hours),
        kept_up=[Layer(spark, stage), *extra_tables] if extra_tables else [],
    ).execute()
