"""Mart jobs that read a directory of input tables and use a new run directory as the database."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, map_from_arrays

from depotflow.functions.times import DAY, timestamp_literal
from depotflow.operators.latest import latest_per_key, get_max_timestamp
from depotflow.plans.landing.layers import Layer
from depotflow.plans.mart import audits, documents, loading, reporting
from depotflow.plans.mart.daily_run import DailyRun
from depotflow.plans.mart.documents import ImportTables
from depotflow.plans.mart.loading import MART_KEY, MART_RECENCY_COLUMNS, open_mart
from depotflow.plans.quality.metrics import open_quality_table
from depotflow.schemas import EXPORT_MART_SCHEMA
from depotflow.session import new_run_folder
from depotflow.sources.inputs import input_path, read_input
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.tables import Table

MORNING_RUN_TIME = time(6, 15)


def daily_export_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart from its latest date onward and return its rows with a `refreshed` flag."""
    mart = _prepare_mart(spark, data_dir)
    load = loading.refresh_mart(mart, read_input(spark, data_dir, "center_daily"))
    is_refreshed = col("dt_load") == timestamp_literal(load.loaded_at)
    return mart.read().withColumn("refreshed", is_refreshed).drop("dt_load")


def daily_mart_to_relational_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart, export the new load with a row index, and return the reporting table."""
    mart = _prepare_mart(spark, data_dir)
    report = _create_empty_report(spark)
    reporting.load_and_export(mart, read_input(spark, data_dir, "center_daily"), report)
    return report.read()


def daily_mart_to_json_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart, deliver the new load as JSON arrays, and return the reporting table."""
    mart = _prepare_mart(spark, data_dir)
    report = _create_empty_report(spark)
    reports = read_input(spark, data_dir, "center_daily")
    documents.load_and_send_documents(
        mart, reports, report, new_run_folder(spark, "import")
    )
    return report.read()


def import_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each JSON document all-or-nothing and return the rows with their lineage columns."""
    folder = new_run_folder(spark, "import")
    report = Table(
        spark,
        f"{folder}/report",
        f"doc_id bigint, element_no int, {reporting.REPORT_SCHEMA}",
    )
    input_docs = read_input(spark, data_dir, "import_docs")
    documents.import_documents(input_docs, report, ImportTables(spark, folder))
    return report.read().drop("index")


def mart_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert keys from the JSON documents that are not in the mart and return the inserted rows."""
    return documents.insert_missing_keys(
        read_input(spark, data_dir, "import_docs"),
        _prepare_mart(spark, data_dir),
        ImportTables(spark, new_run_folder(spark, "import")),
    )


def mart_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every mart load as JSON arrays of at most 1000 rows and return the documents."""
    outbox = Table(
        spark, new_run_folder(spark, "documents"), documents.DOCUMENTS_SCHEMA
    )
    outbox.create(documents.to_documents(read_input(spark, data_dir, "export_mart")))
    return outbox.read()


def mart_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated mart with the latest version and version count of each key."""
    versions = read_input(spark, data_dir, "export_mart")
    latest_versions = latest_per_key(
        versions, MART_KEY, MART_RECENCY_COLUMNS, n_versions=count("*")
    )
    output_table = Table(
        spark,
        new_run_folder(spark, "mart"),
        f"{EXPORT_MART_SCHEMA}, n_versions bigint",
        MART_KEY,
    )
    output_table.create(output_table.in_ranges(latest_versions))
    return output_table.read()


def mart_newest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the latest mart load, each with the total it replaced."""
    return audits.get_latest_load_changes(read_input(spark, data_dir, "export_mart"))


def mart_numbered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the reporting table with the full mart, indexed consecutively, and return it."""
    report = _create_empty_report(spark)
    reporting.export_whole_mart(_prepare_mart(spark, data_dir), report)
    return report.read()


def mart_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart from the full history and return its rows."""
    mart = open_mart(spark, new_run_folder(spark, "mart"))
    loading.rebuild_mart(mart, read_input(spark, data_dir, "center_daily"))
    return mart.versions.read().drop("dt_load")


def mart_late_row_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the older dates that the incremental load skips and return the repaired rows."""
    reports = read_input(spark, data_dir, "center_daily")
    return loading.repair_late_days(_prepare_mart(spark, data_dir), reports)


def mart_scheduled_runs(
    spark: SparkSession, data_dir: str, n_mornings: int = 7
) -> DataFrame:
    """Backfill an empty mart over the reports' last `n_mornings` mornings and return every load."""
    reports = read_input(spark, data_dir, "center_daily")
    last_run_at = datetime.combine(get_max_timestamp(reports), MORNING_RUN_TIME)
    mart = open_mart(spark, new_run_folder(spark, "mart"))
    loads = loading.catch_up(
        mart, reports, [last_run_at - DAY * offset for offset in range(n_mornings)]
    )
    high_water_marks = map_from_arrays(
        array(*(timestamp_literal(load.loaded_at) for load in loads)),
        lit([load.mark for load in loads]),
    )
    run_at = col("dt_load")
    return mart.versions.read().select(
        run_at.alias("run_at"),
        *MART_KEY,
        high_water_marks[run_at].alias("mark"),
        "total_qty_export",
        (run_at == F.max(run_at).over(Window.partitionBy(*MART_KEY))).alias(
            "is_current"
        ),
    )


def mart_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (warehouse, date) keys where the mart differs from the source reports."""
    versions = read_input(spark, data_dir, "export_mart")
    return audits.detect_drift(versions, read_input(spark, data_dir, "center_daily"))


def mart_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each mart load, including any rerun or skipped days that followed it."""
    return audits.summarize_load_history(read_input(spark, data_dir, "export_mart"))


def daily_run_with_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline through the export task, resume it, and return the task ledger."""
    folder = new_run_folder(spark, "daily-run")
    stage = Layer(spark, f"{folder}/stage").adopt(input_path(data_dir, "stage_log"))
    run = DailyRun(
        run_at=get_max_timestamp(stage.read()),
        reports=read_input(spark, data_dir, "center_daily"),
        mart=_prepare_mart(spark, data_dir),
        report=_create_empty_report(spark),
        quality=open_quality_table(spark, f"{folder}/quality"),
        stage=stage,
        folder=folder,
    )
    run.execute(last_task="export")
    run.execute()
    return run.ledger()


def _prepare_mart(spark: SparkSession, data_dir: str) -> KeyedTable:
    mart = open_mart(spark, new_run_folder(spark, "mart"))
    mart.versions.adopt(input_path(data_dir, "export_mart"))
    return mart


def _create_empty_report(spark: SparkSession) -> Table:
    return Table(spark, new_run_folder(spark, "report"), reporting.REPORT_SCHEMA)
