"""Landing jobs that run against a directory of input tables. Stage is seeded from `stage_log`."""

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators.csv_lines import parse_lines
from depotflow.operators.latest import get_max_timestamp
from depotflow.plans.landing import upkeep, uploads
from depotflow.plans.landing.enriched_log import (
    backfill_enriched_log,
    open_enriched_log,
)
from depotflow.plans.landing.layers import Layers, summarize_landed_and_pending
from depotflow.schemas import STATE_FIELDS
from depotflow.session import new_run_folder
from depotflow.sources.csv_files import read_layer_export, write_layer_export
from depotflow.sources.inputs import input_path, read_input


def land_csv_to_stage_and_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads into stage and current, and return the rows of both layers."""
    layers = _layers(spark, data_dir)
    uploads.land_uploads(read_input(spark, data_dir, "state_csv_lines"), layers)
    return layers.states()


def csv_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header and lines before ingestion, and flag duplicate files."""
    return uploads.audit_uploads(read_input(spark, data_dir, "state_csv_lines"))


def buffer_read_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stage rows and pending upload rows together, by warehouse and state."""
    pending = parse_lines(read_input(spark, data_dir, "state_csv_lines")).filter(
        "kind = 'good'"
    )
    return summarize_landed_and_pending(
        read_input(spark, data_dir, "stage_log"), pending
    )


def stage_retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete stage rows that had expired as of the latest load, and return the remaining rows."""
    stage = _layers(spark, data_dir).stage
    upkeep.delete_expired_rows(stage, now=get_max_timestamp(stage.read()))
    return stage.read()


def stage_sorted_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact stage into files sorted by barcode, and return storage statistics per load day."""
    stage = _layers(spark, data_dir).stage
    stage.compact()
    return upkeep.summarize_storage(stage)


def stage_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stage, including the load time, as headerless CSV and read the files back."""
    folder = new_run_folder(spark, "stage-export")
    write_layer_export(read_input(spark, data_dir, "stage_log"), folder)
    return read_layer_export(spark, folder)


def enriched_log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the enriched log from the full source log, and return its rows."""
    enriched_log = open_enriched_log(spark, new_run_folder(spark, "enriched-log"))
    warehouse_names = read_input(spark, data_dir, "warehouse_names")
    backfill_enriched_log(
        read_input(spark, data_dir, "state_log"), warehouse_names, enriched_log
    )
    return enriched_log.read().select(*STATE_FIELDS, "wh_name", "entry")


def _layers(spark: SparkSession, data_dir: str) -> Layers:
    layers = Layers(spark, new_run_folder(spark, "layers"))
    layers.stage.adopt(input_path(data_dir, "stage_log"))
    return layers
