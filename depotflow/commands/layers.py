"""Commands for the stage and current layers, both stored under the `layers` directory."""

from datetime import datetime

from pyspark.sql import SparkSession

from depotflow.functions.times import utc_now
from depotflow.operators.lookups import DEFAULT_ENTRY
from depotflow.plans.landing import enriched_log, upkeep
from depotflow.plans.landing.layers import Layer, Layers, backfill_current
from depotflow.plans.landing.uploads import land_folder
from depotflow.sources.csv_files import write_layer_export
from depotflow.sources.inputs import read_input, stream_input
from depotflow.sources.keyed_tables import open_table
from depotflow.streaming.buffer import LandingBuffer
from depotflow.streaming.runner import DEFAULT_INTERVAL, StreamRun


def adopt_layer(spark: SparkSession, layer: str, files: str) -> None:
    """Register an existing layer's Parquet files in this layer without copying them."""
    Layer(spark, layer).adopt(files)


def land(spark: SparkSession, uploads: str, layers: str) -> None:
    """Ingest new CSV files from the `uploads` directory into the stage and current layers."""
    land_folder(uploads, Layers(spark, layers))


def land_buffered(
    spark: SparkSession, data: str, layers: str, interval: str = DEFAULT_INTERVAL
) -> None:
    """Stream uploaded lines into both layers through a buffer that flushes on age or size."""
    lines_df = stream_input(spark, data, "state_csv_lines")
    LandingBuffer(Layers(spark, layers)).land_stream(
        lines_df, StreamRun.under(layers, interval)
    )


def watch_uploads(
    spark: SparkSession, uploads: str, layers: str, interval: str = DEFAULT_INTERVAL
) -> None:
    """Stream new CSV files from `uploads` through the buffer, writing an audit record per file.

    Processed files are tracked separately from `land`, so don't run both on the same directory.
    """
    run = StreamRun(f"{layers}/uploads_checkpoint", interval)
    LandingBuffer(Layers(spark, layers)).land_folder(uploads, run)


def backfill_layer(spark: SparkSession, layers: str) -> None:
    """Backfill the current layer with rows that exist only in the stage layer."""
    backfill_current(Layers(spark, layers))


def backfill_log(
    spark: SparkSession,
    data: str,
    log: str,
    entry: str = DEFAULT_ENTRY,
    load_id: str = enriched_log.DEFAULT_LOAD_ID,
) -> None:
    """Backfill the enriched log from the source log's full history, bypassing the topic.

    Reruns are idempotent. Use a new `load_id` to backfill from different data.
    """
    source_df = read_input(spark, data, "state_log")
    names_df = read_input(spark, data, "warehouse_names")
    log_table = enriched_log.open_enriched_log(spark, log)
    enriched_log.backfill_enriched_log(source_df, names_df, log_table, entry, load_id)


def sweep(
    spark: SparkSession,
    layer: str,
    now: datetime | None = None,
    days: int = upkeep.RETENTION_DAYS,
) -> None:
    """Delete rows older than the retention period from one layer."""
    upkeep.delete_expired_rows(open_table(spark, layer), now or utc_now(), days)


def keep_up(
    spark: SparkSession,
    layers: str,
    log: str | None = None,
    now: datetime | None = None,
    days: int = upkeep.RETENTION_DAYS,
) -> None:
    """Run retention cleanup and compaction on both layers and, if given, the enriched `log`."""
    layer_tables = Layers(spark, layers)
    log_tables = [open_table(spark, log)] if log else []
    upkeep.run_maintenance(
        [layer_tables.stage, layer_tables.current, *log_tables], now or utc_now(), days
    )


def export_csv(spark: SparkSession, layer: str, target: str) -> None:
    """Export one layer, including load timestamps, to a new directory of headerless CSV files."""
    write_layer_export(Layer(spark, layer).read(), target)
