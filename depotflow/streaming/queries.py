"""Run the streaming jobs over a folder of input tables until all available data is processed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit

from depotflow.operators.latest import get_max_timestamp
from depotflow.operators.messages import QUARANTINE_SCHEMA
from depotflow.plans.landing.enriched_log import open_enriched_log
from depotflow.plans.landing.layers import Layers
from depotflow.plans.topic.publishing import publish_recent_states, publish_staff
from depotflow.schemas import INPUT_SCHEMAS, POSITION_COLUMNS, STATE_FIELDS
from depotflow.session import new_run_folder
from depotflow.sources.inputs import input_path, read_input, stream_input
from depotflow.sources.tables import Table
from depotflow.sources.topics import FolderTopic, Topic, open_topic
from depotflow.streaming import activity, consumers, dispatches, quality, totals
from depotflow.streaming.buffer import LandingBuffer
from depotflow.streaming.ingest import add_names, ingest, validate_ingest_completeness
from depotflow.streaming.runner import ONCE, StreamJob, StreamRun


def consume_topic_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset, save the message texts, and return them."""
    folder, run = _new_run(spark, "consumer")
    topic = FolderTopic(spark, input_path(data_dir, "state_messages"))
    consumers.consume_text(topic, run, f"{folder}/texts").awaitTermination()
    return spark.read.schema(consumers.MESSAGE_TEXTS_SCHEMA).parquet(f"{folder}/texts")


def secured_broker_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all staff assignments, read them back as a consumer group, and return them.

    The `spark.depotflow.staffTopic` setting names the broker topic, and `open_topic` also reads the
    SASL/PLAIN credentials from the session. If no topic is set, a new folder-backed topic is used,
    which is rejected if credentials are configured. The `transport` column shows which was used.
    """
    folder, run = _new_run(spark, "staff-exchange")
    address = spark.conf.get("spark.depotflow.staffTopic", f"{folder}/topic")
    topic = open_topic(spark, address, consumer_group="depotflow-staff")
    publish_staff(read_input(spark, data_dir, "partner_staff"), topic, limit=None)
    consumers.consume_text(topic, run, f"{folder}/texts").awaitTermination()
    return (
        spark.read.schema(consumers.MESSAGE_TEXTS_SCHEMA)
        .parquet(f"{folder}/texts")
        .withColumn("body", from_json("message_text", INPUT_SCHEMAS["partner_staff"]))
        .select(*POSITION_COLUMNS, "body.*")
        .withColumn(
            "transport", lit("folder" if isinstance(topic, FolderTopic) else "kafka")
        )
    )


def stream_batch_ledger(
    spark: SparkSession, data_dir: str, batch_limit: int = 50_000
) -> DataFrame:
    """Write a topic ledger in batches of at most `batch_limit` messages and return its totals."""
    folder, run = _new_run(spark, "ledger")
    topic = FolderTopic(spark, input_path(data_dir, "state_messages"))
    ledger = Table(spark, f"{folder}/ledger", consumers.BATCH_LEDGER_SCHEMA)
    consumers.write_batch_ledger(topic, ledger, run, batch_limit).awaitTermination()
    return consumers.summarize_ledger(ledger.read())


def stream_ingest_enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the enriched log, quarantining invalid ones, and return the log."""
    topic = FolderTopic(spark, input_path(data_dir, "state_messages"))
    log, _ = _ingest_with_names(spark, data_dir, topic)
    return _to_message_types(log)


def publish_and_ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish recent partner centre changes to a new topic and ingest it into the enriched log."""
    state_log_df = read_input(spark, data_dir, "state_log")
    warehouses_df = read_input(spark, data_dir, "warehouses")
    topic = FolderTopic(spark, new_run_folder(spark, "topic"))
    publish_recent_states(
        state_log_df, warehouses_df, topic, now=get_max_timestamp(state_log_df)
    )
    log, quarantine = _ingest_with_names(spark, data_dir, topic)
    validate_ingest_completeness(topic, log, quarantine)
    return _to_message_types(log)


def stream_buffered_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploaded CSV lines through the buffer into empty layers and summarise both layers."""
    folder, run = _new_run(spark, "layers")
    layers = Layers(spark, folder)
    LandingBuffer(layers).land_stream(
        stream_input(spark, data_dir, "state_csv_lines"), run
    )
    return (
        layers.states()
        .groupBy("layer", "wh_id")
        .agg(expr("count(*) n_rows"), expr("min(dt) first_dt"), expr("max(dt) last_dt"))
    )


def stream_item_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each item's latest state from log rows in any order and return the table."""
    return _run_job_once(stream_input(spark, data_dir, "state_log"), totals.ItemStates)


def stream_export_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the export mart as reports arrive, however late, and return it."""
    return _run_job_once(
        stream_input(spark, data_dir, "center_daily"), totals.ExportTotals
    )


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily quality metrics as reports arrive and return them."""
    return _run_job_once(
        stream_input(spark, data_dir, "center_daily"), quality.QualityMetrics
    )


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate state changes sent by overlapping publishers and return the distinct changes."""
    return _run_job_once(
        stream_input(spark, data_dir, "state_messages"), activity.DistinctChanges
    )


def stream_partner_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each partner centre's state changes in ten-minute tumbling windows."""
    load_warehouses = partial(read_input, spark, data_dir, "warehouses")
    job_factory = partial(activity.WindowCounts, warehouses=load_warehouses)
    return _run_job_once(stream_input(spark, data_dir, "state_log"), job_factory)


def stream_scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each warehouse's scans and return the sessions."""
    return _run_job_once(
        stream_input(spark, data_dir, "state_log"), activity.ScanSessions
    )


def stream_dispatch_arrival_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each dispatch to its arrival at another warehouse, keeping unmatched dispatches."""
    return _run_job_once(
        stream_input(spark, data_dir, "state_log"), dispatches.DispatchMatches
    )


def _new_run(spark: SparkSession, purpose: str) -> tuple[str, StreamRun]:
    folder = new_run_folder(spark, purpose)
    return folder, StreamRun.under(folder, ONCE)


def _run_job_once(
    stream_df: DataFrame, job_factory: Callable[[SparkSession, str], StreamJob]
) -> DataFrame:
    folder, run = _new_run(stream_df.sparkSession, "stream")
    job = job_factory(stream_df.sparkSession, folder)
    job.start(stream_df, run).awaitTermination()
    return job.table.read()


def _ingest_with_names(
    spark: SparkSession, data_dir: str, topic: Topic
) -> tuple[Table, Table]:
    folder, run = _new_run(spark, "ingest")
    log = open_enriched_log(spark, f"{folder}/log")
    quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
    enrich = add_names(partial(read_input, spark, data_dir, "warehouse_names"))
    ingest(topic, log, quarantine, run, enrich, batch_limit=None).awaitTermination()
    return log, quarantine


def _to_message_types(log: Table) -> DataFrame:
    """Read the enriched log with message column types, omitting partition, offset and load time."""
    df = log.read().select(*STATE_FIELDS, "wh_name", "entry")
    return df.withColumn("wh_id", col("wh_id").cast("int"))
