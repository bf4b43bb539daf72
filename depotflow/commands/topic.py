"""Commands that publish to or consume from a topic."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from depotflow.operators.lookups import DEFAULT_ENTRY
from depotflow.operators.messages import QUARANTINE_SCHEMA, decode_messages
from depotflow.plans.landing.enriched_log import (
    ENRICHED_LOG_SCHEMA,
    LOG_TABLE,
    open_enriched_log,
)
from depotflow.plans.topic import publishing
from depotflow.schemas import PRODUCT_VOLUMES_SCHEMA
from depotflow.sources.inputs import read_input
from depotflow.sources.relational import open_relational
from depotflow.sources.tables import Table
from depotflow.sources.topics import MAX_SEGMENT_MESSAGES, StartingOffsets, open_topic
from depotflow.streaming import activity, consumers
from depotflow.streaming import ingest as ingestion
from depotflow.streaming.runner import DEFAULT_INTERVAL, StreamRun


def publish_recent(
    spark: SparkSession,
    data: str,
    topic: str,
    now: datetime | None = None,
    window_minutes: int = publishing.RECENT_MINUTES,
    limit: int = publishing.RECENT_LIMIT,
    segment_messages: int = MAX_SEGMENT_MESSAGES,
) -> None:
    """Publish the partner centers' latest state changes from the last `window_minutes` minutes."""
    publishing.publish_recent_states(
        read_input(spark, data, "state_log"),
        read_input(spark, data, "warehouses"),
        open_topic(spark, topic, segment_messages=segment_messages),
        now,
        timedelta(minutes=window_minutes),
        limit,
    )


def publish_backlog(
    spark: SparkSession,
    data: str,
    topic: str,
    segment_messages: int = MAX_SEGMENT_MESSAGES,
) -> None:
    """Publish the partner centers' full history to backfill a new topic."""
    log_df = read_input(spark, data, "state_log")
    warehouses_df = read_input(spark, data, "warehouses")
    target_topic = open_topic(spark, topic, segment_messages=segment_messages)
    publishing.publish_all_states(log_df, warehouses_df, target_topic)


def publish_staff(
    spark: SparkSession, data: str, topic: str, limit: int = publishing.STAFF_LIMIT
) -> None:
    """Publish a sample of the staff assignments, or all of them if `limit` is 0."""
    staff_df = read_input(spark, data, "partner_staff")
    publishing.publish_staff(staff_df, open_topic(spark, topic), limit or None)


def consume(
    spark: SparkSession,
    topic: str,
    checkpoint: str,
    start: StartingOffsets = "earliest",
    target: str | None = None,
    group: str | None = None,
    interval: str = DEFAULT_INTERVAL,
) -> None:
    """Stream decoded messages to the `target` directory, or to the console if it is omitted."""
    run = StreamRun(checkpoint, interval)
    consumers.consume_text(
        open_topic(spark, topic, group), run, target, start
    ).awaitTermination()


def replay(spark: SparkSession, topic: str, since: datetime, target: str) -> None:
    """Decode a topic's messages from timestamp `since` onward and write them to a new directory."""
    decode_messages(open_topic(spark, topic).read(since)).write.parquet(target)


def ingest(
    spark: SparkSession,
    data: str,
    topic: str,
    target: str,
    batch_limit: int = ingestion.DEFAULT_BATCH_LIMIT,
    interval: str = DEFAULT_INTERVAL,
    entry: str = DEFAULT_ENTRY,
    database: str | None = None,
    table: str = LOG_TABLE,
) -> None:
    """Stream messages into `target`/log, enriched with the warehouse name and source tag `entry`.

    Invalid messages go to `target`/quarantine. A `batch_limit` of 0 means no limit. If `database`
    is set to a JDBC URL, the log is written to `table` in that database instead.
    """
    if database:
        log_table = open_relational(spark, database, table, ENRICHED_LOG_SCHEMA)
    else:
        log_table = open_enriched_log(spark, f"{target}/log")
    ingestion.ingest(
        open_topic(spark, topic),
        log_table,
        Table(spark, f"{target}/quarantine", QUARANTINE_SCHEMA),
        StreamRun.under(target, interval),
        ingestion.add_names(partial(read_input, spark, data, "warehouse_names"), entry),
        batch_limit,
    ).awaitTermination()


def import_volumes(spark: SparkSession, csv: str, volumes: str) -> None:
    """Overwrite the volume lookup table from CSV files with the header nm_id,volume_ml."""
    ingestion.import_volumes(csv, Table(spark, volumes, PRODUCT_VOLUMES_SCHEMA))


def ingest_with_volume(
    spark: SparkSession,
    data: str,
    topic: str,
    volumes: str,
    target: str,
    batch_limit: int = ingestion.DEFAULT_BATCH_LIMIT,
    interval: str = DEFAULT_INTERVAL,
) -> None:
    """Stream messages into `target`/log, enriched with the product and its imported volume."""
    read_products = partial(read_input, spark, data, "shk_products")
    ingestion.ingest(
        open_topic(spark, topic),
        Table(spark, f"{target}/log", ingestion.VOLUME_LOG_SCHEMA),
        Table(spark, f"{target}/quarantine", QUARANTINE_SCHEMA),
        StreamRun.under(target, interval),
        ingestion.add_volumes(
            read_products, Table(spark, volumes, PRODUCT_VOLUMES_SCHEMA).read
        ),
        batch_limit,
    ).awaitTermination()


def deduplicate(
    spark: SparkSession, topic: str, target: str, interval: str = DEFAULT_INTERVAL
) -> None:
    """Stream deduplicated state changes into `target`/changes."""
    run = StreamRun.under(target, interval)
    messages_df = open_topic(spark, topic).stream(run.checkpoint)
    activity.DistinctChanges(spark, target).start(messages_df, run).awaitTermination()


def keep_ledger(
    spark: SparkSession,
    topic: str,
    target: str,
    batch_limit: int = ingestion.DEFAULT_BATCH_LIMIT,
    interval: str = DEFAULT_INTERVAL,
) -> None:
    """Record what each micro-batch consumes from each topic partition in `target`/ledger."""
    ledger_table = Table(spark, f"{target}/ledger", consumers.BATCH_LEDGER_SCHEMA)
    run = StreamRun.under(target, interval)
    consumers.write_batch_ledger(
        open_topic(spark, topic), ledger_table, run, batch_limit
    ).awaitTermination()
