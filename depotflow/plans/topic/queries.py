"""Topic jobs that run against a directory of input tables. A new directory simulates the broker."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from depotflow.functions.text import decode_utf8
from depotflow.functions.times import DAY
from depotflow.operators.latest import get_max_timestamp
from depotflow.operators.messages import (
    QUARANTINE_SCHEMA,
    get_invalid_messages,
    parse_messages,
    recover_quarantined_messages,
)
from depotflow.plans.topic import coverage, inspection, publishing
from depotflow.schemas import POSITION_COLUMNS, STATE_FIELDS
from depotflow.session import new_run_folder
from depotflow.sources.inputs import read_input
from depotflow.sources.tables import Table
from depotflow.sources.topics import FolderTopic, Topic, seek_to_timestamp


def publish_recent_partner_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest 1000 partner centre state changes from the log's last ten minutes."""
    state_log = read_input(spark, data_dir, "state_log")
    warehouses = read_input(spark, data_dir, "warehouses")
    topic = FolderTopic(spark, new_run_folder(spark, "topic"))
    publishing.publish_recent_states(
        state_log, warehouses, topic, now=get_max_timestamp(state_log)
    )
    return _read_published_messages(topic, like=state_log.select(*STATE_FIELDS))


def publish_partner_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new topic with all partner centre state changes."""
    state_log = read_input(spark, data_dir, "state_log")
    topic = FolderTopic(spark, new_run_folder(spark, "topic"))
    publishing.publish_all_states(
        state_log, read_input(spark, data_dir, "warehouses"), topic
    )
    return _read_published_messages(topic, like=state_log.select(*STATE_FIELDS))


def publish_staff_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sample of 100 employee-warehouse assignments."""
    staff = read_input(spark, data_dir, "partner_staff")
    topic = FolderTopic(spark, new_run_folder(spark, "topic"))
    publishing.publish_staff(staff, topic)
    return _read_published_messages(topic, like=staff)


def publisher_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows excluded by the lookback window or limit in each ten-minute publisher run."""
    state_log = read_input(spark, data_dir, "state_log")
    return coverage.compute_publisher_coverage(
        state_log, read_input(spark, data_dir, "warehouses")
    )


def parse_state_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into typed columns, keeping any fields that can be parsed."""
    parsed = parse_messages(read_input(spark, data_dir, "state_messages"))
    return parsed.select(*POSITION_COLUMNS, "is_object", *STATE_FIELDS)


def quarantine_state_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail schema validation and return them with rejection reasons."""
    quarantine = Table(spark, new_run_folder(spark, "quarantine"), QUARANTINE_SCHEMA)
    inspection.quarantine_messages(
        read_input(spark, data_dir, "state_messages"), quarantine
    )
    n_bytes = "bigint(zeroifnull(octet_length(payload))) as n_bytes"
    return quarantine.read().selectExpr(*POSITION_COLUMNS, "msg_ts", "reason", n_bytes)


def salvage_state_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the values of messages that were rejected only for incorrect quoting."""
    return recover_quarantined_messages(
        get_invalid_messages(
            parse_messages(read_input(spark, data_dir, "state_messages"))
        )
    )


def topic_replay_from_time(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Replay messages as text from `since`, which defaults to a day before the latest message."""
    messages = read_input(spark, data_dir, "state_messages")
    replayed = seek_to_timestamp(
        messages, since or get_max_timestamp(messages, "msg_ts") - DAY
    )
    message_text = decode_utf8(col("payload")).alias("message_text")
    return replayed.select(*POSITION_COLUMNS, "msg_ts", "start_offset", message_text)


def topic_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the topic's offsets, which ingestion silently skips."""
    return inspection.find_offset_gaps(read_input(spark, data_dir, "state_messages"))


def topic_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in the topic, marking the fields its schema declares."""
    return inspection.profile_message_fields(
        read_input(spark, data_dir, "state_messages")
    )


def topic_to_daily_flow_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each partner centre's daily item counts directly from the raw messages."""
    run_dir = new_run_folder(spark, "flow-mart")
    mart = Table(
        spark,
        f"{run_dir}/mart",
        inspection.FLOW_MART_SCHEMA,
        sort_by=["wh_id", "dt_date"],
    )
    inspection.build_flow_mart(
        read_input(spark, data_dir, "state_messages"),
        read_input(spark, data_dir, "warehouses"),
        mart,
        Table(spark, f"{run_dir}/quarantine", QUARANTINE_SCHEMA),
    )
    return mart.read().drop("dt_load")


def _read_published_messages(topic: Topic, like: DataFrame) -> DataFrame:
    """Parse the topic's messages using the schema of `like`, keeping the raw JSON in `message`."""
    raw_messages = topic.read().selectExpr("string(payload) as message")
    return raw_messages.withColumn("body", from_json("message", like.schema)).select(
        "body.*", "message"
    )
