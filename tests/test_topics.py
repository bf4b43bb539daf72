"""Test folder-backed topics and the options passed to Spark's Kafka connector. Credentials are fake."""

import json
import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from depotflow.operators.messages import QUARANTINE_SCHEMA
from depotflow.plans.topic import publishing, queries
from depotflow.plans.topic.coverage import compute_publisher_coverage
from depotflow.plans.topic.inspection import quarantine_messages
from depotflow.schemas import INPUT_SCHEMAS, MESSAGES_SCHEMA, STATE_LOG_SCHEMA
from depotflow.sources.inputs import read_input
from depotflow.sources.tables import Table
from depotflow.sources.topics import FolderTopic, open_topic
from depotflow.streaming.queries import secured_broker_exchange
from tests.support import parse_ts, create_df, collect_row_counts, with_settings

TOPIC_URL = "kafka://one.example:9092,two.example:9092/states"
CREDENTIALS_CONF = {
    "spark.depotflow.kafka.username": "tester",
    "spark.depotflow.kafka.password": 'not"re\\al',
}
NOW = parse_ts("2025-05-20 08:00")


@pytest.fixture
def connector_options(spark, monkeypatch) -> dict[str, str]:
    """Stub the Kafka connector to capture read and write options. Reads return a single record."""
    record_df = spark.sql("""
        select 3 as partition, 7L as offset, timestamp '2025-05-20 08:00:00Z' as timestamp,
            binary('text') as value
    """)
    captured_options = {}

    def capture_options(builder, **options):
        captured_options.update(options)
        return builder

    original_format = DataFrameWriter.format
    for builder_class in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(builder_class, "options", capture_options)
        monkeypatch.setattr(
            builder_class,
            "format",
            lambda reader, name: capture_options(reader, format=name),
        )
        monkeypatch.setattr(builder_class, "load", lambda reader: record_df)
    monkeypatch.setattr(DataFrameWriter, "options", capture_options)
    monkeypatch.setattr(
        DataFrameWriter,
        "format",
        lambda writer, name: original_format(
            capture_options(writer, format=name), "noop"
        ),
    )
    return captured_options


def create_payloads_df(spark, n_messages: int):
    return spark.range(n_messages, numPartitions=2).selectExpr(
        "binary(string(id)) as payload"
    )


def test_publisher_configures_sasl_and_acks_all(spark, connector_options):
    with with_settings(spark, CREDENTIALS_CONF):
        topic = open_topic(spark, TOPIC_URL)
    assert topic.publish(create_payloads_df(spark, 5)) == 5
    assert connector_options == {
        "format": "kafka",
        "topic": "states",
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "kafka.acks": "all",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            r'username="tester" password="not\"re\\al";'
        ),
    }
    assert "not" not in repr(topic.login)


def test_consumer_sets_group_id_starting_offsets_and_batch_limit(
    spark, connector_options
):
    with with_settings(
        spark, {**CREDENTIALS_CONF, "spark.depotflow.kafka.tls": "false"}
    ):
        messages_df = open_topic(spark, TOPIC_URL, "readers").stream(
            "unused", "latest", batch_limit=50
        )
    assert collect_row_counts(messages_df) == {(3, 7, NOW, b"text"): 1}
    assert messages_df.dtypes == create_df(spark, [], MESSAGES_SCHEMA).dtypes
    assert connector_options.items() >= {
        ("subscribe", "states"),
        ("kafka.group.id", "readers"),
        ("kafka.security.protocol", "SASL_PLAINTEXT"),
        ("startingOffsets", "latest"),
        ("maxOffsetsPerTrigger", "50"),
        ("failOnDataLoss", "false"),
    }


def test_replay_passes_starting_timestamp_to_connector(spark, connector_options):
    open_topic(spark, TOPIC_URL).read(since=parse_ts("1970-01-01 00:00:01.000001"))
    assert connector_options["startingTimestamp"] == "1001"
    assert "kafka.sasl.mechanism" not in connector_options


def test_kafka_url_requires_topic_name(spark):
    with pytest.raises(ValueError, match="HOST:PORT/NAME"):
        open_topic(spark, "kafka://one.example:9092")


def test_folder_topic_assigns_contiguous_offsets(spark, tmp_path):
    topic = open_topic(spark, f"{tmp_path}/topic")
    assert [topic.publish(create_payloads_df(spark, n)) for n in (6, 4)] == [6, 4]
    offset_counts = collect_row_counts(
        topic.read().select("partition_id", "msg_offset")
    )
    assert offset_counts == Counter(
        (partition, offset) for partition in (0, 1) for offset in range(5)
    )


def test_publish_raises_on_delivery_failure(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Exception, match="file"):
        FolderTopic(spark, f"{tmp_path}/file/topic").publish(
            create_payloads_df(spark, 1)
        )


def test_publisher_sends_latest_rows_and_coverage_counts_skipped_rows(spark, tmp_path):
    minutes_ago = {1: 0, 2: 10, 3: 10, 4: 10.001, 5: -60}
    scans = [
        (item_id, NOW - timedelta(minutes=age), 0, None, 1, NOW)
        for item_id, age in minutes_ago.items()
    ]
    log_df = create_df(spark, [*scans, (6, NOW, 0, None, 2, NOW)], STATE_LOG_SCHEMA)
    warehouses_df = create_df(spark, [(1, 1), (2, None)], INPUT_SCHEMAS["warehouses"])
    topic = FolderTopic(spark, f"{tmp_path}/topic")

    assert (
        publishing.publish_recent_states(log_df, warehouses_df, topic, NOW, limit=3)
        == 3
    )
    messages = topic.read().orderBy("msg_offset").collect()
    assert [json.loads(message.payload)["shk_id"] for message in messages] == [5, 1, 2]
    assert collect_row_counts(
        compute_publisher_coverage(log_df, warehouses_df, limit=3)
    ) == {(NOW, 5, 1, 4, 1): 1}


def test_staff_sample_is_subset_of_assigned_staff(spark, odd_dir, odd_rows):
    sample = queries.publish_staff_sample(spark, odd_dir).collect()
    assigned_staff = Counter(
        row for row in odd_rows["partner_staff"] if row[1] is not None
    )
    assert len(sample) == 100 and Counter(row[:2] for row in sample) < assigned_staff
    for employee_id, wh_id, message in sample:
        assert list(json.loads(message).items()) == [
            ("employee_id", employee_id),
            ("wh_id", wh_id),
        ]


def test_broker_exchange_round_trips_all_assigned_staff(spark, odd_dir, odd_rows):
    received_df = secured_broker_exchange(spark, odd_dir).select(
        "employee_id", "wh_id", "transport"
    )
    expected_rows = [
        (*row, "folder") for row in odd_rows["partner_staff"] if row[1] is not None
    ]
    assert collect_row_counts(received_df) == Counter(expected_rows)


def test_broker_exchange_with_credentials_rejects_folder_topic(spark, odd_dir):
    with with_settings(spark, CREDENTIALS_CONF), pytest.raises(
        ValueError, match="is a folder"
    ):
        secured_broker_exchange(spark, odd_dir)


def test_broker_exchange_passes_credentials_and_group_id(
    spark, odd_dir, tmp_path, monkeypatch
):
    """Stub the Kafka connector with a local folder and check the options passed to it."""
    captured_options = []
    folder = f"{tmp_path}/records"
    original_load = DataStreamReader.load

    def capture_options(builder, **options):
        captured_options.append(options)
        return builder.option("path", folder)

    def load_records(reader):
        values_df = original_load(reader.schema("value binary"))
        return values_df.selectExpr(
            "0 as partition", "0L as offset", "now() as timestamp", "value"
        )

    for builder_class in (DataFrameWriter, DataStreamReader):
        monkeypatch.setattr(builder_class, "options", capture_options)
        monkeypatch.setattr(builder_class, "format", lambda builder, name: builder)
    monkeypatch.setattr(DataStreamReader, "load", load_records)
    with with_settings(
        spark, {**CREDENTIALS_CONF, "spark.depotflow.staffTopic": TOPIC_URL}
    ):
        received_df = secured_broker_exchange(spark, odd_dir)

    assert set(collect_row_counts(received_df.select("transport"))) == {("kafka",)}
    producer_options, consumer_options = filter(None, captured_options)
    assert consumer_options["kafka.group.id"] == "depotflow-staff"
    for options in (producer_options, consumer_options):
        assert options["kafka.sasl.mechanism"] == "PLAIN"
        assert 'username="tester"' in options["kafka.sasl.jaas.config"]


def test_publisher_skips_old_partitions_and_old_topic_files(spark, tmp_path):
    scans = [(n, NOW - timedelta(days=n), 0, None, 1, NOW) for n in (0, 1)]
    scans_df = create_df(spark, scans, STATE_LOG_SCHEMA).selectExpr(
        "*", "date(dt) as dt_date"
    )
    scans_df.write.partitionBy("dt_date").parquet(f"{tmp_path}/state_log.parquet")
    warehouses_df = create_df(spark, [(1, 1)], INPUT_SCHEMAS["warehouses"])
    topic = FolderTopic(spark, f"{tmp_path}/topic")

    def publish():
        log_df = read_input(spark, str(tmp_path), "state_log")
        assert publishing.publish_recent_states(log_df, warehouses_df, topic, NOW) == 1

    publish()
    old_files = [
        *tmp_path.glob("topic/*.parquet"),
        *tmp_path.glob("*/dt_date=2025-05-19/*.parquet"),
    ]
    publish()
    publish()
    for file in old_files:
        # Corrupt the file so that any attempt to read it fails.
        mtime = file.stat().st_mtime
        file.write_text("no Parquet")
        os.utime(file, (mtime, mtime))
    publish()
    assert len(old_files) == 2 and topic.end_offsets() == {0: 4}


def test_quarantined_messages_are_counted_by_reason(spark, odd_dir, tmp_path):
    quarantine = Table(spark, str(tmp_path), QUARANTINE_SCHEMA)
    counts = quarantine_messages(
        read_input(spark, odd_dir, "state_messages"), quarantine
    )
    assert counts == dict(quarantine.read().groupBy("reason").count().collect())
