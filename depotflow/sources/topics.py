"""Message topics backed by a Kafka broker or a folder of Parquet files.

Both implementations return rows matching `schemas.MESSAGES_SCHEMA`, so jobs work with either.
"""

import json
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    spark_partition_id,
    try_element_at,
    unix_micros,
    zeroifnull,
)

from depotflow.functions.times import (
    EPOCH,
    MILLISECOND,
    from_epoch_micros,
    timestamp_literal,
    utc_now,
)
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.operators.numbering import row_index_in_partition
from depotflow.schemas import MESSAGES_SCHEMA, POSITION_COLUMNS
from depotflow.session import materialize, get_settings_with_prefix
from depotflow.sources.files import Location
from depotflow.sources.inputs import stream_parquet

KAFKA_SCHEME = "kafka://"

MAX_SEGMENT_MESSAGES = 1_000_000

StartingOffsets = Literal["earliest", "latest"]


class Topic(Protocol):
    """A partitioned log of unkeyed messages."""

    def publish(self, messages: DataFrame) -> int:
        """Publish each `payload` and return the delivered count. Raises if a delivery fails."""

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all messages, or start each partition at its first message at or after `since`."""

    def stream(
        self,
        checkpoint: str,
        start: StartingOffsets = "earliest",
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Read messages as a stream. `start` only applies to a new checkpoint."""


@dataclass(frozen=True)
class SaslPlainCredentials:
    """Credentials for SASL/PLAIN. Without `tls`, the password is sent in plaintext."""

    username: str
    password: str = field(repr=False)
    tls: bool = True

    def options(self) -> dict[str, str]:
        # A JAAS value is quoted and escaped in the same way as a JSON string.
        username, password = (
            json.dumps(value, ensure_ascii=False)
            for value in (self.username, self.password)
        )
        return {
            "kafka.security.protocol": "SASL_SSL" if self.tls else "SASL_PLAINTEXT",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username={username} password={password};"
            ),
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. The session needs Spark's `spark-sql-kafka-0-10` package."""

    spark: SparkSession
    servers: str
    name: str
    login: SaslPlainCredentials | None = None
    consumer_group: str | None = None

    def publish(self, messages: DataFrame) -> int:
        observation = Observation()
        values = messages.select(col("payload").alias("value")).observe(
            observation, _delivered_count()
        )
        options = {**self._connection(), "topic": self.name, "kafka.acks": "all"}
        values.write.format("kafka").options(**options).mode("append").save()
        return observation.get["n_delivered"]

    def read(self, since: datetime | None = None) -> DataFrame:
        options = self._subscription()
        if since:
            options["startingTimestamp"] = str(-((EPOCH - since) // MILLISECOND))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return self._messages(self.spark.read.format("kafka").options(**options).load())

    def stream(
        self,
        checkpoint: str,
        start: StartingOffsets = "earliest",
        batch_limit: int | None = None,
    ) -> DataFrame:
        options = {**self._subscription(), "startingOffsets": start}
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        records = self.spark.readStream.format("kafka").options(**options).load()
        return self._messages(records)

    def _connection(self) -> dict[str, str]:
        auth_options = self.login.options() if self.login else {}
        return {"kafka.bootstrap.servers": self.servers, **auth_options}

    def _subscription(self) -> dict[str, str]:
        group_options = (
            {"kafka.group.id": self.consumer_group} if self.consumer_group else {}
        )
        return {
            **self._connection(),
            **group_options,
            "subscribe": self.name,
            # Skip offsets that the broker has already deleted.
            "failOnDataLoss": "false",
            # Split a high-volume partition's offset range across several tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    @staticmethod
    def _messages(records: DataFrame) -> DataFrame:
        return records.select(
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("msg_offset"),
            from_epoch_micros(unix_micros("timestamp")).alias("msg_ts"),
            col("value").alias("payload"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. The first write pins `segment_messages`, the message limit per file.

    Only one publisher may write at a time. A stream reads as many whole files as its batch limit
    allows, and at least one; `StreamRun.consume` splits a file that exceeds the limit.
    """

    spark: SparkSession
    path: str
    segment_messages: int = MAX_SEGMENT_MESSAGES

    def publish(self, messages: DataFrame) -> int:
        # Each task writes to one topic partition, so offsets are assigned without a shuffle.
        partition_id = spark_partition_id().cast("bigint")
        as_of, end_offsets = self._ends()
        if end_offsets:
            self._note(f"ends/{as_of:020}").remember(lambda: list(end_offsets.items()))
        first_offset = _partition_offset(partition_id, end_offsets)
        return self.store(
            messages.select(
                partition_id.alias("partition_id"),
                (first_offset + row_index_in_partition()).alias("msg_offset"),
                timestamp_literal(utc_now()).alias("msg_ts"),
                "payload",
            )
        )

    def store(self, messages: DataFrame) -> int:
        """Append messages that already have a partition and offset, e.g. from another topic."""
        observation = Observation()
        df = messages.select(*POSITION_COLUMNS, "msg_ts", "payload").observe(
            observation, _delivered_count()
        )
        segment_size = self._note("segment_messages").remember(
            lambda: self.segment_messages
        )
        df.write.option("maxRecordsPerFile", segment_size).parquet(self.path, "append")
        return observation.get["n_delivered"]

    def read(self, since: datetime | None = None) -> DataFrame:
        messages = self.spark.read.schema(MESSAGES_SCHEMA).parquet(self.path)
        return (
            seek_to_timestamp(messages, since).drop("start_offset")
            if since
            else messages
        )

    def stream(
        self,
        checkpoint: str,
        start: StartingOffsets = "earliest",
        batch_limit: int | None = None,
    ) -> DataFrame:
        metadata_file = self._note("segment_messages")
        segment_size = (
            metadata_file.read_json()
            if metadata_file.exists()
            else self.segment_messages
        )
        max_files = batch_limit and max(1, batch_limit // segment_size)
        messages = stream_parquet(self.spark, self.path, MESSAGES_SCHEMA, max_files)
        get_offsets = self.end_offsets if start == "latest" else dict
        offsets = Location(self.spark, f"{checkpoint}/start_offsets.json").remember(
            get_offsets
        )
        if not offsets:
            return messages
        return messages.filter(
            col("msg_offset") >= _partition_offset(col("partition_id"), offsets)
        )

    def end_offsets(self) -> dict[int, int]:
        """Return each partition's end offset (its last message's offset plus one)."""
        return self._ends()[1]

    def _ends(self) -> tuple[int, dict[int, int]]:
        """Return the latest file mtime and end offsets, skipping files older than the saved offsets."""
        as_of, offsets = 0, {}
        if snapshots := self._note("ends").names():
            as_of = int(snapshots[-1])
            offsets = dict(self._note(f"ends/{snapshots[-1]}").read_json())
        if Location(self.spark, self.path).exists():
            file_mtime = unix_micros("_metadata.file_modification_time")
            recent = self.read().filter(file_mtime >= as_of).groupBy("partition_id")
            for partition, max_offset, mtime in recent.agg(
                F.max("msg_offset"), F.max(file_mtime)
            ).collect():
                as_of, offsets[partition] = max(as_of, mtime), max(
                    offsets.get(partition, 0), max_offset + 1
                )
        return as_of, offsets

    def _note(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/_notes/{name}")


def open_topic(
    spark: SparkSession,
    address: str,
    consumer_group: str | None = None,
    segment_messages: int = MAX_SEGMENT_MESSAGES,
) -> Topic:
    """Open a Kafka topic for `kafka://HOST:PORT[,HOST:PORT]/NAME`, or a folder topic otherwise.

    Credentials come from the session's `spark.depotflow.kafka.username` and `.password`, so they
    can live in a properties file. `spark.depotflow.kafka.tls=false` disables TLS. If credentials
    are set, folders are rejected: messages meant for a secured broker must not end up in a folder.
    """
    settings = get_settings_with_prefix(spark, "spark.depotflow.kafka.")
    if not address.startswith(KAFKA_SCHEME):
        if settings.keys() & {"username", "password"}:
            raise ValueError(f"a broker's login is set, but {address} is a folder")
        return FolderTopic(spark, address, segment_messages)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"expected {KAFKA_SCHEME}HOST:PORT/NAME, got {address}")
    credentials = None
    if "username" in settings:
        tls = settings.get("tls", "true").lower() != "false"
        credentials = SaslPlainCredentials(
            settings["username"], settings["password"], tls
        )
    return KafkaTopic(spark, servers, name, credentials, consumer_group)


def seek_to_timestamp(messages: DataFrame, since: datetime) -> DataFrame:
    """Return messages from each partition's `start_offset`, the first sent at or after `since`.

    As in Kafka, `since` only locates the offset. Later offsets are included regardless of timestamp.
    """
    start_offsets = (
        messages.filter(col("msg_ts") >= timestamp_literal(since))
        .groupBy("partition_id")
        .agg(F.min("msg_offset").alias("start_offset"))
    )
    joined_df = skew_aware_join(
        messages, materialize(start_offsets), ["partition_id"], "inner"
    )
    return joined_df.filter("msg_offset >= start_offset")


def _delivered_count() -> Column:
    return count("*").alias("n_delivered")


def _partition_offset(partition: Column, offsets: dict) -> Column:
    """Look up the partition in `offsets`, defaulting to 0."""
    offset_map = from_json(lit(json.dumps(offsets)), "map<string, bigint>")
    return zeroifnull(try_element_at(offset_map, partition.cast("string")))
