"""Schema-agnostic consumers: one writes payloads as text, the other records a batch ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from depotflow.operators.messages import decode_messages
from depotflow.sources.tables import Batch, Table
from depotflow.sources.topics import StartingOffsets, Topic
from depotflow.streaming.runner import StreamRun

MESSAGE_TEXTS_SCHEMA = (
    "partition_id bigint, msg_offset bigint, message_text string, n_bytes bigint"
)

BATCH_LEDGER_SCHEMA = """
    batch_id bigint, partition_id bigint, n_messages bigint, n_bytes bigint, first_offset bigint,
    last_offset bigint
"""

# The console sink prints entire batches, so keep them small.
CONSOLE_BATCH_LIMIT = 1000


def consume_text(
    topic: Topic,
    run: StreamRun,
    folder: str | None = None,
    start: StartingOffsets = "earliest",
) -> StreamingQuery:
    """Write each message's text to a Parquet folder, or to the console if no folder is given.

    A read error fails the stream. Invalid UTF-8 does not; it decodes to null.
    """
    if folder:
        decoded_df = decode_messages(topic.stream(run.checkpoint, start))
        return run.start(
            decoded_df.writeStream.format("parquet").option("path", folder)
        )
    decoded_df = decode_messages(
        topic.stream(run.checkpoint, start, CONSOLE_BATCH_LIMIT)
    )
    return run.start(
        decoded_df.writeStream.format("console").options(truncate=False, numRows=2**30)
    )


def write_batch_ledger(
    topic: Topic, ledger: Table, run: StreamRun, batch_limit: int
) -> StreamingQuery:
    """Record per-partition counts and offsets for each batch of at most `batch_limit` messages."""

    def write_batch(messages: DataFrame, batch: Batch) -> dict[str, int]:
        entries = messages.groupBy("partition_id").agg(
            lit(batch.number).alias("batch_id"),
            count("*").alias("n_messages"),
            zeroifnull(F.sum(octet_length("payload"))).alias("n_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        return {"entries": ledger.append(entries, batch)}

    return run.consume(topic, write_batch, [ledger], batch_limit)


def summarize_ledger(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries by partition."""
    return entries.groupBy("partition_id").agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        count("*").alias("n_batches"),
    )
