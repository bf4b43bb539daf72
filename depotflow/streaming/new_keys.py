"""Detect first-seen keys in a stream, at a cost that depends only on the batch size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def mark_new_keys(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """In update mode, emit each key once per batch with running `aggregates` and an `is_new` flag.

    Keys are tracked in Spark's state store. `dropDuplicates` would also work, but it shuffles all
    rows of a key to one task, whereas an aggregation combines them map-side first. A batch is
    identified by its timestamp, which Spark preserves when it replays the batch.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(is_new, *aggregates)
