"""Helpers for finding the latest row per key and the latest timestamp in a table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from depotflow.functions.times import EPOCH, timestamp_literal, utc_now


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key, ordered by the `recency` columns with nulls lowest.

    `aggregates` are additional aggregations over all rows of each key. Using an aggregation rather
    than a window means each task shuffles only one row per key. Also supports streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *recency)]
    latest = F.max(struct(*recency, *value_cols)).alias("_latest")
    output_cols = [name if name in keys else f"_latest.{name}" for name in df.columns]
    return (
        df.groupBy(*keys)
        .agg(latest, *(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(*output_cols, *aggregates)
    )


def get_max_timestamp(df: DataFrame, column: str = "dt_load") -> datetime:
    """Return the maximum timestamp in a column, or 1970-01-01 if there are no rows."""
    return df.agg(F.max(column)).first()[0] or EPOCH


def with_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Set `dt_load` to `load_time` on every row, defaulting to the current UTC time."""
    return df.withColumn("dt_load", timestamp_literal(load_time or utc_now()))
