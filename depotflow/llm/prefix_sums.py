"""Distributed prefix sums over groups that are too large for one task.

Each group is sharded by the leading bits of a hash, which preserves hash order. A row's prefix sum
is its prefix sum within the shard plus the totals of all preceding shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, shiftright, xxhash64

from depotflow.operators.hot_keys import HotKeys
from depotflow.session import materialize, get_shuffle_partitions

# Rows with the same hash share a shard, so hashes above this row count are salted to avoid skew.
MAX_ROWS_PER_HASH = 100

_SHARDS_PER_TASK = 8


def salt_duplicate_hashes(df: DataFrame) -> DataFrame:
    """Salt `draw` hashes shared by more than `MAX_ROWS_PER_HASH` rows, such as duplicate rows.

    Rows with the same hash are numbered file by file and rehashed with their row number. The set of
    new values for a hash depends only on its row count, not on the cluster or the partitioning.
    """
    hot_hashes = (
        df.groupBy("draw")
        .count()
        .filter(col("count") > MAX_ROWS_PER_HASH)
        .select("draw")
    )
    if hot_hashes.isEmpty():
        return df
    hot_hashes = materialize(hot_hashes)
    hot_keys = HotKeys(df, ["draw"])
    hot_rows = materialize(hot_keys.join(df, hot_hashes, "semi"))
    with_metadata = hot_rows.select("*", "_metadata.file_path", "_metadata.row_index")
    partition_cols = ["draw", "file_path"]
    file_offset = exclusive_prefix_sum(
        col("count"), Window.partitionBy("draw").orderBy("file_path")
    )
    offsets = (
        with_metadata.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, file_offset.alias("n_before"))
    )
    salt = col("n_before") + row_number().over(
        Window.partitionBy(partition_cols).orderBy("row_index")
    )
    salted = with_metadata.join(offsets, partition_cols).withColumn(
        "draw", xxhash64("draw", salt)
    )
    return salted.select(df.columns).unionByName(hot_keys.join(df, hot_hashes, "anti"))


def get_shard_id(spark: SparkSession, hash_col: Column) -> Column:
    """Map a 64-bit hash to a shard ID, using enough shards to spread one group over all tasks."""
    return shiftright(hash_col, 64 - _shard_bits(spark))


def with_shard_prefix_sums(
    shards: DataFrame, group_col: str, order_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `earlier`, the exclusive prefix sum of `total` per group, by `order_cols` and `shard`.

    The sum is computed hierarchically, so each window partition is bounded by the cardinality of
    one column in `order_cols` or by the square root of the shard count.
    """
    total_type = shards.schema["total"].dataType
    shard_group = shiftright("shard", _shard_bits(shards.sparkSession) // 2)

    def add_prefix_sums(df: DataFrame, level_cols: list[str]) -> DataFrame:
        *parent_cols, sort_col = level_cols
        local_sum = exclusive_prefix_sum(
            col("total"), Window.partitionBy(*parent_cols).orderBy(sort_col)
        )
        if parent_cols == [group_col]:
            return df.withColumn("earlier", local_sum.cast(total_type))
        totals = df.groupBy(*parent_cols).agg(
            F.sum("total").cast(total_type).alias("total")
        )
        joined = df.join(
            add_prefix_sums(totals, parent_cols).drop("total"), parent_cols
        )
        return joined.withColumn(
            "earlier", (col("earlier") + local_sum).cast(total_type)
        )

    level_cols = [group_col, *order_cols, "bundle", "shard"]
    return add_prefix_sums(shards.withColumn("bundle", shard_group), level_cols).drop(
        "bundle", "total"
    )


def exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    """Sum `value` over the preceding rows of an ordered window, returning 0 for the first row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def _shard_bits(spark: SparkSession) -> int:
    return (_SHARDS_PER_TASK * get_shuffle_partitions(spark)).bit_length()
