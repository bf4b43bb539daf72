"""Compare DataFrames as multisets, taking duplicate rows into account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnull,
    least,
    lit,
    sequence,
    xxhash64,
)

from depotflow.session import get_shuffle_partitions

COPIES_PER_CHUNK = 1000


class RowMismatchError(RuntimeError):
    """Raised when two tables that should contain the same rows differ."""


def count_copies(**named_dfs: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences per input, in columns named after the keyword arguments.

    Uses a union and one aggregation instead of an outer join: this needs a single shuffle,
    pre-aggregates duplicates before it, and treats nulls as equal.
    """
    tagged_dfs = [
        df.withColumn("_side", lit(index))
        for index, df in enumerate(named_dfs.values())
    ]
    union_df = tagged_dfs[0]
    for df in tagged_dfs[1:]:
        union_df = union_df.unionByName(df)
    return union_df.groupBy(*union_df.columns[:-1]).agg(
        *(
            count_if(col("_side") == index).alias(name)
            for index, name in enumerate(named_dfs)
        )
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, distributing its copies across partitions in chunks."""
    chunk_starts = sequence(lit(1), col(count_col), lit(COPIES_PER_CHUNK))
    chunk_end = least(col("_start") + (COPIES_PER_CHUNK - 1), col(count_col))
    return (
        df.filter(col(count_col) > 0)
        .withColumn("_start", explode(chunk_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_start")
        .withColumn("_copy", explode(sequence("_start", chunk_end)))
        .drop(count_col, "_start", "_copy")
    )


def checksum(df: DataFrame) -> int:
    """Compute a checksum that is independent of row order."""
    return int(df.agg(F.sum(_row_hash(df.columns))).first()[0] or 0) % 2**63


def require_same_rows(
    expected_df: DataFrame, actual_df: DataFrame, step_name: str
) -> None:
    """Raise `RowMismatchError` if the row counts or the sums of the row hashes differ.

    Scans each DataFrame once and does not shuffle the input rows.
    """
    row_hash = _row_hash(expected_df.columns)
    signed_hashes_df = expected_df.select(
        lit(1).alias("n"), row_hash.alias("hash")
    ).union(actual_df.select(lit(-1), -row_hash))
    count_difference, hash_difference = signed_hashes_df.agg(
        F.sum("n"), F.sum("hash")
    ).first()
    if count_difference or hash_difference:
        raise RowMismatchError(
            f"the rows differ after the {step_name}: their number is off by {-count_difference}"
        )


def _row_hash(columns: list[str]) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(*columns, *(isnull(name) for name in columns)).cast(
        "decimal(20, 0)"
    )
