"""Assign consecutive row indices without moving all data to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from depotflow.session import materialize


def row_index_in_partition() -> Column:
    """Return each row's 0-based index within its partition."""
    partition_id = spark_partition_id().cast("bigint")
    return monotonically_increasing_id() - shiftleft(partition_id, 33)


def with_row_index(
    df: DataFrame, keys: Sequence[str] = (), n_partitions: int | None = None
) -> DataFrame:
    """Add a 0-based `index` column, ordered by `keys` and then by the remaining columns.

    Each range partition is sorted and numbered, then offset by the sizes of earlier partitions.
    The partitions are materialized in between, since Spark would resample their bounds on each read.

    To find the bounds, Spark collects about 300 rows per partition. `n_partitions` defaults to the
    shuffle partition count. With `keys`, which should be nearly unique, it collects only those columns.
    """
    sort_cols = [*keys, *(name for name in df.columns if name not in keys)]
    partition_args = [n_partitions] if n_partitions else []
    partitioned_df = materialize(
        df.repartitionByRange(*partition_args, *(keys or sort_cols))
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_place": row_index_in_partition()}
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    index_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _place as index"
    return partitioned_df.selectExpr(index_expr, *df.columns)
