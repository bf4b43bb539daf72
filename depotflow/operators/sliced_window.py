"""Skew-resistant window operations that stay parallel when one key dominates the table.

A standard window sorts all rows of a key in one task. This module splits each hot key into slices
of consecutive rows, treats each slice as a separate window partition, and propagates the required
state between slices. As in range partitioning, the boundaries are randomly sampled rows. They only
affect load balancing: every row is processed, and results do not depend on the boundaries.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    last,
    lead,
    lit,
    min_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from depotflow.session import cached, get_min_slice_rows, get_shuffle_partitions

SLICES_PER_TASK = 16

# Target row count per task for large tables, which bounds the memory used by each task's sort.
ROWS_PER_TASK = 500_000

# A key with fewer boundaries than this fills only a small part of one task and is not split.
MIN_BOUNDARIES_PER_KEY = 4

# Caps the number of boundaries, and therefore everything this module collects or broadcasts.
MAX_BOUNDARIES = 65_536

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class SlicedWindow:
    """A window partitioned by `keys` and ordered by the other columns, left to right, nulls first.

    `df` is read more than once, so it should be a scan or cached. Keys must not be null. Duplicate
    rows cannot be split across slices, so if the sampled boundaries contain duplicates, identical
    rows of hot keys are pre-aggregated before the shuffle. Set `merge_equal` to pre-aggregate all
    keys when most rows are duplicates.

    Attributes:
        rows: The input with `slice_no` and `n_copies`, the number of input rows a row represents.
        spec: The window specification for a single slice.
        is_cut: Whether a row's key is split into multiple slices, or None if no key is split.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], merge_equal: bool = False):
        self._keys = list(keys)
        self._order = [name for name in df.columns if name not in keys]
        df = df.select(*keys, *self._order)
        self._row = struct(*df.columns)
        self._key_hash = f"xxhash64({', '.join(keys)})"
        self._slices = Window.partitionBy(*keys).orderBy("slice_no")
        self.spec = Window.partitionBy(*keys, "slice_no").orderBy(*self._order)

        # Sample about one row per minimum-size slice, which also estimates the table size.
        min_slice_rows = get_min_slice_rows(df)
        with cached(df.sample(fraction=1 / min_slice_rows, seed=0)) as sample:
            sample_size = sample.count()
            self._n_tasks = math.ceil(sample_size * min_slice_rows / ROWS_PER_TASK)
            hot_key_hashes, boundaries = self._choose_cuts(sample, sample_size)
        aggregated = df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))
        counted = aggregated if merge_equal else df.selectExpr("*", "1L as n_copies")
        if not boundaries:
            self.is_cut = None
            self.rows = counted.withColumn("slice_no", lit(0))
            return
        self.is_cut = expr(
            f"{self._key_hash} in ({', '.join(map(str, hot_key_hashes))})"
        )
        self._cuts = from_json(
            lit(f"[{','.join(boundaries)}]"), ArrayType(df.schema.toNullable())
        )
        if len(set(boundaries)) < len(boundaries) and not merge_equal:
            counted = counted.filter(~self.is_cut).union(aggregated.filter(self.is_cut))
        slice_no = when(
            self.is_cut, self._count_cuts_reached(len(boundaries))
        ).otherwise(0)
        self.rows = counted.withColumn("slice_no", slice_no)

    def with_next(self) -> DataFrame:
        """Return distinct rows with the key's next row as a `next` struct, null for the last."""
        # Applying lead() to the whole row as a struct would shuffle a second copy of it.
        lead_columns = (lead(name).over(self.spec).alias(name) for name in self._order)
        next_row = when(
            lead(lit(True)).over(self.spec), struct(*self._keys, *lead_columns)
        )
        if self.is_cut is not None:
            # A boundary is the first row of a slice, so it follows the previous slice's last row.
            boundary = get(self._cuts, col("slice_no"))
            same_key = lit(True)
            for key in self._keys:
                same_key &= boundary[key] == col(key)
            next_row = coalesce(next_row, when(same_key, boundary))
        df = self._spread(self.rows.drop("n_copies")).withColumn("next", next_row)
        return df.filter(~col("next").eqNullSafe(self._row))

    def with_totals(self, weight: Column) -> DataFrame:
        """Add the per-key exclusive prefix sum (`before`) and overall sum (`total`) of `weight`."""
        if self.is_cut is None:
            return self._spread(self.rows).select(
                "*", *_prefix_sum_and_total(weight, self.spec)
            )
        carry_expr = struct(*_prefix_sum_and_total(col("_summary"), self._slices))
        return (
            self._spread(self._with_carry(self.rows, F.sum(weight), carry_expr))
            .select("*", *_prefix_sum_and_total(weight, self.spec))
            .withColumn("before", expr("before + nvl(_carry.before, 0)"))
            .withColumn("total", coalesce("_carry.total", "total"))
            .drop("_carry")
        )

    def with_first_after(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column `name` with the first non-null `value` among the key's subsequent rows.

        `df` must be `self.rows`, optionally with extra columns, so that calls can be chained.
        """
        # Reversing the sort order makes this a running frame, which takes linear time.
        reverse_window = self.spec.orderBy(*map(desc, self._order)).rowsBetween(
            *_PRECEDING_FRAME
        )
        next_in_slice = last(value, ignorenulls=True).over(reverse_window)
        if self.is_cut is None:
            return self._spread(df).withColumn(name, next_in_slice)
        first_in_slice = min_by(value, when(value.isNotNull(), self._row))
        later_slices = self._slices.orderBy(desc("slice_no")).rowsBetween(
            *_PRECEDING_FRAME
        )
        carry_expr = last("_summary", ignorenulls=True).over(later_slices)
        df = self._spread(self._with_carry(df, first_in_slice, carry_expr))
        return df.withColumn(name, coalesce(next_in_slice, "_carry")).drop("_carry")

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition a large table for the window so partitions do not grow with the input."""
        spark = df.sparkSession
        if self._n_tasks <= min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        ):
            return df
        # Spark drops a constant `slice_no` from the window's keys, and would then shuffle again.
        partition_keys = (
            self._keys if self.is_cut is None else [*self._keys, "slice_no"]
        )
        return df.repartition(self._n_tasks, *partition_keys)

    def _choose_cuts(
        self, sample: DataFrame, sample_size: int
    ) -> tuple[set[int], list[str]]:
        """Return the hot key hashes and their sorted slice boundary rows, serialized as JSON."""
        n_tasks = max(self._n_tasks, get_shuffle_partitions(sample.sparkSession))
        n_slices = min(sample_size, SLICES_PER_TASK * n_tasks, MAX_BOUNDARIES // 2)
        if n_slices < MIN_BOUNDARIES_PER_KEY:
            return set(), []
        row_json = to_json(
            self._row, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        )
        candidates = (
            sample.sample(fraction=n_slices / sample_size, seed=1)
            .orderBy(*sample.columns)
            .limit(2 * n_slices)
            .select(expr(self._key_hash), row_json)
            .collect()
        )
        boundary_counts = Counter(key for key, _ in candidates)
        hot_key_hashes = {
            key
            for key, count in boundary_counts.items()
            if count >= MIN_BOUNDARIES_PER_KEY
        }
        return hot_key_hashes, [row for key, row in candidates if key in hot_key_hashes]

    def _count_cuts_reached(self, n_boundaries: int) -> Column:
        """Count the boundaries at or before the current row using binary search."""

        def advance_offset(offset: Column, step: Column) -> Column:
            boundary_reached = get(self._cuts, offset + step - 1) <= self._row
            return when(boundary_reached, offset + step).otherwise(offset)

        steps = [2**power for power in reversed(range(n_boundaries.bit_length()))]
        return aggregate(lit(steps), lit(0), advance_offset)

    def _with_carry(
        self, df: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        """Add `_carry` by evaluating `carry_expr` over one `_summary` per slice of a hot key."""
        slice_keys = [*self._keys, "slice_no"]
        summaries = (
            df.filter(self.is_cut)
            .groupBy(*slice_keys)
            .agg(summary_expr.alias("_summary"))
        )
        # Safe to broadcast: hot keys have fewer than 2 * MAX_BOUNDARIES slices in total.
        carry_values = broadcast(
            summaries.select(*slice_keys, carry_expr.alias("_carry"))
        )
        return df.join(carry_values, slice_keys, "left")


def _prefix_sum_and_total(value: Column, spec: WindowSpec) -> list[Column]:
    prefix_sum = coalesce(
        F.sum(value).over(spec.rowsBetween(*_PRECEDING_FRAME)), lit(0)
    )
    return [
        prefix_sum.alias("before"),
        F.sum(value).over(spec.rowsBetween(*_UNBOUNDED_FRAME)).alias("total"),
    ]
