"""Mergeable HyperLogLog sketches for approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

# 2**14 registers: at most 16 kB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a HyperLogLog sketch."""
    return hll_sketch_agg(column, HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count, independent of insertion order.

    An unmerged sketch bases its estimate on its update history. A union with itself forces it to
    estimate from its registers, which depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
