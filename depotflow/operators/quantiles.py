"""Exact quantiles for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lag

from depotflow.operators.sliced_window import SlicedWindow


def compute_exact_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    merge_equal: bool = False,
) -> DataFrame:
    """Compute exact statistics of a numeric column for each key, using a `SlicedWindow`.

    Returns `n_rows` and, over the non-null values, `n_values`, `n_distinct`, `min_value`,
    `max_value`, `mean_value` and `pP` for each percentile P: the value at rank ceil(P * n / 100).
    Spark's built-in exact percentiles would load each group's values into a single task's memory.
    """
    window = SlicedWindow(
        df.select(*keys, col(value_col).alias("value")), keys, merge_equal
    )
    quantiles = [
        expr(
            f"min(if(100 * (before + n_copies) >= {percent} * total, value, null)) p{percent}"
        )
        for percent in percents
    ]
    return (
        window.with_totals(expr("if(value is null, 0, n_copies)"))
        .withColumn("previous", lag("value").over(window.spec))
        .groupBy(*keys)
        .agg(
            expr("sum(n_copies) as n_rows"),
            expr("max(total) as n_values"),
            expr("count_if(value is distinct from previous) as n_distinct"),
            expr("min(value) as min_value"),
            expr("max(value) as max_value"),
            expr("try_divide(sum(double(value) * n_copies), max(total)) as mean_value"),
            *quantiles,
        )
    )
