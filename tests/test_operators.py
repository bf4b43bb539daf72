"""Tests for shared operators: parity with plain Python and partition balance under key skew."""

from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from depotflow.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    SECOND,
    elapsed,
    floor_timestamp,
)
from depotflow.operators import sliced_window
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.operators.latest import latest_per_key
from depotflow.operators.multisets import count_copies, repeat_rows, require_same_rows
from depotflow.operators.numbering import with_row_index
from depotflow.operators.quantiles import compute_exact_statistics
from depotflow.operators.sliced_window import SlicedWindow
from depotflow.session import MIN_SLICE_ROWS_SETTING
from tests.support import (
    parse_ts,
    create_df,
    get_max_partition_share,
    get_query_plan,
    collect_row_counts,
    with_settings,
)

PAIRS_SCHEMA = "key bigint, value bigint"


def make_skewed_pairs() -> list[tuple]:
    """Generate key-value pairs where key 0 has about half the rows, including many duplicates."""
    rng = Random(0)
    values = [None, *range(-300, 300), *[7] * 200]
    return [
        (rng.choice([0, rng.randrange(100)]), rng.choice(values)) for _ in range(3000)
    ]


def group_values_by_key(pairs) -> dict[int, list]:
    sorted_pairs = sorted(
        pairs, key=lambda pair: (pair[0], pair[1] is not None, pair[1] or 0)
    )
    return {
        key: [pair[1] for pair in group]
        for key, group in groupby(sorted_pairs, lambda p: p[0])
    }


def test_time_arithmetic_rounds_down_and_ignores_time_zone(spark):
    timestamps = [
        parse_ts("2025-03-09 02:30:00.999999"),
        parse_ts("2025-11-02 01:30"),
        EPOCH - MICROSECOND,
        EPOCH,
    ]
    pairs = [(start, end) for start in timestamps for end in timestamps]
    start, end = col("start"), col("end")
    result_df = create_df(
        spark, pairs, "start timestamp_ntz, end timestamp_ntz"
    ).select(elapsed(start, end, SECOND), floor_timestamp(start, HOUR))
    expected = [
        ((end - start) // SECOND, start - (start - EPOCH) % HOUR)
        for start, end in pairs
    ]
    assert collect_row_counts(result_df) == Counter(expected)


def test_latest_per_key_ranks_nulls_lowest(spark):
    df = create_df(spark, [(1, None), (1, -5), (2, None), (2, None)], PAIRS_SCHEMA)
    latest_df = latest_per_key(df, ["key"], ["value"], n_rows=count("*"))
    assert collect_row_counts(latest_df) == {(1, -5, 2): 1, (2, None, 2): 1}


def test_with_next_crosses_slices_and_distributes_hot_key(spark, as_if_large):
    window = SlicedWindow(create_df(spark, make_skewed_pairs(), PAIRS_SCHEMA), ["key"])
    expected = [
        (key, value, None if next_value == "end" else (key, next_value))
        for key, values in group_values_by_key(set(make_skewed_pairs())).items()
        for value, next_value in pairwise([*values, "end"])
    ]
    assert collect_row_counts(
        window.with_next().select("key", "value", "next")
    ) == Counter(expected)
    assert get_max_partition_share(window.with_next().filter("next.key = 0")) < 0.4


def test_large_duplicate_group_is_aggregated_before_windowing(spark):
    df = spark.range(90_000).selectExpr("0 as key", "greatest(id, 29999) as value")
    window = SlicedWindow(df, ["key"])
    assert collect_row_counts(window.rows.select("n_copies")) == {
        (30_000,): 1,
        (1,): 60_000,
    }


def test_with_first_after_skips_all_null_slices(spark, as_if_large):
    pairs = list(set(make_skewed_pairs()) - {(key, None) for key in range(100)})
    window = SlicedWindow(create_df(spark, pairs, PAIRS_SCHEMA), ["key"])
    result_df = window.with_first_after(
        window.rows, "found", expr("if(value % 97 = 0, value, null)")
    )
    expected = [
        (
            key,
            value,
            next(
                (
                    candidate
                    for candidate in values
                    if candidate > value and candidate % 97 == 0
                ),
                None,
            ),
        )
        for key, values in group_values_by_key(pairs).items()
        for value in values
    ]
    assert collect_row_counts(result_df.select("key", "value", "found")) == Counter(
        expected
    )


@pytest.mark.parametrize("key", ["id div 2", "if(id < 1500, 0, id div 2)"])
@pytest.mark.parametrize("step", ["next", "totals", "first_after"])
def test_large_window_uses_more_partitions_without_extra_shuffle(
    spark, monkeypatch, key, step
):
    df = spark.range(3000, numPartitions=4).selectExpr(f"{key} as key", "id as value")

    def apply_window():
        with with_settings(spark, {MIN_SLICE_ROWS_SETTING: "3"}):
            window = SlicedWindow(df, ["key"])
        if step == "next":
            return window.with_next()
        if step == "totals":
            return window.with_totals(col("value"))
        first_pass_df = window.with_first_after(window.rows, "second", col("value"))
        return window.with_first_after(first_pass_df, "third", col("second"))

    baseline_df = apply_window()
    monkeypatch.setattr(sliced_window, "ROWS_PER_TASK", 20, raising=False)
    repartitioned_df = apply_window()
    assert get_query_plan(repartitioned_df).count("Exchange") <= get_query_plan(
        baseline_df
    ).count("Exchange")
    assert collect_row_counts(repartitioned_df.drop("slice_no")) == collect_row_counts(
        baseline_df.drop("slice_no")
    )
    rows_with_partition_id = repartitioned_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert max(Counter(row.task for row in rows_with_partition_id).values()) < 150


def test_row_index_is_contiguous_and_avoids_single_partition(spark):
    pairs = [(key, value) for key, value in make_skewed_pairs() if value is not None]
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = with_row_index(create_df(spark, pairs, PAIRS_SCHEMA))
    assert collect_row_counts(indexed_df) == Counter(
        (i, *pair) for i, pair in enumerate(sorted(pairs))
    )
    assert max(
        collect_row_counts(indexed_df.selectExpr("input_file_name()")).values()
    ) < 0.3 * len(pairs)


@pytest.mark.parametrize("n_ranges", [1, 3])
def test_row_index_orders_by_sort_keys_first_for_any_partition_count(spark, n_ranges):
    pairs = [(key, value) for key, value in make_skewed_pairs() if value is not None]
    indexed_df = with_row_index(
        create_df(spark, pairs, PAIRS_SCHEMA), ["value"], n_ranges
    )
    sorted_pairs = sorted(pairs, key=lambda pair: pair[::-1])
    assert collect_row_counts(indexed_df) == Counter(
        (i, *pair) for i, pair in enumerate(sorted_pairs)
    )
    assert len(indexed_df.inputFiles()) == n_ranges


def test_quantiles_are_exact(spark, as_if_large):
    pairs = [*make_skewed_pairs(), (-1, None)]
    stats_df = compute_exact_statistics(
        create_df(spark, pairs, PAIRS_SCHEMA), ["key"], "value", percents=[50, 95]
    )
    expected = {-1: (1, 0, 0, None, None, None, None, None)}
    for key, values_with_nulls in group_values_by_key(make_skewed_pairs()).items():
        values = [value for value in values_with_nulls if value is not None]
        n = len(values)
        mean = pytest.approx(sum(values) / len(values))
        quantiles = values[(n - 1) // 2], values[(95 * n - 1) // 100]
        counts = len(values_with_nulls), n, len(set(values))
        expected[key] = (*counts, values[0], values[-1], mean, *quantiles)
    assert {row.key: row[1:] for row in stats_df.collect()} == expected


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    skewed_df = create_df(
        spark, [*make_skewed_pairs(), *[(None, 1)] * 50], "key int, value bigint"
    )
    lookup_rows = [
        (0, "hot"),
        (0, "hot"),
        (0, None),
        (1, "one"),
        (None, "none"),
        (999, "unused"),
    ]
    lookup_df = create_df(spark, lookup_rows, "key bigint, name string")
    joined_df = skew_aware_join(skewed_df, lookup_df, ["key"], how)
    assert "_salt" in get_query_plan(joined_df)
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("value", ["id", "0"])
def test_salted_join_distributes_hot_key_even_with_identical_rows(
    spark, as_if_large, value
):
    skewed_df = spark.range(6400, numPartitions=64).selectExpr(
        "0 as key", f"{value} as value"
    )
    joined_df = skew_aware_join(
        skewed_df, spark.range(100).toDF("key"), ["key"], "inner"
    )
    assert get_max_partition_share(joined_df) < 0.4


def test_small_lookup_table_is_broadcast_without_salting(spark):
    plan = get_query_plan(
        skew_aware_join(spark.range(10**9), spark.range(100), ["id"], "inner")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_broadcast_threshold_is_read_from_dataframe_session(spark):
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100b")
    skewed_df = low_threshold_session.range(10_000).selectExpr("id % 2 as id")
    assert "_salt" in get_query_plan(
        skew_aware_join(skewed_df, low_threshold_session.range(100), ["id"], "inner")
    )


def test_count_copies_uses_null_safe_equality(spark):
    left_df = create_df(spark, [(1, None)] * 2, PAIRS_SCHEMA)
    right_df = create_df(spark, [(1, None), (None, 1)], PAIRS_SCHEMA)
    assert collect_row_counts(count_copies(left=left_df, right=right_df)) == {
        (1, None, 2, 1): 1,
        (None, 1, 0, 1): 1,
    }


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        create_df(spark, [(1, 30_001), (2, 1000), (3, 0)], PAIRS_SCHEMA), "value"
    )
    assert collect_row_counts(repeated_df) == {(1,): 30_001, (2,): 1000}
    assert get_max_partition_share(repeated_df) < 0.4


@pytest.mark.parametrize("others", [[(1, None)], [(None, 1)] * 2, [(2, None)] * 2, []])
def test_require_same_rows_raises_on_different_values_or_counts(spark, others):
    df = create_df(spark, [(1, None)] * 2, PAIRS_SCHEMA)
    require_same_rows(df, df, "copy")
    with pytest.raises(RuntimeError, match="differ after the copy"):
        require_same_rows(df, create_df(spark, others, PAIRS_SCHEMA), "copy")
