"""Data skew tests: a third of all rows may share an ID and text without overloading one task."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr

from depotflow.llm import sieve
from depotflow.llm.mixing import mix_sources, weights_by_source
from depotflow.llm.near_duplicates import drop_near_duplicates
from depotflow.llm.packing import pack_pieces
from depotflow.llm.prefix_sums import (
    MAX_ROWS_PER_HASH,
    get_shard_id,
    salt_duplicate_hashes,
)
from depotflow.llm.quality_rules import keep_good_documents
from depotflow.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpus import generate_text, table, with_conflicting_columns

N_REPEATS = MAX_ROWS_PER_HASH + 50
DISTINCT_ROWS = [(n, generate_text(n, 60), "web") for n in range(2 * N_REPEATS)]


@pytest.fixture
def full_sieve(monkeypatch):
    """Saturate the membership filter to force false positives, as billions of keys would."""
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)


def run_operator(operator, spark, rows) -> Counter:
    docs = with_conflicting_columns(table(spark, rows)).withColumn(
        "tags", expr("map('a', 1)")
    )
    result_df = operator(docs.repartition(5))
    assert result_df.dtypes == docs.dtypes
    return Counter(row[:3] for row in result_df.collect())


def test_salting_affects_only_hot_keys_and_is_independent_of_partitioning(
    spark, as_if_large
):
    rows = [(7, "large")] * 900 + [(8, "small")] * MAX_ROWS_PER_HASH + [(9, "single")]
    hashed_df = table(spark, rows, "draw bigint, name string")
    shard = get_shard_id(spark, col("draw"))
    single_partition_rows, multi_partition_rows = (
        sorted(
            salt_duplicate_hashes(hashed_df.repartition(n))
            .withColumn("shard", shard)
            .collect()
        )
        for n in (1, 6)
    )
    assert single_partition_rows == multi_partition_rows
    assert [row[:2] for row in single_partition_rows if row.name != "large"] == rows[
        900:
    ]
    salted_rows = [row for row in single_partition_rows if row.name == "large"]
    assert len({row.draw for row in salted_rows}) == len(salted_rows) == 900
    assert max(Counter(row.shard for row in salted_rows).values()) < 30


def test_duplicate_rows_are_resampled_to_source_target(spark, as_if_large):
    duplicate_row = (None, generate_text(999, 60), "feed")
    weights = weights_by_source({"web": 1, "feed": 1})
    rows = DISTINCT_ROWS + [duplicate_row] * N_REPEATS
    mixed = run_operator(lambda docs: mix_sources(docs, weights), spark, rows)
    assert mixed[duplicate_row] == len(rows) // 2 and mixed.total() == len(rows)


def test_duplicate_pieces_are_packed_without_overlap(spark, as_if_large):
    rows = [(n, 0, 1 + n % 64) for n in range(2 * N_REPEATS)] + [
        (None, 0, 20)
    ] * N_REPEATS
    packed = pack_pieces(
        table(spark, rows, "doc_id long, piece int, length long"), 64
    ).collect()
    assert Counter(row[:3] for row in packed) == Counter(rows)
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= 64


def test_duplicate_rows_are_all_kept_or_all_rejected(spark, as_if_large, full_sieve):
    valid_rows = DISTINCT_ROWS + [(None, generate_text(999, 60), "feed")] * N_REPEATS
    invalid_rows = [(None, None, None)] * N_REPEATS + [
        (n, f"too short {n}", "web") for n in range(200)
    ]
    assert run_operator(
        keep_good_documents, spark, valid_rows + invalid_rows
    ) == Counter(valid_rows)


def test_deduplication_keeps_one_copy_and_all_blank_rows(
    spark, as_if_large, full_sieve
):
    duplicate_row = (None, generate_text(999, 60), "feed")
    blank_rows = [(None, " ", None)] * N_REPEATS
    copies = [
        (1000 + doc_id, text, source) for doc_id, text, source in DISTINCT_ROWS[:200]
    ]
    actual = run_operator(
        drop_near_duplicates,
        spark,
        DISTINCT_ROWS + copies + [duplicate_row] * N_REPEATS + blank_rows,
    )
    assert actual == Counter([*DISTINCT_ROWS, duplicate_row, *blank_rows])


def test_removes_same_passage_from_every_duplicate_row(spark, as_if_large):
    unique_prefix = generate_text(999, 40)
    duplicate_row = (None, f"{unique_prefix} {generate_text(0, 60)}", "feed")
    actual = run_operator(
        drop_repeated_passages, spark, DISTINCT_ROWS + [duplicate_row] * N_REPEATS
    )
    assert actual == Counter(
        DISTINCT_ROWS + [(None, unique_prefix, "feed")] * N_REPEATS
    )
