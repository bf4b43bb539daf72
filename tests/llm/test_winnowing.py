import random
from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from depotflow.llm.winnowing import (
    fingerprint_documents,
    find_matching_positions,
    jaccard_similarity,
    winnow,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

PAIRS_SCHEMA = "one string, other string"


def reference_winnow(hashes, window_size):
    starts = range(max(len(hashes) - window_size + 1, bool(hashes)))
    windows = (range(start, min(start + window_size, len(hashes))) for start in starts)
    selected_positions = sorted(
        {
            min(reversed(window), key=lambda pos: hashes[pos] % 2**64)
            for window in windows
        }
    )
    return [hashes[pos] for pos in selected_positions], selected_positions


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé\U0001f600", [6, 1, 1], k=n)) for n in range(80)]
    docs = table(spark, enumerate(texts))
    # A window size of 1 selects every k-gram hash.
    all_hashes = dict(fingerprint_documents(docs, gram=3, window=1).collect())
    for doc_id, fingerprint in fingerprint_documents(docs, gram=3, window=6).collect():
        hashes = all_hashes[doc_id].hashes
        assert len(hashes) == max(len(texts[doc_id]) - 2, bool(texts[doc_id]))
        assert tuple(fingerprint) == reference_winnow(hashes, 6)


def test_finds_every_shared_passage_of_fifty_code_points(spark):
    shared_passages = [(n, generate_text(1000 + n, 30)[:50]) for n in range(100)]
    pairs = [
        (generate_text(n, n) + passage + "!", "é" * n + passage + generate_text(-n, 9))
        for n, passage in shared_passages
    ]
    matches_col = find_matching_positions(winnow(col("one")), winnow(col("other")))
    for left, right, matches in (
        table(spark, pairs, PAIRS_SCHEMA).select("*", matches_col).collect()
    ):
        assert matches
        assert all(
            left[left_pos : left_pos + 20] == right[right_pos : right_pos + 20]
            for left_pos, right_pos in matches
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 900)
    unrelated = generate_text(2, 900)
    n_replaced_chars = len(text) // 3
    pairs = [
        (text, text),
        (text, text[:-n_replaced_chars] + unrelated[:n_replaced_chars]),
        (text, unrelated),
    ]
    pairs += [(None, ""), ("", "a"), ("a", "a\x00")]
    similarity_col = jaccard_similarity(winnow(col("one")), winnow(col("other")))
    actual = (
        table(spark, pairs, PAIRS_SCHEMA).select(F.round(similarity_col, 1)).collect()
    )
    assert [value for (value,) in actual] == [1, 0.5, 0, 1, 0, 0]


def test_fingerprints_edge_case_documents_without_truncation(spark):
    rows = make_edge_case_documents()
    actual = fingerprint_documents(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    fingerprints, long_text = dict(actual), rows[6][1]
    assert fingerprints[900] == fingerprints[901] == ([], [])
    boundaries = [-1, *fingerprints[906].positions, len(long_text) - 19]
    assert all(0 < end - start <= 31 for start, end in pairwise(boundaries))
    assert fingerprint_documents(table(spark, [])).isEmpty()
