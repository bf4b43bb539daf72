import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit, median

from depotflow.llm import terms
from depotflow.llm.lm_scoring import score_texts
from depotflow.llm.queries import language_model_scores
from tests.llm.corpus import (
    split_lowercase_words,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, context with most recent byte first, bit) for each bit."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for n in range(8):
            yield bits[:n], data[pos - depth : pos][::-1], int(bits[n])


def reference_ctw_scores(training_texts, texts, depth):
    """Compute log10 CTW scores from the ratio of root probabilities with and without each bit."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in training_texts:
        for prefix, context, bit in get_bit_contexts(text, depth):
            for n in range(depth + 1):
                counts[prefix, context[:n]][bit] += 1
                children[prefix, context[:n]].add(context[: n + 1])

    @cache
    def log_weighted_prob(prefix, node, context=None, bit=None):
        zeros, ones = (
            n + (bit == value) for value, n in enumerate(counts[prefix, node])
        )
        log_kt = sum(math.log(k + 0.5) for n in (zeros, ones) for k in range(n))
        log_kt -= math.log(math.factorial(zeros + ones))
        if len(node) == depth:
            return log_kt
        on_path = {context[: len(node) + 1]} if context else set()
        log_split = sum(
            log_weighted_prob(prefix, child)
            for child in children[prefix, node] - on_path
        )
        log_split += sum(
            log_weighted_prob(prefix, child, context, bit) for child in on_path
        )
        return max(log_kt, log_split) + math.log(
            (1 + math.exp(-abs(log_kt - log_split))) / 2
        )

    return [
        sum(
            log_weighted_prob(prefix, b"", context, bit)
            - log_weighted_prob(prefix, b"")
            for prefix, context, bit in get_bit_contexts(text, depth)
        )
        / math.log(10)
        for text in texts
    ]


@pytest.mark.parametrize(("depth", "broadcast_terms"), [(2, 0), (4, 40), (6, 10**6)])
def test_scores_match_reference_for_any_broadcast_limit(spark, depth, broadcast_terms):
    texts = [
        *(generate_text(n, 12) for n in range(6)),
        "",
        "abababababab",
        None,
        "Q\x00\U0001f600",
        "abab",
    ]
    docs_df = table(spark, enumerate(texts))
    scored_df = score_texts(docs_df, col("doc_id") < 8, depth, broadcast_terms)
    actual = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        reference_ctw_scores(texts[:8], texts, depth), rel=1e-9
    )


def test_unigram_baseline_matches_brute_force_on_edge_cases(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(terms, "_BUFFERED_TERMS", 50)
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(table(spark, rows))
    scored_rows = score_texts(
        docs_df, col("doc_id") % 2 == 0, broadcast_terms=300
    ).collect()

    tokenized_docs = [
        (doc_id, [*split_lowercase_words(text), None]) for doc_id, text, _ in rows
    ]
    counts = Counter(
        t
        for doc_id, tokens in tokenized_docs
        if doc_id and doc_id % 2 == 0
        for t in tokens
    )
    denominator = counts.total() + len(counts) + 1
    assert Counter(
        (*row[:4], round(row.base_score, 4)) for row in scored_rows
    ) == Counter(
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            round(
                sum(math.log10((counts[token] + 1) / denominator) for token in tokens),
                4,
            ),
        )
        for doc_id, tokens in tokenized_docs
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_texts(table(spark, [(1, "héllo")]), lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert score_texts(table(spark, []), lit(True)).isEmpty()


def test_held_out_sample_texts_have_low_bits_per_byte(spark, sample_dir):
    scored_df = language_model_scores(spark, sample_dir)
    median_bits = dict(
        scored_df.groupBy("held_out").agg(median("bits_per_byte")).collect()
    )
    assert median_bits[False] < median_bits[True] < 2.6
