"""Score texts with a byte-level language model trained on the corpus itself."""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log10, octet_length

from depotflow.llm.arrays import RaggedArray, split_words
from depotflow.llm.columns import text_or_empty
from depotflow.llm.context_tree import MAX_DEPTH, MIN_DEPTH, byte_grams, score_ngrams
from depotflow.llm.terms import (
    MAX_BROADCAST_TERMS,
    TermTable,
    count_terms,
    sum_term_values,
)
from depotflow.session import Steps

_END_TOKEN = 0


def score_texts(
    docs: DataFrame,
    training: Column,
    depth: int = 4,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Train on the texts matching the `training` predicate, then score all texts.

    Returns each row's `doc_id` and:

    - `score`, the log10 probability of its UTF-8 bytes and end marker under context-tree weighting
      with up to `depth` bytes of context, and `bits_per_byte`, the corresponding code length;
    - `base_score`, the log10 probability under a baseline unigram model of ASCII-lowercased words
      with add-one smoothing. `n_tokens` counts the words plus the end token, `n_known` counts those
      seen in training, and `train_tokens` is the total number of training tokens. Words are
      identified by a 64-bit hash.

    A null text is treated as empty, so only its end marker is scored. With no training texts, every
    byte costs 8 bits. Null and duplicate ids are passed through, duplicate rows are each counted,
    other columns are ignored, and empty input produces an empty result.
    """
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {MIN_DEPTH} to {MAX_DEPTH}")
    texts = docs.select(
        "doc_id", text_or_empty(), training.eqNullSafe(True).alias("training")
    )
    extract_ngrams = partial(byte_grams, depth=depth)
    with Steps() as steps:
        model = steps.store(
            score_ngrams(steps.store(count_terms(texts, extract_ngrams)), depth)
        )
        word_counts = steps.store(count_terms(texts, _word_tokens))
        totals = word_counts.selectExpr("nvl(sum(n_train), 0)", "count_if(n_train > 0)")
        n_train, vocab_size = totals.first()
        baseline = word_counts.select(
            "term",
            "n_all",
            lit(1).alias("n_tokens"),
            (col("n_train") > 0).cast("int").alias("n_known"),
            log10((col("n_train") + 1) / (n_train + vocab_size + 1)).alias(
                "base_score"
            ),
        )
        texts_with_length = texts.select(
            "doc_id", "text", (octet_length("text") + 1).alias("n_coded")
        )
        tables = [TermTable(extract_ngrams, model), TermTable(_word_tokens, baseline)]
        scored = sum_term_values(texts_with_length, tables, broadcast_terms)
    return scored.select(
        "doc_id",
        col("n_tokens").cast("bigint"),
        col("n_known").cast("bigint"),
        lit(n_train).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        (-math.log2(10) * col("score") / col("n_coded")).alias("bits_per_byte"),
    )


def _word_tokens(text: RaggedArray) -> RaggedArray:
    word_hashes = split_words(text).hashes
    tokens = np.insert(
        word_hashes.values.view(np.int64), word_hashes.offsets[1:], _END_TOKEN
    )
    return RaggedArray(tokens, word_hashes.offsets + np.arange(len(word_hashes) + 1))
