"""Find fixed-size word windows that also appear, at any offset, in an earlier document.

Shuffling one row per word would be too expensive. A window's anchor is its minimizer (the n-gram
with the smallest hash), which depends only on the window and changes about every 16 words, so
consecutive windows with the same anchor are shuffled as a single run. A run whose anchor appears in
no other document contains no duplicates, and a run identical to one in an earlier document is a
full duplicate. Only the few remaining runs are exploded into individual windows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import (
    RaggedArray,
    WordSpans,
    ragged_arange,
    split_words,
    lengths_to_offsets,
    rolling_hashes,
    find_run_starts,
    to_utf8_bytes,
    sliding_argmin,
)
from depotflow.llm.spans import (
    DOCUMENT_KEYS,
    OFFSETS_SCHEMA,
    SPAN_COLUMNS,
    with_span_text,
    find_cross_document_spans,
)
from depotflow.llm.tasks import DerivedRows, flat_map_rows
from depotflow.session import Steps, materialize


def find_repeated_spans(texts_df: DataFrame, n_words: int) -> DataFrame:
    """Return spans that together cover exactly the `n_words`-word windows seen in earlier documents.

    Windows are compared by 64-bit hashes of their words, ignoring ASCII case and whitespace differences.
    """
    # Anchors of this length rarely match by chance or because of short boilerplate phrases.
    anchor_words = max(1, 2 * n_words // 5)

    def extract_runs(chunk: pa.RecordBatch) -> DerivedRows:
        text = to_utf8_bytes(chunk["text"])
        words = split_words(text)
        windows, starts, ends = _hash_word_windows(text, words, n_words)
        in_long_text = np.repeat(windows.lengths > 0, words.hashes.lengths)
        lengths = words.hashes.lengths * (windows.lengths > 0)
        long_text_hashes = RaggedArray(
            words.hashes.values[in_long_text], lengths_to_offsets(lengths)
        )
        ngrams = rolling_hashes(long_text_hashes, anchor_words)
        anchors = ngrams.values[
            sliding_argmin(ngrams, n_words - anchor_words + 1).values
        ]
        runs = RaggedArray(
            windows.values, np.union1d(find_run_starts(anchors), windows.offsets)
        )
        first_indices = runs.offsets[:-1]
        last_indices = runs.offsets[1:] - 1
        hashes = [anchors[first_indices].view(np.int64), runs.sums(runs.values)]
        return windows.owners[first_indices], [
            starts[first_indices],
            ends[last_indices],
            *hashes,
        ]

    def extract_windows(chunk: pa.RecordBatch) -> DerivedRows:
        text = to_utf8_bytes(chunk["text"])
        windows, starts, ends = _hash_word_windows(text, split_words(text), n_words)
        run_offsets = chunk["shift"].to_numpy()[windows.owners]
        return windows.owners, [
            starts + run_offsets,
            ends + run_offsets,
            windows.values,
        ]

    with Steps() as steps:
        runs_df = steps.store(
            flat_map_rows(
                texts_df, extract_runs, f"{OFFSETS_SCHEMA}, anchor long, content long"
            )
        )
        content_varies = (F.min("content") != F.max("content")).alias("varies")
        candidates_df = steps.store(
            find_cross_document_spans(runs_df, "anchor", steps, content_varies)
        )
        steps.drop(runs_df)
        varying_df = candidates_df.filter("varies").select(*SPAN_COLUMNS, "content")
        duplicates_df = find_cross_document_spans(varying_df, "content", steps).filter(
            "is_later"
        )
        duplicates_df = steps.store(duplicates_df.select(*SPAN_COLUMNS))
        remaining_df = with_span_text(
            texts_df,
            steps.store(varying_df.select(*SPAN_COLUMNS).subtract(duplicates_df)),
        )
        remaining_df = remaining_df.selectExpr(*DOCUMENT_KEYS, "start as shift", "text")
        windows_df = flat_map_rows(
            remaining_df, extract_windows, f"{OFFSETS_SCHEMA}, content long"
        ).drop("shift")
        partial_df = find_cross_document_spans(
            steps.store(windows_df), "content", steps
        ).filter("is_later")
        uniform_df = candidates_df.filter("is_later and not varies")
        return materialize(
            duplicates_df.union(uniform_df.select(*SPAN_COLUMNS)).union(
                partial_df.select(*SPAN_COLUMNS)
            )
        )


def _hash_word_windows(
    text: RaggedArray, words: WordSpans, n_words: int
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each window's hash and its start and end byte offsets within its source text."""
    hashes = rolling_hashes(words.hashes, n_words, keep_short=False)
    row_indices = hashes.owners
    first_words = (
        ragged_arange(hashes.lengths).values + words.hashes.offsets[row_indices]
    )
    starts = words.starts[first_words]
    ends = words.ends[first_words + n_words - 1]
    signed_hashes = RaggedArray(hashes.values.view(np.int64), hashes.offsets)
    return (
        signed_hashes,
        starts - text.offsets[row_indices],
        ends - text.offsets[row_indices],
    )
