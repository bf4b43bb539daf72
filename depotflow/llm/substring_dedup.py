"""Substring deduplication: remove passages that already appear in an earlier document.

Paragraphs are matched with MinHash LSH: bands are tuned for a target recall, colliding paragraphs
are paired and verified by exact Jaccard similarity, and each connected component of near-duplicates
is kept only in its earliest document. This tolerates small edits, but misses passages pasted into
the middle of a paragraph or spanning short lines. A second pass therefore matches all word windows
exactly; see `find_repeated_spans`.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    length,
    size,
    sort_array,
    struct,
    udf,
    when,
)

from depotflow.llm.arrays import RaggedArray, ragged_arange, split_words, to_utf8_bytes
from depotflow.llm.clustering import MAX_SMALL_BUCKET_SIZE, cluster_similar_texts
from depotflow.llm.columns import row_struct
from depotflow.llm.minhash import Banding, JaccardCriterion, find_band_collisions
from depotflow.llm.repeated_runs import find_repeated_spans
from depotflow.llm.sieve import split_by_candidate_keys
from depotflow.llm.spans import (
    DOCUMENT_KEYS,
    OFFSETS_SCHEMA,
    SPAN_COLUMNS,
    document_columns,
    with_span_text,
    find_cross_document_spans,
)
from depotflow.llm.tasks import DerivedRows, flat_map_rows
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.session import Steps, materialize

# Shorter duplicates, such as greetings and notices, are normal in ordinary writing and are kept.
MIN_WORDS = 50

# Collision probability for two paragraphs at the similarity threshold. At 80% this gives 14 bands of 4 rows.
RECALL = 0.999
MAX_HASHES = 64

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_REMOVED_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    likeness: JaccardCriterion = JaccardCriterion(),
    recall: float = RECALL,
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_chars_removed` and `removed_spans`.

    A paragraph is a line of at least `min_words` words. It is removed if it matches, directly or
    transitively, a near-duplicate in a document with a lower id. Any `min_words` consecutive words
    that appear in a document with a lower id are also removed. Spans are code point offsets into
    the original text and include the adjacent whitespace on one side.

    Passages repeated only within one id are kept, so duplicate rows produce identical results. Null
    ids sort last, and null or blank text is unchanged. Other columns are ignored, and empty input
    produces empty output.
    """
    deduped_df = _deduplicate_document_text(
        docs.select("doc_id", "text"), min_words, likeness, recall
    )
    n_removed = "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start)"
    return deduped_df.selectExpr(
        "row.doc_id", "text", f"{n_removed} as n_chars_removed", "removed_spans"
    )


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    likeness: JaccardCriterion = JaccardCriterion(),
    recall: float = RECALL,
) -> DataFrame:
    """Deduplicate `text` as in `remove_repeated_passages`, dropping rows that become empty.

    If present, `n_chars` is recomputed for rows whose text changed. Other columns are unchanged.
    """
    is_changed = size("removed_spans") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, n_chars).otherwise(col("row.n_chars"))
        )
    deduped_df = _deduplicate_document_text(docs, min_words, likeness, recall)
    return (
        deduped_df.filter(~is_changed | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def find_repeated_paragraphs(
    texts_df: DataFrame, min_words: int, likeness: JaccardCriterion, recall: float
) -> DataFrame:
    """Return the spans of paragraphs whose connected component first appears in an earlier document."""
    banding = Banding.tuned(likeness, recall, MAX_HASHES)

    def hash_paragraphs(chunk: pa.RecordBatch) -> DerivedRows:
        return _compute_paragraph_signatures(
            to_utf8_bytes(chunk["text"]), min_words, likeness, banding
        )

    with Steps() as steps:
        hashed_df = steps.store(
            flat_map_rows(
                texts_df,
                hash_paragraphs,
                f"{OFFSETS_SCHEMA}, key binary, signature binary",
            )
        )
        distinct_df = hashed_df.groupBy("key", "signature").agg(
            F.min(struct(*SPAN_COLUMNS)).alias("first")
        )
        distinct_df = steps.store(distinct_df)
        buckets_df = steps.store(
            find_band_collisions(distinct_df.select("key", "signature"), banding, steps)
        )
        candidates_df = distinct_df.select("key", "first.*").join(
            buckets_df.select("key"), "key", "semi"
        )
        paragraphs_df = steps.store(
            with_span_text(texts_df, steps.store(candidates_df)).select("key", "text")
        )
        components_df = cluster_similar_texts(
            buckets_df,
            _generate_candidate_pairs(buckets_df),
            paragraphs_df,
            likeness,
            steps,
        )
        clustered_df = skew_aware_join(
            hashed_df.drop("signature"), components_df, ["key"]
        )
        clustered_df = steps.store(
            clustered_df.selectExpr(*SPAN_COLUMNS, "nvl(component, key) as component")
        )
        duplicates_df = find_cross_document_spans(
            clustered_df, "component", steps
        ).filter("is_later")
        return materialize(duplicates_df.select(*SPAN_COLUMNS))


def _compute_paragraph_signatures(
    text: RaggedArray, min_words: int, likeness: JaccardCriterion, banding: Banding
) -> DerivedRows:
    """Return each paragraph's byte offsets, a hash key of its shingle set, and its MinHash signature."""
    words = split_words(text)
    line_starts = np.searchsorted(
        words.starts, np.flatnonzero(text.values == ord("\n"))
    )
    boundaries = np.union1d(line_starts, words.hashes.offsets)
    is_paragraph = np.diff(boundaries) >= min_words
    first_words = boundaries[:-1][is_paragraph]
    n_words = np.diff(boundaries)[is_paragraph]
    starts = words.starts[first_words]
    ends = words.ends[first_words + n_words - 1]
    positions = ragged_arange(n_words)
    hashes = words.hashes.values[first_words[positions.owners] + positions.values]
    shingle_sets = likeness.shingles_of_words(RaggedArray(hashes, positions.offsets))
    keys = pa.array(
        [xxhash.xxh3_128_digest(shingle_sets[i]) for i in range(len(shingle_sets))],
        pa.binary(),
    )
    row_indices = np.searchsorted(text.offsets, starts, "right") - 1
    spans = [starts - text.offsets[row_indices], ends - text.offsets[row_indices]]
    return row_indices, [*spans, keys, banding.signatures(shingle_sets)]


def _generate_candidate_pairs(buckets_df: DataFrame) -> DataFrame:
    """Self-join small buckets to pair their paragraphs; `cluster_similar_texts` handles large buckets."""
    small_buckets_df = buckets_df.filter(
        col("bucket_size") <= MAX_SMALL_BUCKET_SIZE
    ).selectExpr("bucket", "key as src")
    pairs_df = small_buckets_df.join(
        small_buckets_df.withColumnRenamed("src", "dst"), "bucket"
    )
    return pairs_df.filter("src < dst").select("src", "dst")


def _deduplicate_document_text(
    docs: DataFrame, min_words: int, likeness: JaccardCriterion, recall: float
) -> DataFrame:
    """Return each `row` with its deduplicated `text` and `removed_spans`. Unchanged rows are rarely shuffled."""
    texts_df = docs.select(*document_columns())
    paragraph_spans_df = find_repeated_paragraphs(texts_df, min_words, likeness, recall)
    spans_df = paragraph_spans_df.union(find_repeated_spans(texts_df, min_words))
    sorted_spans = sort_array(collect_set(array("start", "end"))).alias("spans")
    candidates_df, clean_df = split_by_candidate_keys(
        docs.select(row_struct(), *document_columns()), spans_df, DOCUMENT_KEYS
    )
    remove_spans_udf = udf(
        _remove_spans,
        f"text string, removed_spans {_REMOVED_SPANS_TYPE}",
        useArrow=True,
    )
    # The generator blocks predicate pushdown, which would rerun the UDF on each text in a second worker.
    deduped_cols = inline(
        array(remove_spans_udf(col("row.text").cast("string"), "spans"))
    )
    return (
        skew_aware_join(
            candidates_df,
            spans_df.groupBy(*DOCUMENT_KEYS).agg(sorted_spans),
            DOCUMENT_KEYS,
        )
        .select("row", deduped_cols)
        .union(clean_df.select("row", "row.text", array().cast(_REMOVED_SPANS_TYPE)))
    )


def _remove_spans(
    text: str | None, spans: Iterable[list[int]] | None
) -> tuple[str | None, list[tuple]]:
    """Remove sorted byte spans; return the remaining text and the removed spans as code point offsets."""
    if spans is None:
        return text, []
    text_bytes = text.encode()
    kept_segments = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in _merge_and_extend_spans(text_bytes, spans):
        kept_segments.append(text_bytes[byte_offset:start].decode())
        char_start = char_offset + len(kept_segments[-1])
        byte_offset = end
        char_offset = char_start + len(text_bytes[start:end].decode())
        removed_spans.append((char_start, char_offset))
    return "".join(kept_segments) + text_bytes[byte_offset:].decode(), removed_spans


def _merge_and_extend_spans(
    text_bytes: bytes, spans: Iterable[list[int]]
) -> list[list[int]]:
    """Merge overlapping or whitespace-separated spans, then extend each over redundant whitespace."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and not text_bytes[merged[-1][1] : start].strip(_WHITESPACE_BYTES):
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    for span in merged:
        extended_start, extended_end = start, end = span
        while (
            extended_start > 0 and text_bytes[extended_start - 1] in _WHITESPACE_BYTES
        ):
            extended_start -= 1
        while (
            extended_end < len(text_bytes)
            and text_bytes[extended_end] in _WHITESPACE_BYTES
        ):
            extended_end += 1
        if extended_start == 0 or extended_end == len(text_bytes):
            span[:] = extended_start, extended_end
        elif text_bytes.count(b"\n", end, extended_end) > text_bytes.count(
            b"\n", extended_start, start
        ):
            span[0] = extended_start
        else:
            span[1] = extended_end
    return merged
