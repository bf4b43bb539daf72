"""Byte-offset spans within documents, used to avoid shuffling the text itself."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    struct,
    substring,
    transform,
    xxhash64,
)

from depotflow.llm.columns import let, dedup_priority, text_or_empty
from depotflow.llm.sieve import split_by_candidate_keys
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.session import Steps

# `version` is a hash of the text that distinguishes documents with the same id.
DOCUMENT_KEYS = ["seniority", "version"]
SPAN_COLUMNS = [*DOCUMENT_KEYS, "start", "end"]
OFFSETS_SCHEMA = "start int, end int"


def document_columns() -> list[Column]:
    """Return column expressions for `DOCUMENT_KEYS` and the text."""
    return [
        dedup_priority(),
        xxhash64(text_or_empty()).alias("version"),
        text_or_empty(),
    ]


def with_span_text(texts_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add a `text` column with the substring each span covers. Expects a materialized `spans_df`."""
    candidates_df = split_by_candidate_keys(texts_df, spans_df, DOCUMENT_KEYS)[
        0
    ].dropDuplicates(DOCUMENT_KEYS)
    doc_spans_df = spans_df.groupBy(*DOCUMENT_KEYS).agg(
        collect_list(struct(*spans_df.columns)).alias("spans")
    )

    def with_text(span: Column, text_bytes: Column) -> Column:
        span_bytes = substring(
            text_bytes, span["start"] + 1, span["end"] - span["start"]
        )
        return span.withField("text", span_bytes.cast("string"))

    # Extract all of a document's spans in one row to avoid copying the document for each span.
    spans_with_text = let(
        col("text").cast("binary"),
        lambda text_bytes: transform("spans", lambda span: with_text(span, text_bytes)),
    )
    return candidates_df.join(doc_spans_df, DOCUMENT_KEYS).select(
        inline(spans_with_text)
    )


def find_cross_document_spans(
    spans_df: DataFrame, key: str, steps: Steps, *agg_exprs: Column
) -> DataFrame:
    """Return spans whose key appears under multiple document ids, with `agg_exprs` computed per key.

    `is_later` flags spans outside the earliest of those documents. Expects a materialized `spans_df`.
    """
    first = F.min("seniority").alias("first")
    last = F.max("seniority").alias("last")
    shared_df = (
        spans_df.groupBy(key)
        .agg(first, last, *agg_exprs)
        .filter("first < last")
        .drop("last")
    )
    shared_df = steps.store(shared_df)
    joined_df = skew_aware_join(
        split_by_candidate_keys(spans_df, shared_df, [key])[0],
        shared_df,
        [key],
        "inner",
    )
    return joined_df.withColumn("is_later", col("seniority") > col("first")).drop(
        "first"
    )
