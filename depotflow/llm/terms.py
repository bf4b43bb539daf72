"""Count term frequencies in a corpus and sum per-term values for each text.

A term is a 64-bit id for a word or an n-gram. The term table grows with the corpus, so it stays
distributed. Only the most frequent terms are broadcast; the rest are looked up with a join.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    struct,
)

from depotflow.llm.arrays import RaggedArray, find_run_starts, to_utf8_bytes
from depotflow.llm.tasks import DerivedRows, split_batches, flat_map_rows
from depotflow.session import Steps, materialize

# Maximum number of terms to broadcast per table. Affects the query plan but not the results.
MAX_BROADCAST_TERMS = 1_000_000

# Each task sorts this many occurrences at a time, and flushes its counts at half as many distinct terms.
_BUFFERED_TERMS = 2_000_000

# Maps the UTF-8 bytes of each text to its terms.
TermExtractor = Callable[[RaggedArray], RaggedArray]


@dataclass(frozen=True)
class TermTable:
    """Materialized `rows` with each corpus `term`, its count `n_all`, and the value columns to sum."""

    extract: TermExtractor
    rows: DataFrame

    @property
    def value_names(self) -> list[str]:
        return self.rows.drop("term", "n_all").columns


def count_terms(docs: DataFrame, extract: TermExtractor) -> DataFrame:
    """Count each `term` across all rows (`n_all`) and across `training` rows (`n_train`)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _TermCounter()
        for chunk in split_batches(batches):
            terms = extract(to_utf8_bytes(chunk["text"]))
            counter.add(terms, chunk["training"].to_numpy(zero_copy_only=False))
            if len(counter.terms) > _BUFFERED_TERMS // 2:
                yield counter.to_arrow()
                counter = _TermCounter()
        yield counter.to_arrow()

    schema = "term bigint, n_all bigint, n_train bigint"
    partial_counts_df = docs.select("text", "training").mapInArrow(
        count_partition, schema
    )
    return partial_counts_df.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("n_all", "n_train"))
    )


def sum_term_values(
    docs: DataFrame,
    tables: Sequence[TermTable],
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Replace `text` with each table's value columns, summed over all terms in the text."""
    min_counts = [
        _find_broadcast_min_count(table.rows, broadcast_terms) for table in tables
    ]
    lookups = [
        (t.extract, _broadcast_frequent_terms(t, min_count))
        for t, min_count in zip(tables, min_counts)
    ]

    def sum_frequent_terms(chunk: pa.RecordBatch) -> DerivedRows:
        text, columns = to_utf8_bytes(chunk["text"]), []
        for extract, broadcast in lookups:
            terms, (index, values) = extract(text), broadcast.value
            # Probing the large index is slow, so look up each distinct term only once per chunk.
            codes, unique_terms = pd.factorize(
                terms.values, size_hint=len(terms.values) // 8
            )
            positions = index.get_indexer(unique_terms)
            rare_indices = np.flatnonzero((positions < 0)[codes])
            columns += [
                terms.sums(term_values[positions][codes]) for term_values in values
            ]
            columns += [
                RaggedArray(
                    terms.values[rare_indices],
                    np.searchsorted(rare_indices, terms.offsets),
                ).to_arrow()
            ]
        return np.arange(len(text)), columns

    ddl_fields = []
    for i, table in enumerate(tables):
        ddl_fields += [
            *(f"{name} double" for name in table.value_names),
            f"rare_{i} array<bigint>",
        ]
    with Steps() as steps:
        frequent_sums_df = flat_map_rows(
            docs, sum_frequent_terms, ", ".join(ddl_fields)
        )
        result_df = indexed_df = steps.store(
            frequent_sums_df.withColumn("row_no", monotonically_increasing_id())
        )
        for i, (table, min_count) in enumerate(zip(tables, min_counts)):
            # All frequent terms were broadcast, so this join is not skewed.
            rare_sums_df = (
                indexed_df.select("row_no", explode(f"rare_{i}").alias("term"))
                .join(table.rows.where(col("n_all") < min_count), "term")
                .groupBy("row_no")
                .agg(
                    struct(*(F.sum(c).alias(c) for c in table.value_names)).alias(
                        "rest"
                    )
                )
            )
            totals = {c: expr(f"{c} + nvl(rest.{c}, 0)") for c in table.value_names}
            result_df = result_df.drop(f"rare_{i}").join(rare_sums_df, "row_no", "left")
            result_df = result_df.withColumns(totals).drop("rest")
        result_df = materialize(result_df.drop("row_no"))
    for _, broadcast in lookups:
        broadcast.destroy()
    return result_df


class _TermCounter:
    """Per-task counter holding sorted `terms` with their total and training counts."""

    def __init__(self) -> None:
        self.terms = np.empty(0, np.int64)
        self._counts = np.empty((2, 0), np.int64)
        self._waiting: dict[bool, list[np.ndarray]] = {False: [], True: []}
        self._n_waiting = 0

    def add(self, terms: RaggedArray, is_training: np.ndarray) -> None:
        for training, buffer in self._waiting.items():
            buffer.append(
                terms.values[np.repeat(is_training == training, terms.lengths)]
            )
        self._n_waiting += len(terms.values)
        if self._n_waiting > _BUFFERED_TERMS:
            self._merge()

    def to_arrow(self) -> pa.RecordBatch:
        if self._n_waiting:
            self._merge()
        return pa.record_batch(
            [self.terms, *self._counts], names=["term", "n_all", "n_train"]
        )

    def _merge(self) -> None:
        terms, counts = [self.terms], [self._counts]
        for training, buffer in self._waiting.items():
            unique_terms, n_all = np.unique(np.concatenate(buffer), return_counts=True)
            terms.append(unique_terms)
            counts.append(np.stack([n_all, n_all * training]))
            buffer.clear()
        terms = np.concatenate(terms)
        order = np.argsort(terms, stable=True)
        starts = find_run_starts(terms[order])
        self._counts = np.add.reduceat(
            np.hstack(counts).take(order, axis=1), starts, axis=1
        )
        self.terms, self._n_waiting = terms[order[starts]], 0


def _find_broadcast_min_count(terms_df: DataFrame, max_terms: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most `max_terms` terms."""
    histogram = terms_df.groupBy(length(F.bin("n_all"))).count().collect()
    for bit_length, n_terms in sorted(histogram, reverse=True):
        max_terms -= n_terms
        if max_terms < 0:
            return 2**bit_length
    return 1


def _broadcast_frequent_terms(table: TermTable, min_count: int) -> Broadcast:
    """Broadcast an index of frequent terms and their values, with a trailing 0 for lookup misses."""
    frequent_terms = table.rows.where(col("n_all") >= min_count).drop("n_all").toArrow()
    values = [
        np.append(frequent_terms[name].to_numpy(), 0.0) for name in table.value_names
    ]
    index = pd.Index(frequent_terms["term"].to_numpy())
    return table.rows.sparkSession.sparkContext.broadcast((index, values))
