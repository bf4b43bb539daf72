"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is predicted as eight binary decisions. Each of the 255 bit prefixes has a tree that branches
on the preceding bytes, most recent first. Each node has a Krichevsky-Trofimov (KT) estimate from its
training counts of zeros and ones, and a weighted probability: the average of its KT probability and
the product of its children's weighted probabilities. A prediction mixes the estimates at all depths
using the resulting posterior.

The (context, byte) counts determine the trees. Below the second level they split into 65,536
independent partitions, which are weighted in parallel. The top two levels have at most 65,535
nodes in total and are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from depotflow.llm.arrays import RaggedArray, find_run_starts

# This byte never occurs in UTF-8. It marks the end of a text and pads contexts before its start.
BOUNDARY_BYTE = 0xFF

_TOP_LEVELS = 2
MIN_DEPTH, MAX_DEPTH = _TOP_LEVELS, 6

_GRAMS_PER_GROUP = 100_000


def byte_grams(text: RaggedArray, depth: int) -> RaggedArray:
    """Pack each byte and end marker into an integer: context (most recent first), then the byte."""
    terminated = np.insert(text.values, text.offsets[1:], BOUNDARY_BYTE)
    offsets = text.offsets + np.arange(len(text) + 1)
    ngram_bytes = np.zeros((len(terminated), 8), np.uint8)
    ngram_bytes[:, 0] = shifted = terminated
    for position in range(depth, 0, -1):
        shifted = np.roll(shifted, 1)
        shifted[offsets[:-1]] = BOUNDARY_BYTE
        ngram_bytes[:, position] = shifted
    return RaggedArray(ngram_bytes.view("<i8").ravel(), offsets)


def score_ngrams(counts: DataFrame, depth: int) -> DataFrame:
    """Return `term`, `n_all` and log10 probability `score` for materialized `byte_grams` counts."""
    n_groups = counts.count() // _GRAMS_PER_GROUP + 1
    context_prefix = shiftright("term", 8 * (depth + 1 - _TOP_LEVELS))
    group_id = pmod(xxhash64(context_prefix), lit(n_groups))
    groups = counts.withColumn("group", group_id).groupBy("group")

    def summarize_subtrees(ngrams: pa.Table) -> pa.Table:
        root_stats = []
        for _, _, levels in _iter_bit_decisions(ngrams, depth):
            root = levels[-1]
            root_stats.append([root.keys >> 8, *root.counts, root.log_weighted])
        return pa.table(
            [*map(np.concatenate, zip(*root_stats))], ["key", "zeros", "ones", "below"]
        )

    summaries = groups.applyInArrow(
        summarize_subtrees, "key long, zeros long, ones long, below double"
    )
    sums = (
        summaries.groupBy("key").sum("zeros", "ones", "below").toArrow().sort_by("key")
    )
    keys, zeros, ones, child_log_probs = (column.to_numpy() for column in sums.columns)
    top_levels = _build_levels(
        keys, np.stack([zeros, ones]), child_log_probs, _TOP_LEVELS
    )

    def predict(ngrams: pa.Table) -> pa.Table:
        scores = np.zeros(len(ngrams))
        for order, bits, levels in _iter_bit_decisions(ngrams, depth):
            nodes, probs = _mix_level_estimates(levels, np.arange(len(bits)), bits, 0.5)
            parent_nodes = np.searchsorted(keys, levels[-1].keys[nodes] >> 8)
            scores[order] += np.log10(
                _mix_level_estimates(top_levels, parent_nodes, bits, probs)[1]
            )
        return pa.table(
            {"term": ngrams["term"], "n_all": ngrams["n_all"], "score": scores}
        )

    return groups.applyInArrow(predict, "term long, n_all long, score double")


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one tree depth, keyed by the bit prefix followed by the context."""

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    # The posterior probability that the context ends at the node.
    stop: np.ndarray
    # The parent node index for each entry one level deeper.
    parents: np.ndarray


def _iter_bit_decisions(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_TreeLevel]]]:
    """For each bit position, yield the n-gram sort order, the bit values and the subtree levels."""
    terms = ngrams["term"].to_numpy()
    n_train = ngrams["n_train"].to_numpy()
    for bit_index in range(8):
        prefixes = (0x100 | terms & 0xFF) >> (8 - bit_index)
        keys = prefixes << 8 * depth | terms >> 8
        order = np.argsort(keys)
        bits = terms[order] >> (7 - bit_index) & 1
        counts = np.stack([1 - bits, bits]) * n_train[order]
        yield order, bits, _build_levels(
            keys[order], counts, None, depth + 1 - _TOP_LEVELS
        )


def _build_levels(
    keys: np.ndarray, counts: np.ndarray, log_weighted: np.ndarray | None, n_levels: int
) -> list[_TreeLevel]:
    """Build tree levels bottom-up from sorted entries. `log_weighted` is None for leaves."""
    levels = []
    for _ in range(n_levels):
        starts = find_run_starts(keys)
        children = RaggedArray(keys, np.append(starts, len(keys)))
        counts = np.add.reduceat(counts, starts, axis=1)
        log_kt = _log_kt_probability(*counts)
        if log_weighted is None:
            log_weighted = log_kt
            stop_probs = np.ones(len(log_kt))
        else:
            log_total = np.logaddexp(log_kt, children.sums(log_weighted))
            log_weighted = log_total - math.log(2)
            stop_probs = np.exp(log_kt - log_total)
        levels.append(
            _TreeLevel(keys[starts], counts, log_weighted, stop_probs, children.owners)
        )
        keys = keys[starts] >> 8
    return levels


def _mix_level_estimates(
    levels: list[_TreeLevel],
    nodes: np.ndarray,
    bits: np.ndarray,
    probs: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    """Mix each level's estimate into `probs` and return the final nodes and bit probabilities."""
    for level in levels:
        nodes = level.parents[nodes]
        estimates = (level.counts[bits, nodes] + 0.5) / (
            level.counts.sum(axis=0)[nodes] + 1
        )
        probs = level.stop[nodes] * estimates + (1 - level.stop[nodes]) * probs
    return nodes, probs


def _log_kt_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the natural log of the Krichevsky-Trofimov probability for the given bit counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), float)[inverse]
