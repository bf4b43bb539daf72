"""Word shingling, MinHash signatures and locality-sensitive hashing (LSH) buckets."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, substring, xxhash64

from depotflow.llm.arrays import (
    RaggedArray,
    split_words,
    splitmix64_finalize,
    lengths_to_offsets,
    rolling_hashes,
    to_utf8_bytes,
    to_binary,
)
from depotflow.llm.sieve import split_by_candidate_keys
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.session import Steps

# MinHash values are truncated to this type. Accidental collisions only add a rare false candidate.
VALUE_TYPE = np.dtype("<u2")

ShingleCounts = np.ndarray | Column


@dataclass(frozen=True)
class JaccardCriterion:
    """Two texts match if their shingle sets have a Jaccard similarity of at least `percent`.

    A shingle is a 64-bit hash of `shingle_words` consecutive ASCII-lowercased words. A text with
    fewer words forms a single shingle, and a text with no words never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingles of each text."""
        return self.shingles_of_words(split_words(to_utf8_bytes(texts)).hashes)

    def shingles_of_words(self, word_hashes: RaggedArray) -> RaggedArray:
        """Return the sorted, distinct shingles of each row of word hashes."""
        rows = rolling_hashes(word_hashes, self.shingle_words)
        for start, end in pairwise(rows.offsets.tolist()):
            rows.values[start:end].sort()
        is_run_start = np.ones(len(rows.values) + 1, bool)
        is_run_start[1:-1] = rows.values[1:] != rows.values[:-1]
        is_run_start[rows.offsets] = True
        unique_indices = np.flatnonzero(is_run_start[:-1])
        return RaggedArray(
            rows.values[unique_indices], np.searchsorted(unique_indices, rows.offsets)
        )

    def holds(
        self, n_shared: ShingleCounts, n_left: ShingleCounts, n_right: ShingleCounts
    ) -> ShingleCounts:
        """Check whether two sets meet the Jaccard threshold, given their overlap and sizes."""
        return (n_shared > 0) & (
            100 * n_shared >= self.percent * (n_left + n_right - n_shared)
        )


@dataclass(frozen=True)
class Banding:
    """An LSH banding scheme with `n_bands` bands of `width` MinHash values each."""

    n_bands: int
    width: int

    @classmethod
    def tuned(
        cls, criterion: JaccardCriterion, recall: float, max_hashes: int
    ) -> "Banding":
        """Choose the widest bands that achieve `recall`, to minimize false positives.

        Recall is computed for a pair exactly at the threshold; it is higher for more similar pairs.
        """
        for width in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // width + 1):
                if (
                    cls(n_bands, width).collision_chance(criterion.percent / 100)
                    >= recall
                ):
                    return cls(n_bands, width)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.width) ** self.n_bands

    def signatures(self, shingles: RaggedArray) -> pa.Array:
        """Compute the MinHash signature of each set as bytes. Empty sets have no signature."""
        n_hashes = self.n_bands * self.width
        is_nonempty = shingles.lengths > 0
        values = shingles.values.astype(np.uint32)
        starts = shingles.offsets[:-1][is_nonempty]
        # Shingles are already hashed, so multiplying by an odd factor is a sufficient permutation.
        factors = splitmix64_finalize(np.arange(1, n_hashes + 1)).astype(np.uint32) | 1
        min_hashes = np.column_stack(
            [np.minimum.reduceat(values * f, starts) for f in factors]
        )
        truncated = splitmix64_finalize(min_hashes.ravel()).astype(VALUE_TYPE)
        return to_binary(
            RaggedArray(truncated, lengths_to_offsets(is_nonempty * n_hashes))
        )


def find_band_collisions(
    signatures: DataFrame, banding: Banding, steps: Steps, *extra_cols: Column
) -> DataFrame:
    """Return a row for each band in which a key's materialized `signature` collides with another's.

    Each row has the `key`, the `extra_cols`, the `bucket` and its number of keys, `bucket_size`.
    """
    band_bytes = banding.width * VALUE_TYPE.itemsize
    band_slice = substring("signature", col("band") * band_bytes + 1, band_bytes)
    entries = signatures.withColumn("band", explode(lit(list(range(banding.n_bands)))))
    entries = entries.select(
        xxhash64("band", band_slice).alias("bucket"), "key", *extra_cols
    )
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("bucket_size"))
    collision_buckets = steps.store(bucket_sizes.filter("bucket_size > 1"))
    candidates, _ = split_by_candidate_keys(entries, collision_buckets, ["bucket"])
    return skew_aware_join(candidates, collision_buckets, ["bucket"], "inner")
