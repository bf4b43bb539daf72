"""Near-duplicate detection using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is the corpus sorted by a label, which is a slice of the MinHash signature. A text's
candidate matches are the neighbours that share its longest label prefix. The required prefix length
adapts to local density: the minimum depth in sparse regions, and longer in dense ones. Exact
duplicates are indexed once, and every match is verified against the full shingle sets.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnull, struct, substring, when

from depotflow.llm.arrays import to_utf8_bytes
from depotflow.llm.clustering import MAX_SMALL_BUCKET_SIZE, cluster_similar_texts
from depotflow.llm.columns import (
    WORD_PATTERN,
    digest,
    dedup_priority,
    row_struct,
    text_or_empty,
)
from depotflow.llm.minhash import (
    VALUE_TYPE,
    Banding,
    JaccardCriterion,
    find_band_collisions,
)
from depotflow.llm.sieve import split_by_candidate_keys
from depotflow.llm.tasks import DerivedRows, flat_map_rows
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.session import Steps, materialize

# Probability that a pair exactly at the similarity threshold collides in at least one tree. An 80%
# threshold gives 29 trees with a minimum depth of 5.
RECALL = 0.99999
MAX_HASHES = 160

# Label length as a multiple of the minimum depth.
_DEPTH_FACTOR = 3

# Composite key that distinguishes rows by ID and text, and spreads exact duplicates across
# partitions.
_DOCUMENT_KEYS = ["key", "seniority"]


def near_duplicate_components(
    docs: DataFrame,
    likeness: JaccardCriterion = JaccardCriterion(),
    recall: float = RECALL,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest ID in the row's connected component of similar texts, and `kept`
    is true when it equals the row's own ID. Null or blank texts never match. Matching is by text,
    so a duplicate ID yields one row per text, and a null ID can belong to a component but does not
    identify one. Other columns are ignored, and empty input produces an empty result.
    """
    with Steps() as steps:
        annotated = _with_canonical_documents(docs, likeness, recall, steps)
        component_id = when(isnull("keeper"), col("doc_id")).otherwise(
            col("keeper.doc_id")
        )
        is_kept = col("doc_id").eqNullSafe(component_id).alias("kept")
        return materialize(
            annotated.select(
                "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: JaccardCriterion = JaccardCriterion(),
    recall: float = RECALL,
) -> DataFrame:
    """Keep exactly one unchanged row per component, even with null IDs or duplicate rows.

    Rows with no words are always kept. Most documents without duplicates are not shuffled.
    """
    with Steps() as steps:
        clustered = _with_canonical_documents(docs, likeness, recall, steps).filter(
            "keeper is not null"
        )
        is_canonical = "keeper.key = key and keeper.seniority = seniority as stays"
        keep_flags = materialize(
            clustered.selectExpr(*_DOCUMENT_KEYS, is_canonical).distinct()
        )
    has_words = text_or_empty().rlike(WORD_PATTERN)
    key = digest(text_or_empty()).alias("key")
    keyed = docs.filter(has_words).select(row_struct(), key, dedup_priority())
    candidates, unique = split_by_candidate_keys(keyed, keep_flags, _DOCUMENT_KEYS)
    # Each task deduplicates its rows before the shuffle, so duplicate rows cannot skew the join.
    deduplicated = candidates.dropDuplicates(_DOCUMENT_KEYS)
    retained = deduplicated.join(keep_flags.filter("not stays"), _DOCUMENT_KEYS, "anti")
    return unique.unionByName(retained).select("row.*").union(docs.filter(~has_words))


def _with_canonical_documents(
    docs: DataFrame, likeness: JaccardCriterion, recall: float, steps: Steps
) -> DataFrame:
    """Add `keeper`, the canonical document of each row's component, or null for singletons."""
    banding = Banding.tuned(likeness, recall, MAX_HASHES)

    def compute_signatures(batch: pa.RecordBatch) -> DerivedRows:
        shingle_sets = likeness.shingles(batch["text"])
        return np.arange(len(shingle_sets)), [
            shingle_sets.lengths,
            banding.signatures(shingle_sets),
        ]

    keyed = docs.select(
        "doc_id",
        dedup_priority(),
        digest(text_or_empty()).alias("key"),
        text_or_empty(),
    )
    signatures = steps.store(
        flat_map_rows(keyed, compute_signatures, "n_shingles bigint, signature binary")
    )
    first_doc = F.min(struct("seniority", "key", "doc_id")).alias("first")
    distinct_texts = steps.store(
        signatures.filter("n_shingles > 0")
        .groupBy("key", "signature")
        .agg(first_doc, count("*").alias("n_rows"))
    )

    members = steps.store(
        _build_lsh_forest(distinct_texts.select("key", "signature"), banding, steps)
    )
    candidate_keys = distinct_texts.select("key", "first.seniority").join(
        members.select("key"), "key", "semi"
    )
    candidate_keys = steps.store(candidate_keys)
    candidates = split_by_candidate_keys(keyed, candidate_keys, _DOCUMENT_KEYS)[0].join(
        candidate_keys, _DOCUMENT_KEYS, "semi"
    )
    texts = steps.store(candidates.dropDuplicates(_DOCUMENT_KEYS).select("key", "text"))
    components = cluster_similar_texts(
        members, _pair_prefix_neighbours(members), texts, likeness, steps
    )

    clustered = steps.store(
        distinct_texts.join(components, "key", "left")
        .filter("component is not null or n_rows > 1")
        .selectExpr("key", "first", "nvl(component, key) as component")
    )
    canonical_docs = clustered.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical_by_key = skew_aware_join(
        clustered.drop("first"), canonical_docs, ["component"]
    ).drop("component")
    return skew_aware_join(signatures.drop("signature"), canonical_by_key, ["key"])


def _build_lsh_forest(
    signatures: DataFrame, banding: Banding, steps: Steps
) -> DataFrame:
    """Return each text's `label` in every tree where its `bucket` (minimum prefix) is shared."""
    band_bytes = banding.width * VALUE_TYPE.itemsize
    # A label starts at its tree's band and extends into the following bands, wrapping around.
    repeated_signature = concat(*["signature"] * _DEPTH_FACTOR)
    label = substring(
        repeated_signature, col("band") * band_bytes + 1, _DEPTH_FACTOR * band_bytes
    )
    return find_band_collisions(signatures, banding, steps, label.alias("label"))


def _pair_prefix_neighbours(members: DataFrame) -> DataFrame:
    """Range-partition and sort the trees, then emit candidate pairs of nearby texts.

    Only large buckets can span partitions, and `cluster_similar_texts` resolves those regardless.
    """

    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = []
        for batch in batches:
            rows = pa.concat_batches([*overlap, batch])
            labels = (
                to_utf8_bytes(rows["label"])
                .values.view(VALUE_TYPE)
                .reshape(len(rows), -1)
            )
            src_idx, dst_idx = find_neighbour_pairs(
                np.column_stack([rows["bucket"].to_numpy(), labels])
            )
            yield pa.record_batch(
                {"src": rows["key"].take(src_idx), "dst": rows["key"].take(dst_idx)}
            )
            overlap = [rows[-MAX_SMALL_BUCKET_SIZE:]]

    large_bucket_key = when(
        col("bucket_size") > MAX_SMALL_BUCKET_SIZE, concat("label", "key")
    )
    return (
        members.repartitionByRange("bucket", large_bucket_key)
        .sortWithinPartitions("bucket", "label", "key")
        .mapInArrow(generate_pairs, "src binary, dst binary")
    )


def find_neighbour_pairs(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of sorted paths that are adjacent in a bucket or share a region.

    A path's region is its largest enclosing subtree with at most `MAX_SMALL_BUCKET_SIZE` paths.
    """
    adjacent_prefix_lengths = np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1)
    padded = np.pad(adjacent_prefix_lengths, MAX_SMALL_BUCKET_SIZE)
    # A node is oversized if MAX_SMALL_BUCKET_SIZE + 1 consecutive paths all pass through it.
    oversized_depths = sliding_window_view(padded, MAX_SMALL_BUCKET_SIZE).min(axis=1)
    region_depths = (
        sliding_window_view(oversized_depths, MAX_SMALL_BUCKET_SIZE + 1).max(axis=1) + 1
    )
    lookahead = sliding_window_view(
        padded[MAX_SMALL_BUCKET_SIZE:-1], MAX_SMALL_BUCKET_SIZE - 1
    )
    common_prefix_lengths = np.minimum.accumulate(lookahead, axis=1)
    is_pair = common_prefix_lengths >= region_depths[:, None]
    is_pair[:, 0] = common_prefix_lengths[:, 0] > 0
    src_idx, gap = np.nonzero(is_pair)
    return src_idx, src_idx + gap + 1
