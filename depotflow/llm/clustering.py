"""Cluster MinHash collisions into connected components, verified by exact Jaccard similarity.

The caller supplies a number of candidate pairs linear in the number of collisions, including all
pairs from buckets of up to `MAX_SMALL_BUCKET_SIZE` texts. Each text in a larger bucket is also
paired with the bucket's center: its most representative text, which among near-duplicates is the
original. This connects nearly everything. Large buckets that still span several components are
then resolved exactly: their outliers (texts outside the main component) are compared blockwise with
the rest, unless shingle counts rule out any match. No connection within a bucket is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from depotflow.llm.arrays import RaggedArray
from depotflow.llm.components import find_connected_components, find_component_roots
from depotflow.llm.minhash import JaccardCriterion
from depotflow.llm.sieve import split_by_candidate_keys
from depotflow.llm.tasks import DerivedRows, flat_map_rows
from depotflow.operators.hot_keys import HotKeys, skew_aware_join
from depotflow.session import Steps, get_shuffle_partitions

MAX_SMALL_BUCKET_SIZE = 4

# A task compares two blocks at a time, each limited to roughly this many texts or bytes.
BLOCK_TEXTS = 512
BLOCK_BYTES = 2 * 1024 * 1024

# Minimum block size when shrinking blocks to avoid idle tasks.
_MIN_TEXTS_PER_BLOCK = 64

_SHINGLES_PER_PRODUCT = 4096


def cluster_similar_texts(
    members: DataFrame,
    pairs: DataFrame,
    texts: DataFrame,
    likeness: JaccardCriterion,
    steps: Steps,
) -> DataFrame:
    """Return each `key` that is connected to another key, with its `component`.

    Args:
        members: materialized rows of `bucket`, `bucket_size` and `key`.
        pairs: candidate key pairs as `src` and `dst`; may contain duplicates.
        texts: materialized rows with the `text` of each `key` in `members`.
    """
    large_buckets = members.filter(col("bucket_size") > MAX_SMALL_BUCKET_SIZE)
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    pairs = steps.store(
        pairs.union(_pair_with_bucket_centers(large_buckets))
        .select(*endpoints)
        .distinct()
    )
    components = find_connected_components(
        steps.store(_verify_candidate_pairs(pairs, texts, likeness)), steps
    )
    candidates, n_candidates = steps.store_measuring(
        _pool_unresolved_buckets(large_buckets, components, steps), count("*")
    )
    if not n_candidates:
        return components
    candidates = steps.store(
        skew_aware_join(
            candidates,
            split_by_candidate_keys(texts, candidates, ["key"])[0],
            ["key"],
            "inner",
        )
    )
    viable_candidates = _prune_candidates(candidates, likeness, steps)
    texts_per_task = max(
        n_candidates // get_shuffle_partitions(candidates.sparkSession),
        _MIN_TEXTS_PER_BLOCK,
    )
    new_edges = _block_links(
        viable_candidates, likeness, min(texts_per_task, BLOCK_TEXTS)
    )
    new_edges, n_new_edges = steps.store_measuring(new_edges, count("*"))
    if not n_new_edges:
        return components
    return find_connected_components(new_edges.union(components), steps)


def _pair_with_bucket_centers(large_buckets: DataFrame) -> DataFrame:
    """Pair each key with its bucket's center, the key with the most collisions across all bands."""
    n_collisions = F.sum("bucket_size").over(Window.partitionBy("key"))
    centers = (
        large_buckets.select(
            "bucket", struct(n_collisions.alias("n"), "key").alias("rank")
        )
        .groupBy("bucket")
        .agg(F.max("rank")["key"].alias("dst"))
    )
    joined = skew_aware_join(
        large_buckets.selectExpr("bucket", "key as src"), centers, ["bucket"], "inner"
    )
    return joined.filter("src != dst").select("src", "dst")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: JaccardCriterion
) -> DataFrame:
    def verify_chunk(chunk: pa.RecordBatch) -> DerivedRows:
        src_sets = likeness.shingles(chunk["src_text"])
        dst_sets = likeness.shingles(chunk["dst_text"])
        intersections = (
            np.intersect1d(src_sets[i], dst_sets[i], assume_unique=True)
            for i in range(len(src_sets))
        )
        n_shared = np.fromiter(map(len, intersections), np.int64)
        match_indices = np.flatnonzero(
            likeness.holds(n_shared, src_sets.lengths, dst_sets.lengths)
        )
        return match_indices, [n_shared[match_indices]]

    joined = pairs
    for side in ("src", "dst"):
        side_texts = texts.selectExpr(f"key as {side}", f"text as {side}_text")
        joined = HotKeys(pairs, [side]).join(joined, side_texts, "inner")
    return flat_map_rows(
        joined, verify_chunk, "n_shared bigint", ["src_text", "dst_text"]
    ).select("src", "dst")


def _pool_unresolved_buckets(
    large_buckets: DataFrame, components: DataFrame, steps: Steps
) -> DataFrame:
    """Pool the keys of large buckets that span several components by their `main` (largest) one.

    Pooling avoids comparing the same texts again for each band in which they collide.
    """
    with_components = large_buckets.join(components, "key", "left")
    large_buckets = steps.store(
        with_components.selectExpr("bucket", "key", "nvl(component, key) as component")
    )
    main_component = F.max(struct("count", "component"))["component"].alias("main")
    component_sizes = large_buckets.groupBy("bucket", "component").count()
    unresolved = (
        component_sizes.groupBy("bucket")
        .agg(main_component, count("*").alias("n"))
        .filter("n > 1")
    )
    pooled = skew_aware_join(large_buckets, unresolved, ["bucket"], "inner")
    return pooled.select("main", "key", "component").distinct()


def _prune_candidates(
    rivals: DataFrame, likeness: JaccardCriterion, steps: Steps
) -> DataFrame:
    """Drop outliers with too many shingles that appear in no other text of their pool.

    Such a text falls below the threshold even against the smallest possible text containing all its
    other shingles. Pools that fit in one task are skipped, as comparing is cheaper than counting.
    """
    large_pools = rivals.groupBy("main").count().filter(col("count") > 2 * BLOCK_TEXTS)
    if large_pools.isEmpty():
        return rivals

    def extract_shingles(chunk: pa.RecordBatch) -> DerivedRows:
        shingle_sets = likeness.shingles(chunk["text"])
        shingle_lists = RaggedArray(
            shingle_sets.values.view(np.int64), shingle_sets.offsets
        ).to_arrow()
        return np.arange(len(shingle_sets)), [shingle_sets.lengths, shingle_lists]

    key_cols = ["main", "key"]
    pooled = skew_aware_join(rivals, large_pools.select("main"), ["main"], "semi")
    shingled = steps.store(
        flat_map_rows(pooled, extract_shingles, "size bigint, shingles array<bigint>")
    )
    unshared_counts = (
        shingled.select(*key_cols, explode("shingles").alias("shingle"))
        .groupBy("main", "shingle")
        .agg(count("*").alias("n_texts"), F.min("key").alias("key"))
        .filter("n_texts = 1")
        .groupBy(*key_cols)
        .agg(count("*").alias("n_own"))
    )
    text_stats = steps.store(
        shingled.drop("shingles")
        .join(unshared_counts, key_cols, "left")
        .fillna({"n_own": 0})
    )
    pool_minima = text_stats.groupBy("main").agg(
        expr("min(size) min_size"), expr("min(n_own) min_own")
    )
    max_shared = col("size") - col("n_own")
    min_other_size = greatest("min_size", max_shared + col("min_own"))
    cannot_match = ~likeness.holds(max_shared, col("size"), min_other_size)
    prunable = (
        skew_aware_join(text_stats, pool_minima, ["main"])
        .filter("component != main")
        .filter(cannot_match)
    )
    return steps.store(rivals.join(prunable, key_cols, "anti"))


def _block_links(
    rivals: DataFrame, likeness: JaccardCriterion, block_texts: int
) -> DataFrame:
    """Find edges between components by comparing each outlier block with its pool's other blocks.

    Outlier blocks are numbered first, followed by the blocks of the main component.
    """

    def count_blocks(condition: Column) -> Column:
        block_fraction = greatest(
            octet_length("text") / BLOCK_BYTES, lit(1 / block_texts)
        )
        return ceil(F.sum(when(condition, block_fraction)))

    is_outlier = col("component") != col("main")
    n_outlier_blocks = col("n_stray")
    n_main_blocks = col("n_main")
    block = col("block")
    block_counts = rivals.groupBy("main").agg(
        count_blocks(is_outlier).alias("n_stray"),
        count_blocks(~is_outlier).alias("n_main"),
    )
    key_hash = xxhash64("key")
    block_id = when(is_outlier, pmod(key_hash, n_outlier_blocks)).otherwise(
        n_outlier_blocks + pmod(key_hash, n_main_blocks)
    )
    n_partners = when(is_outlier, n_outlier_blocks + n_main_blocks).otherwise(
        n_outlier_blocks
    )

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        shingle_sets = likeness.shingles(block_pair["text"].combine_chunks())
        components = block_pair["component"].combine_chunks().dictionary_encode()
        labels = components.dictionary
        codes = components.indices.to_numpy()
        outliers = np.flatnonzero(block_pair["is_stray"].to_numpy())
        is_match = likeness.holds(
            _count_shared_shingles(shingle_sets, outliers),
            shingle_sets.lengths[outliers, None],
            shingle_sets.lengths,
        )
        rows, columns = np.nonzero(is_match)
        roots = find_component_roots(len(labels), codes[outliers[rows]], codes[columns])
        merged = np.flatnonzero(roots != np.arange(len(labels)))
        return pa.table({"src": labels.take(merged), "dst": labels.take(roots[merged])})

    return (
        skew_aware_join(
            rivals, block_counts.filter(n_outlier_blocks > 0), ["main"], "inner"
        )
        .withColumns({"is_stray": is_outlier, "block": block_id})
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter("partner != block")
        .withColumns(
            {"low": least(block, "partner"), "high": greatest(block, "partner")}
        )
        .select("main", "low", "high", "is_stray", "component", "text")
        .groupBy("main", "low", "high")
        .applyInArrow(compare_blocks, "src binary, dst binary")
    )


def _count_shared_shingles(
    shingle_sets: RaggedArray, query_indices: np.ndarray
) -> np.ndarray:
    """Count the shingles each query set shares with every other set, via binary matrix products."""
    _, shingle_ids, doc_freq = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    columns = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
    rows = shingle_sets.owners[is_shared]
    chunk_ids, columns = np.divmod(columns, _SHINGLES_PER_PRODUCT)
    overlaps = np.zeros((len(query_indices), len(shingle_sets)), np.int64)
    for chunk_id in np.unique(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros(
            (len(shingle_sets), columns[in_chunk].max() + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        overlaps += (incidence[query_indices] @ incidence.T).astype(np.int64)
    return overlaps
