"""Mix sources to target weights using systematic sampling.

Each source has a target word count, which determines the expected number of copies of its
documents. Expected copies are accumulated per source from a random offset, and a document is
emitted once for each integer its interval crosses, so its copy count is the expected value rounded
up or down. Because documents are sorted by size, a source deviates from its target by less than
the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from depotflow.llm.columns import WORD_PATTERN, row_struct, text_or_empty
from depotflow.llm.prefix_sums import (
    get_shard_id,
    salt_duplicate_hashes,
    exclusive_prefix_sum,
    with_shard_prefix_sums,
)
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.operators.numbering import with_row_index
from depotflow.session import Steps, materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copies are decimals, so their sums are exact and don't depend on the partitioning.
_COPIES_TYPE = "decimal(16, 12)"
_COPIES_SUM_TYPE = "decimal(26, 12)"

# Window partition keys for the prefix sum. Each slice covers one source, document size and shard,
# which bounds the data that must fit in a single task.
_SLICE_KEYS = ["source_key", "size", "shard"]


def weights_by_source(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up sources by name. Unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (when(col("source").eqNullSafe(name), w) for name, w in weights.items())
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that repeats `cycle` over sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        sortable = sources.select(isnull("source").alias("is_null"), "*")
        weight = get(
            lit([float(w) for w in cycle]), (col("index") % len(cycle)).cast("int")
        )
        return with_row_index(sortable).select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `size` (in words), `source_size`, `target` and `copies` per row.

    A `fraction` of the total word count is allocated to sources by weight. Each target is capped at
    `max_copies` times the source size, and the excess is redistributed to the other sources by
    weight. The result is deterministic for a given input and seed on any cluster.

    Null or blank texts have size 0, and sources with no words get no copies. Null is treated as a
    separate source. Ties in size are broken by a hash of ID and text. Null and duplicate IDs are
    supported, and duplicate rows count as separate documents. Other columns are ignored, and empty
    input produces an empty result.
    """
    sized_docs = materialize(docs.select("doc_id", *_sampling_columns(seed)))
    sampled = _with_copy_counts(sized_docs, weighting, fraction, max_copies, seed)
    return sampled.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Emit each row unchanged, repeated according to its copy count from `plan_mix`."""
    sized_docs = docs.select(row_struct(), *_sampling_columns(seed))
    sampled = _with_copy_counts(
        sized_docs, weighting, fraction, max_copies, seed
    ).filter("copies > 0")
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _sampling_columns(seed: int) -> list[Column]:
    source = col("source").cast("string")
    n_words = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    return [
        source.alias("source"),
        coalesce(concat(lit("="), source), lit("")).alias("source_key"),
        n_words.cast("bigint").alias("size"),
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("draw"),
    ]


def _with_copy_counts(
    sized_docs: DataFrame,
    weighting: Weighting,
    fraction: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    shard = get_shard_id(sized_docs.sparkSession, col("draw"))
    sized_docs = salt_duplicate_hashes(sized_docs).withColumn("shard", shard)
    with Steps() as steps:
        counts = steps.store(
            sized_docs.groupBy("source", *_SLICE_KEYS).agg(count("*").alias("n_docs"))
        )
        source_size = F.sum(col("size") * col("n_docs")).alias("source_size")
        sources = steps.store(
            weighting(counts.groupBy("source", "source_key").agg(source_size))
        )
        targets = _compute_source_targets(sources, fraction, max_copies)
        slices = skew_aware_join(counts.drop("source"), targets, ["source_key"])
        total = (col("n_docs").cast("decimal(13)") * col("expected")).cast(
            _COPIES_SUM_TYPE
        )
        slices = slices.withColumn("total", total).drop("n_docs")
        slices = materialize(
            with_shard_prefix_sums(steps.store(slices), "source_key", ["size"])
        )

    offset = pmod(xxhash64(lit(seed), "source_key"), lit(10**9)) / 10**9
    slice_prefix_sum = exclusive_prefix_sum(
        col("expected"), Window.partitionBy(*_SLICE_KEYS).orderBy("draw")
    )
    start = offset.cast(_COPIES_TYPE) + col("earlier") + slice_prefix_sum
    copies = floor(start + col("expected")) - floor(start)
    return sized_docs.join(slices, _SLICE_KEYS, "left").withColumn(
        "copies", copies.cast("int")
    )


def _compute_source_targets(
    sources: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Compute target word counts, iteratively redistributing the excess from capped sources."""
    size = col("source_size")
    weight = col("weight").cast("double")
    cap = max_copies * size
    words_per_weight = 0.0
    while True:
        is_capped = cap < weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (fraction * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(weight * words_per_weight, cap)
    expected_copies = coalesce(try_divide(target, size), lit(0)).cast(_COPIES_TYPE)
    return sources.select(
        "source_key", size, target.alias("target"), expected_copies.alias("expected")
    )
