"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for each n-gram of `gram` code points. The minimum of every `window`
consecutive hashes is selected along with its position, with ties going to the rightmost. Two texts
with a common substring of `gram + window - 1` code points are guaranteed to share a selected hash
within it, while substrings shorter than `gram` never match.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from depotflow.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    rolling_hashes,
    find_run_starts,
    sliding_argmin,
)
from depotflow.llm.columns import let
from depotflow.llm.tasks import split_batches

# Together, these defaults detect every common substring of at least 50 code points.
GRAM_CHARS = 20
WINDOW_GRAMS = 31

_FINGERPRINT_TYPE = pa.struct(
    {"hashes": pa.list_(pa.int64()), "positions": pa.list_(pa.int32())}
)


def fingerprint_documents(
    docs_df: DataFrame, gram: int = GRAM_CHARS, window: int = WINDOW_GRAMS
) -> DataFrame:
    """Return each row's `doc_id` and the `fingerprint` of its full text, without a shuffle.

    Null IDs, duplicate IDs and duplicate rows are preserved, other columns are ignored, and empty
    input gives an empty result. See `winnow` for how short texts are handled.
    """
    return docs_df.select(
        "doc_id", winnow(col("text"), gram, window).alias("fingerprint")
    )


def winnow(text: Column, gram: int = GRAM_CHARS, window: int = WINDOW_GRAMS) -> Column:
    """Compute a text's fingerprint: the selected `hashes` and their 0-based code point `positions`.

    A text shorter than one window yields its minimum hash, and a text shorter than one n-gram is
    hashed whole. Null or empty text yields no hashes.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be positive")

    @arrow_udf("struct<hashes: array<bigint>, positions: array<int>>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        fingerprints = [_winnow_batch(batch["text"], gram, window) for batch in batches]
        return pa.chunked_array(fingerprints, _FINGERPRINT_TYPE).combine_chunks()

    return fingerprint(text.cast("string"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def find_matching_positions(left: Column, right: Column) -> Column:
    """Return each shared hash's first `position` in `left` and first `other_position` in `right`."""

    def build_entries(fingerprint: Column, sign: int) -> Column:
        def build_entry(hash_value: Column, position: Column) -> Column:
            sort_key = sign * (position + 1)
            return struct(
                hash_value.alias("hash"),
                sort_key.alias("place"),
                position.alias("position"),
            )

        return zip_with(fingerprint["hashes"], fingerprint["positions"], build_entry)

    def find_matches(sorted_entries: Column) -> Column:
        def match_next_entry(entry: Column, index: Column) -> Column:
            next_entry = get(sorted_entries, index + 1)
            is_match = (
                (entry["hash"] == next_entry["hash"])
                & (entry["place"] < 0)
                & (next_entry["place"] > 0)
            )
            left_pos = entry["position"]
            right_pos = next_entry["position"]
            return when(
                is_match,
                struct(left_pos.alias("position"), right_pos.alias("other_position")),
            )

        return sort_array(array_compact(transform(sorted_entries, match_next_entry)))

    # Negate the left sort keys so that a hash's first occurrences on both sides sort adjacently.
    return let(
        sort_array(concat(build_entries(left, -1), build_entries(right, 1))),
        find_matches,
    )


def _winnow_batch(texts: pa.Array, gram: int, window: int) -> pa.StructArray:
    strings = texts.fill_null("").to_pylist()
    # Offset code points by 1 so that U+0000 also affects the hash of a short text.
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4") + 1
    gram_hashes = rolling_hashes(
        RaggedArray(code_points, lengths_to_offsets([*map(len, strings)])), gram
    )
    min_indices = sliding_argmin(gram_hashes, window).values
    selected_indices = min_indices[find_run_starts(min_indices)]
    hashes = RaggedArray(
        gram_hashes.values[selected_indices].view(np.int64),
        np.searchsorted(selected_indices, gram_hashes.offsets),
    )
    positions = RaggedArray(
        (selected_indices - gram_hashes.offsets[hashes.owners]).astype(np.int32),
        hashes.offsets,
    )
    return pa.StructArray.from_arrays(
        [hashes.to_arrow(), positions.to_arrow()], type=_FINGERPRINT_TYPE
    )
