"""Bloom filter that avoids shuffling most rows of a large table in a selective join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

# Maximum size of the broadcast filter, in 64-bit words (one per row). It excludes most non-matching
# rows for up to a few million keys; beyond that, false positives grow and it degrades to a regular join.
SIEVE_WORDS = 2**20


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that cannot.

    The key columns must have the same types in both DataFrames.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({hash_expr} >> 6, {SIEVE_WORDS})"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    keys_by_word = keys_df.groupBy(expr(word_index).alias("_sieve_word"))
    bloom_filter_df = broadcast(
        keys_by_word.agg(bit_or(expr(bit_mask)).alias("_sieve_bits"))
    )
    might_match = expr(
        f"_sieve_word = {word_index} and (_sieve_bits & {bit_mask}) != 0"
    )
    return df.join(bloom_filter_df, might_match, "semi"), df.join(
        bloom_filter_df, might_match, "anti"
    )
