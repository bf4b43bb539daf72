"""Skew-aware joins that salt hot keys to preserve parallelism.

These joins never force a broadcast. If the right side is under
`spark.sql.autoBroadcastJoinThreshold`, Spark broadcasts it and skew is harmless. Otherwise, hot keys
are salted and matching right-side rows are replicated once per salt. Adaptive query execution alone
is not enough: it detects skew by compressed size, so it misses large groups of identical rows.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from depotflow.session import (
    cached,
    fits_broadcast,
    get_min_slice_rows,
    get_shuffle_partitions,
)

# Keys beyond this limit each account for less than 0.1% of the rows and are not salted.
MAX_HOT_KEYS = 1000

SALT_BUCKETS_PER_TASK = 4

# Expected number of sampled rows for a key with exactly one slice's worth of rows.
_SAMPLE_HITS = 20

# Takes the right-side DataFrame and the join type.
Join = Callable[[DataFrame, str], DataFrame]


class HotKeys:
    """Detect skewed join keys in `source_df`, at most once and only when a join requires it.

    Detection reads `source_df`, so it should be a plain scan or cached. Sampling only affects load
    balancing: every row is joined regardless of which keys are detected.
    """

    def __init__(self, source_df: DataFrame, keys: Sequence[str]):
        self._source = source_df
        self._keys = list(keys)
        self._n_salts = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(
            source_df.sparkSession
        )

    def join(
        self, left_df: DataFrame, right_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join `left_df`, derived from the source. `how` is 'inner', 'left', 'semi' or 'anti'."""
        if fits_broadcast(right_df) or not self._hot_hashes:
            return left_df.join(right_df, self._keys, how)
        return self._join_salted(self._salted(left_df), right_df, how)

    @contextmanager
    def joining(self, left_df: DataFrame, like: DataFrame) -> Iterator[Join]:
        """Yield a function for repeatedly joining `left_df` to tables similar in size to `like`.

        If those tables are too large to broadcast, `left_df` is shuffled and sorted only once.
        """
        if fits_broadcast(like):
            yield partial(self.join, left_df)
            return
        partition_cols = [*self._keys, "_salt"]
        partitioned_df = self._salted(left_df).repartition(
            get_shuffle_partitions(left_df.sparkSession), *partition_cols
        )
        with cached(partitioned_df.sortWithinPartitions(*partition_cols)) as salted_df:
            yield partial(self._join_salted, salted_df)

    def _salted(self, df: DataFrame) -> DataFrame:
        # Use a deterministic salt so that task retries assign the same values.
        hashable_cols = [
            name
            for name, data_type in df.dtypes
            if not re.search("map<|variant", data_type)
        ]
        salt = pmod(F.hash(spark_partition_id(), *hashable_cols), self._salts_of_key)
        return df.withColumn("_salt", salt)

    def _join_salted(
        self, salted_df: DataFrame, right_df: DataFrame, how: str
    ) -> DataFrame:
        salts = explode(sequence(lit(0), self._salts_of_key - 1))
        replicated_df = right_df.withColumn("_salt", salts)
        return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop("_salt")

    @cached_property
    def _salts_of_key(self) -> Column:
        cases = (
            when(self._key_hash.isin(hashes), n_salts)
            for n_salts, hashes in self._hot_hashes.items()
        )
        return coalesce(*cases, lit(1))

    @cached_property
    def _key_hash(self) -> Column:
        """Hash of the join key, with integers cast to bigint so it is independent of their width."""
        key_cols = []
        for key in self._keys:
            is_integer = isinstance(self._source.schema[key].dataType, IntegralType)
            key_cols.append(col(key).cast("bigint") if is_integer else col(key))
        return xxhash64(*key_cols)

    @cached_property
    def _hot_hashes(self) -> dict[int, list[int]]:
        """Hot key hashes grouped by salt bucket count, which scales with key frequency."""
        slice_rows = get_min_slice_rows(self._source)
        samples_per_slice = min(_SAMPLE_HITS, slice_rows)
        counts = dict(
            self._source.sample(fraction=samples_per_slice / slice_rows, seed=0)
            .rollup(self._key_hash.alias("key_hash"))
            .count()
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS + 1)
            .collect()
        )
        n_sampled = counts.pop(None, 0)
        skew_threshold = max(samples_per_slice, n_sampled / self._n_salts)
        hashes_by_salt_count = defaultdict(list)
        for key_hash, count in counts.items():
            if count >= skew_threshold:
                n_salts = (
                    SALT_BUCKETS_PER_TASK << int(count / skew_threshold).bit_length()
                )
                hashes_by_salt_count[min(n_salts, self._n_salts)].append(key_hash)
        return hashes_by_salt_count


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join using `HotKeys.join`, detecting hot keys from `left_df` itself."""
    return HotKeys(left_df, keys).join(left_df, right_df, how)
