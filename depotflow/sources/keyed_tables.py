"""Merge-on-read tables that expose one row per key.

A merge only appends the incoming rows, so its cost depends on the batch size rather than the
table size. Row versions are merged at read time, and compaction persists the merged result.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from depotflow.operators.latest import latest_per_key
from depotflow.sources.tables import (
    Batch,
    Days,
    Table,
    is_single_write,
    read_stored_layout,
)


class MergedTable(ABC):
    """Base class that merges `versions` by key. Any date partitioning column must be in the key."""

    def __init__(self, versions: Table, keys: Sequence[str]):
        self.versions = versions
        self.keys = list(keys)

    def read(self, days: Days | None = None) -> DataFrame:
        """Return one row per key. After compaction, this is a plain scan."""
        folders = self.versions.folders(days)
        df = self.versions.scan(folders)
        return df if is_single_write(folders) else self._combine(df)

    def compact(self, days: Days | None = None) -> None:
        """Rewrite the table with one row per key, sorted by key."""
        self.versions.rewrite(self._combined_in_ranges, days)

    def tidy(self) -> None:
        """Run `Table.tidy`, keeping one version per key in each compacted directory."""
        self.versions.tidy(self._combined_in_ranges)

    def unused_folders(self) -> list[str]:
        """Return the directories that the table does not use. See `Table.unused_folders`."""
        return self.versions.unused_folders()

    def _combined_in_ranges(self, versions_df: DataFrame) -> DataFrame:
        return self.versions.in_ranges(self._combine(versions_df))

    @abstractmethod
    def _combine(self, versions_df: DataFrame) -> DataFrame:
        """Merge row versions into one row per key."""


class KeyedTable(MergedTable):
    """Upsert table that keeps the latest row per key, by `recency` or by write order if unset."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        recency: Sequence[str] = (),
        day_of: str | None = None,
    ):
        storage_schema = schema if recency else f"{schema}, _merge_no bigint"
        super().__init__(Table(spark, path, storage_schema, keys, day_of), keys)
        layout = {"schema": schema, "keys": self.keys, "recency": list(recency)}
        self.versions.layout = {**layout, "day_of": day_of}
        self._recency = list(recency) or ["_merge_no"]

    def read(self, days: Days | None = None) -> DataFrame:
        return super().read(days).drop("_merge_no")

    def merge(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Upsert `df`, which must have at most one row per key. Other keys are unchanged."""
        return self.versions.append(self.versions.by_day(self._numbered(df)), batch)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with `df`, which must have at most one row per key."""
        return self.versions.replace(self.versions.in_ranges(self._numbered(df)))

    def _combine(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self.keys, self._recency)

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_merge_no", lit(self.versions.n_writes()))


class SummedTable(MergedTable):
    """Counter table that sums non-key columns by key and drops keys whose counts are all zero."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: list[str], day_of: str
    ):
        super().__init__(Table(spark, path, schema, keys, day_of), keys)
        self.versions.layout = {"schema": schema, "keys": keys, "day_of": day_of}
        self._counts = [name for name in self.versions.schema.names if name not in keys]

    def add(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Apply positive or negative deltas to the counts and return the number of changed keys."""
        return self.versions.append(self.versions.by_day(self._combine(df)), batch)

    def _combine(self, versions_df: DataFrame) -> DataFrame:
        totals_df = versions_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self._counts)
        )
        return totals_df.filter(" or ".join(f"{name} != 0" for name in self._counts))


def open_table(spark: SparkSession, path: str) -> Table | MergedTable:
    """Open the existing table at `path` using its stored layout metadata."""
    layout = read_stored_layout(spark, path)
    if "keys" not in layout:
        return Table(spark, path, **layout)
    return (KeyedTable if "recency" in layout else SummedTable)(spark, path, **layout)


def query_tables(
    spark: SparkSession, sql: str, table_paths: Mapping[str, str]
) -> DataFrame:
    """Run a SQL query against the current snapshots of the tables in `table_paths`.

    Each name is registered as a temporary view during the call and must not already be one.
    """
    with ExitStack() as stack:
        for name, path in table_paths.items():
            open_table(spark, path).read().createTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(sql)
