"""Parquet tables with atomic, idempotent writes.

A plain append duplicates rows when a job is retried, and a plain overwrite deletes the old rows
before the new ones exist. Here every write goes to a new folder under `data/` and is committed
when a manifest under `_versions/` lists that folder. Files are immutable, and a writer only
deletes superseded files that it wrote itself; `unused_folders` lists other cleanup candidates.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext, suppress
from dataclasses import dataclass, field
from datetime import date
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date
from pyspark.sql.types import StructType

from depotflow.functions.times import utc_now
from depotflow.operators.latest import with_load_time
from depotflow.operators.multisets import require_same_rows
from depotflow.session import defaulting
from depotflow.sources.files import Location

# A long-running writer retains this many of its own versions for lagging readers.
KEPT_VERSIONS = 20

# `tidy` merges folders once a date partition has this many in the same compaction tier.
MERGE_WIDTH = 8

MAX_COMMIT_ATTEMPTS = 10

_VERSIONS_DIR = "_versions"

# Each date partition needs a file, regardless of row count. AQE coalesces by size and would
# otherwise run a small write that spans many dates as a single task.
_SMALL_WRITE_SETTING = ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k")

# Folder name prefixes identify the operation that produced the folder.
_MERGED, _COMPACTED = "merged-", "compacted-"


class Batch(NamedTuple):
    """A writer name and an increasing batch number. A table commits each batch at most once."""

    writer: str
    number: int


@dataclass(frozen=True)
class Days:
    """An inclusive date range."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def spanning(cls, df: DataFrame, column: str) -> Self | None:
        """Return the date range of a timestamp column, or None if there are no rows."""
        first, last = df.agg(to_date(F.min(column)), to_date(F.max(column))).first()
        return first and cls(first, last)

    def widened(self, before: int = 0, after: int = 0) -> "Days":
        """Return the range extended by the given numbers of days, clamped to valid dates."""
        first = max(self.first.toordinal() - before, date.min.toordinal())
        last = min(self.last.toordinal() + after, date.max.toordinal())
        return Days(date.fromordinal(first), date.fromordinal(last))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def cover(self, column: str) -> Column:
        """Return a predicate that checks whether a timestamp column is within the range."""
        return expr(
            f"date({column}) between date '{self.first}' and date '{self.last}'"
        )


@dataclass(frozen=True)
class _TableVersion:
    """A table manifest: layout, folders with their dates (or None), and last batch per writer."""

    number: int = 0
    layout: dict[str, Any] = field(default_factory=dict)
    folders: dict[str, str | None] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def current(cls, table: Location) -> Self:
        versions_dir = table / _VERSIONS_DIR
        file_names = versions_dir.names()
        return (
            cls(**(versions_dir / file_names[-1]).read_json()) if file_names else cls()
        )

    def holds(self, batch: Batch | None) -> bool:
        if batch is None or batch.writer not in self.batches:
            return False
        return self.batches[batch.writer] >= batch.number

    def folders_of(self, days: Days | None) -> list[str]:
        """Return the folders that may contain rows in the date range."""
        return [
            folder
            for folder, day in self.folders.items()
            if days is None or day is None or date.fromisoformat(day) in days
        ]


class Table:
    """A table with a declared schema. It reads as empty until the first write creates it.

    Files are sorted by `sort_by`. With `day_of`, rows are partitioned by that column's date, and
    a date range can be read, compacted or dropped without touching other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sort_by: Sequence[str] = (),
        day_of: str | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.sort_by = list(sort_by)
        self.day_of = day_of
        self.layout = {"schema": schema, "sort_by": self.sort_by, "day_of": day_of}
        self._versions = self.location / _VERSIONS_DIR
        self._own_folders: set[str] = set()
        # Versions committed by this writer, each with the folders it replaced.
        self._own_versions: list[tuple[Location, Sequence[str]]] = []
        if not self._versions.exists() and set(self.location.names()) - {"data"}:
            raise FileExistsError(
                f"{path} holds other files; a table elsewhere can adopt them"
            )

    def n_writes(self) -> int:
        """Return the number of committed writes."""
        return self._current().number

    def holds(self, batch: Batch) -> bool:
        """Return whether this batch, or a later one from the same writer, is committed."""
        return self._current().holds(batch)

    def last_batch(self, writer: str) -> int | None:
        """Return the writer's last committed batch number."""
        return self._current().batches.get(writer)

    def last_days(self) -> Days:
        """Return a range that includes the table's latest date, as narrow as the layout allows."""
        days = [
            date.fromisoformat(day) for day in self._current().folders.values() if day
        ]
        return Days(first=max(days, default=date.min))

    def uncompacted_days(self) -> Days | None:
        """Return a range covering all dates with uncompacted writes, or None if there are none."""
        folders = self._current().folders.items()
        days = [
            day
            for folder, day in folders
            if not folder.startswith(f"data/{_COMPACTED}")
        ]
        if None in days:
            return Days()
        return Days(*map(date.fromisoformat, (min(days), max(days)))) if days else None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.n_writes() > 0

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the current snapshot; later writes don't change the result."""
        df = self.scan(self.folders(days))
        return df.filter(days.cover(self.day_of)) if days else df

    def folders(self, days: Days | None = None) -> list[str]:
        """Return the current version's folders, optionally pruned by date range."""
        return self._current().folders_of(days)

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders using the table's schema."""
        return self.spark.read.schema(self.schema).parquet(*map(self._uri, folders))

    def adopt(self, path: str) -> Self:
        """Register external Parquet files in the table without copying or modifying them."""
        self._commit({Location(self.spark, path).uri: None})
        return self

    def create(self, df: DataFrame) -> int:
        """Write a new table. Raises `FileExistsError` if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self.location.uri} exists already")
        return self.replace(df)

    def append(
        self, df: DataFrame, batch: Batch | None = None, day: date | None = None
    ) -> int:
        """Append rows and return the row count. Empty input or a replayed batch is a no-op.

        If all rows belong to one known date, passing it as `day` makes the sort much cheaper.
        """
        if batch and self.holds(batch):
            return 0
        new_folders, n_rows = self._write(df, day)
        if new_folders:
            self._commit(new_folders, batch=batch)
        return n_rows

    def load(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append rows as a single load, with `dt_load` set to the current time."""
        now = utc_now()
        day = now.date() if self.day_of == "dt_load" else None
        return self.append(with_load_time(df, now), batch, day)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Overwrite the table and return the number of rows written."""
        version = self._current()
        if version.holds(batch):
            return 0
        new_folders, n_rows = self._write(df)
        self._commit(new_folders, list(version.folders), batch)
        return n_rows

    def note(self, batch: Batch) -> None:
        """Mark a batch as committed without changing any rows."""
        self._commit({}, batch=batch)

    def drop(self, days: Days | None = None) -> None:
        """Delete the rows in a date range, or all rows if no range is given."""
        version = self._current()
        external_folders = [
            folder for folder, day in version.folders.items() if day is None
        ]
        new_folders = {}
        if days and external_folders:
            # External files aren't partitioned by date, so the remaining rows need a one-time copy.
            new_folders, _ = self._write(
                self.scan(external_folders).filter(~days.cover(self.day_of))
            )
        self._commit(new_folders, version.folders_of(days))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Days | None = None,
        keeps_rows: bool = False,
    ) -> None:
        """Replace rows with the result of `transform`, preserving concurrent appends.

        With `keeps_rows`, the old files are replaced only if the new ones contain the same rows.
        """
        old_folders = self.folders(days)
        new_folders, _ = self._write(
            transform(self.scan(old_folders)), prefix=_COMPACTED
        )
        if keeps_rows:
            require_same_rows(
                self.scan(old_folders), self.scan(list(new_folders)), "rewrite"
            )
        self._commit(new_folders, old_folders)

    def compact(self, days: Days | None = None) -> None:
        """Compact small loads into fewer files, range-partitioned by `sort_by`."""
        self.rewrite(self._stored_in_ranges, days, keeps_rows=True)

    def tidy(self, merge_fn: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Run tiered compaction, keeping the folder count logarithmic in the number of writes.

        Streams call this after each batch. Most calls are no-ops.
        """
        while True:
            tiers = defaultdict(list)
            for folder, day in self._current().folders.items():
                if _is_managed_folder(folder) and _COMPACTED not in folder:
                    tiers[folder.count(_MERGED), day].append(folder)
            full_tiers = [
                (key[0], group)
                for key, group in tiers.items()
                if len(group) >= MERGE_WIDTH
            ]
            if not full_tiers:
                return
            min_tier, _ = min(full_tiers)
            old_folders = [
                folder
                for tier, group in full_tiers
                if tier == min_tier
                for folder in group
            ]
            merged_df = (merge_fn or self._stored_in_ranges)(self.scan(old_folders))
            self._commit(
                self._write(merged_df, prefix=_MERGED * (min_tier + 1))[0], old_folders
            )

    def free_replaced(self) -> None:
        """Immediately delete the folders that this writer both wrote and replaced."""
        for _, replaced_folders in self._own_versions:
            self._discard_own(replaced_folders)

    def in_ranges(self, df: DataFrame, then_by: Sequence[str] = ()) -> DataFrame:
        """Range-partition rows so that each output file covers its own range of `sort_by`."""
        partition_cols = [to_date(self.day_of)] if self.day_of else []
        return df.repartitionByRange(*partition_cols, *self.sort_by, *then_by)

    def by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by date to write few files per day. Spark splits large partitions."""
        if not self.day_of:
            return df
        return df.withColumn("_day", to_date(self.day_of)).hint("rebalance", "_day")

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from superseded, failed or in-progress writes."""
        stored = [f"data/{name}" for name in (self.location / "data").names()]
        if self.day_of:
            stored = [
                f"{folder}/{day}"
                for folder in stored
                for day in (self.location / folder).names()
            ]
        unreferenced = set(stored) - self._current().folders.keys()
        return [self._uri(folder) for folder in sorted(unreferenced)]

    def _stored_in_ranges(self, df: DataFrame) -> DataFrame:
        # Use the file row index as a tiebreaker to spread a skewed key over several partitions.
        return self.in_ranges(df, then_by=["_metadata.row_index"])

    def _current(self) -> _TableVersion:
        version = _TableVersion.current(self.location)
        if version.layout and _normalize_layout(version.layout) != _normalize_layout(
            self.layout
        ):
            raise ValueError(
                f"{self.location.uri} has another layout: {_normalize_layout(version.layout)}"
            )
        return version

    def _discard_own(self, folders: Sequence[str]) -> None:
        for folder in self._own_folders.intersection(folders):
            self._own_folders.remove(folder)
            (self.location / folder).discard()
            if not (write_dir := self.location / folder.partition("/day=")[0]).names():
                write_dir.discard()

    def _uri(self, folder: str) -> str:
        return f"{self.location.uri}/{folder}" if _is_managed_folder(folder) else folder

    def _write(
        self, df: DataFrame, day: date | None = None, prefix: str = ""
    ) -> tuple[dict[str, str | None], int]:
        """Write rows to a new, uncommitted folder."""
        name = f"data/{prefix}{uuid.uuid4().hex}"
        folder = self.location / name
        observation = Observation()
        df = df.to(self.schema).observe(observation, count("*").alias("n_rows"))
        partition_cols = (
            {"day": to_date(self.day_of)} if self.day_of and not day else {}
        )
        if partition_cols or self.sort_by:
            df = df.withColumns(partition_cols).sortWithinPartitions(
                *partition_cols, *self.sort_by
            )
        target = folder / f"day={day}" if day else folder
        with (
            defaulting(df.sparkSession, *_SMALL_WRITE_SETTING)
            if partition_cols
            else nullcontext()
        ):
            df.write.partitionBy(*partition_cols).parquet(target.uri)
        n_rows = observation.get["n_rows"]
        if n_rows == 0:
            folder.discard()
            return {}, 0
        if not self.day_of:
            return {name: None}, n_rows
        return {
            f"{name}/{part}": part.removeprefix("day=") for part in folder.names()
        }, n_rows

    def _commit(
        self,
        added: Mapping[str, str | None],
        removed: Sequence[str] = (),
        batch: Batch | None = None,
    ) -> None:
        """Commit the next version with optimistic concurrency, preserving concurrent appends."""
        for _ in range(MAX_COMMIT_ATTEMPTS):
            version = self._current()
            if version.holds(batch) or not set(removed) <= version.folders.keys():
                raise RuntimeError(
                    f"another writer changed the same rows of {self.location.uri}"
                )
            folders = {**version.folders, **added}
            for folder in removed:
                del folders[folder]
            batches = (
                {**version.batches, batch.writer: batch.number}
                if batch
                else version.batches
            )
            next_version = _TableVersion(
                version.number + 1, self.layout, folders, batches
            )
            manifest = self._versions / f"{next_version.number:012}.json"
            with suppress(FileExistsError):
                manifest.create_json(vars(next_version))
                break
        else:
            raise RuntimeError(
                f"other writers kept getting ahead at {self.location.uri}"
            )
        self._own_folders.update(filter(_is_managed_folder, added))
        self._own_versions.append((manifest, removed))
        if len(self._own_versions) > KEPT_VERSIONS:
            expired_manifest, replaced_folders = self._own_versions.pop(0)
            expired_manifest.discard()
            self._discard_own(replaced_folders)


def get_writer_name(folder: Location) -> str:
    """Get or create the writer name stored in a folder. A new folder starts a new batch sequence."""
    return (folder / "writer.json").remember(lambda: uuid.uuid4().hex)


def read_stored_layout(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the layout arguments recorded in the latest commit of the table at `path`."""
    layout = _TableVersion.current(Location(spark, path)).layout
    if not layout:
        raise FileNotFoundError(f"there is no table at {path}")
    return layout


def is_single_write(folders: Sequence[str]) -> bool:
    """Return whether the folders are all table-managed and come from at most one write."""
    write_dirs = {folder.partition("/day=")[0] for folder in folders}
    return len(write_dirs) <= 1 and all(map(_is_managed_folder, write_dirs))


def _is_managed_folder(folder: str) -> bool:
    return folder.startswith("data/")


def _normalize_layout(layout: Mapping[str, Any]) -> dict[str, Any]:
    """Collapse schema whitespace and drop unset options so that layouts can be compared."""
    normalized = {**layout, "schema": " ".join(layout["schema"].split())}
    return {option: value for option, value in normalized.items() if value}
