"""Start streaming queries and assign batch identifiers that make writes idempotent."""

import logging
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from depotflow.operators.numbering import with_row_index
from depotflow.schemas import POSITION_COLUMNS
from depotflow.session import clearing_up, materialize
from depotflow.sources.files import Location
from depotflow.sources.keyed_tables import KeyedTable, MergedTable
from depotflow.sources.relational import StoredTable
from depotflow.sources.tables import Batch, Table, get_writer_name
from depotflow.sources.topics import FolderTopic, Topic

logger = logging.getLogger(__name__)

DEFAULT_INTERVAL = "5 seconds"

# Special trigger interval: process all available data, then stop.
ONCE = "once"

# Parts of batch n after the first are numbered from (n + 1) times this value.
_MAX_PARTS_PER_BATCH = 10**9

# Messages per sort task when an oversized batch has to be split.
_MESSAGES_PER_RANGE = 50_000

TargetTable = StoredTable | MergedTable

BatchWriter = Callable[[DataFrame, Batch], Mapping[str, int]]

# Called for each batch so that it sees the current contents of the lookup table.
LookupLoader = Callable[[], DataFrame]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query."""

    checkpoint: str
    interval: str = DEFAULT_INTERVAL

    @classmethod
    def under(cls, folder: str, interval: str = DEFAULT_INTERVAL) -> Self:
        """Create a run that checkpoints in the job's folder, next to its tables."""
        return cls(f"{folder}/checkpoint", interval)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query from a writer whose sink is already configured."""
        if self.interval == ONCE:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.interval)
        return writer.option("checkpointLocation", self.checkpoint).start()

    def write_batches(
        self,
        stream_df: DataFrame,
        write_fn: BatchWriter,
        tables: Sequence[TargetTable] = (),
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_fn` on each batch, run maintenance on `tables`, and log the row counts."""
        writer_name = get_writer_name(Location(stream_df.sparkSession, self.checkpoint))

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with clearing_up():
                counts = _with_table_maintenance(write_fn, tables)(
                    batch_df, Batch(writer_name, batch_id)
                )
            logger.info("batch %d: %s", batch_id, counts)

        return self.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        )

    def consume(
        self,
        topic: Topic,
        write_fn: BatchWriter,
        tables: Sequence[TargetTable],
        limit: int | None,
    ) -> StreamingQuery:
        """Consume a topic through `write_batches`, with at most `limit` messages per write."""
        messages_df = topic.stream(self.checkpoint, batch_limit=limit)
        if not isinstance(topic, FolderTopic):
            return self.write_batches(messages_df, write_fn, tables)
        limits_dir = Location(messages_df.sparkSession, f"{self.checkpoint}/limits")
        return self.write_batches(
            messages_df,
            _with_batch_splitting(
                _with_table_maintenance(write_fn, tables), limit, limits_dir
            ),
        )

    def merge_updates(
        self, aggregated_df: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Upsert the changed rows of a streaming aggregation into a table after each batch."""

        def upsert_batch(batch_df: DataFrame, batch: Batch) -> Mapping[str, int]:
            if table.versions.holds(batch):
                # An already committed batch must still be evaluated to advance the state store.
                batch_df.write.format("noop").mode("append").save()
            return {"changed": table.merge(batch_df, batch)}

        return self.write_batches(aggregated_df, upsert_batch, [table], "update")


class StreamJob(Protocol):
    """A streaming job that maintains `table` and stores any auxiliary data in the same folder."""

    table: Table | MergedTable

    def start(self, stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start processing the stream, resuming from the run's checkpoint."""


def _with_table_maintenance(
    write_fn: BatchWriter, tables: Sequence[TargetTable]
) -> BatchWriter:
    def write_and_maintain(batch_df: DataFrame, batch: Batch) -> Mapping[str, int]:
        counts = write_fn(batch_df, batch)
        for table in tables:
            table.tidy()
        return counts

    return write_and_maintain


def _with_batch_splitting(
    write_fn: BatchWriter, limit: int | None, limits_dir: Location
) -> BatchWriter:
    """Wrap `write_fn` to split batches over the limit, since a file source only reads whole files.

    Each batch's limit is persisted so a replay splits the same way even if the limit has changed.
    """
    created_files: list[Location] = []

    def write_parts(batch_df: DataFrame, batch: Batch) -> Mapping[str, int]:
        while created_files:
            created_files.pop().discard()
        limit_file = limits_dir / f"{batch.number}.json"
        if not limit_file.exists():
            created_files.append(limit_file)
        part_size = limit_file.remember(lambda: limit)
        if not part_size or (n_rows := batch_df.count()) <= part_size:
            return write_fn(batch_df, batch)
        n_ranges = math.ceil(n_rows / _MESSAGES_PER_RANGE)
        indexed_df = materialize(with_row_index(batch_df, POSITION_COLUMNS, n_ranges))
        total_counts = Counter()
        for part_index, start in enumerate(range(0, n_rows, part_size)):
            part_batch = Batch(
                f"{batch.writer}-parts",
                (batch.number + 1) * _MAX_PARTS_PER_BATCH + part_index,
            )
            part_df = indexed_df.filter(
                col("index").between(start, start + part_size - 1)
            ).drop("index")
            total_counts.update(write_fn(part_df, part_batch if part_index else batch))
        return dict(total_counts)

    return write_parts
