"""A write buffer that batches small uploads into larger loads."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from operator import ge
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from depotflow.functions.times import utc_now
from depotflow.operators.csv_lines import parse_lines
from depotflow.operators.latest import with_load_time
from depotflow.plans.landing.layers import Layers, summarize_landed_and_pending
from depotflow.schemas import LAYER_SCHEMA
from depotflow.session import cached
from depotflow.sources.csv_files import add_line_numbers, stream_uploads
from depotflow.sources.tables import Batch, Table
from depotflow.streaming.runner import StreamRun

_WRITER_NAME = "buffer"
_POLL_SECONDS = 1
_IS_VALID = "kind = 'good'"


class BufferStats(NamedTuple):
    """The age of the oldest buffered row, and the buffer size in rows and bytes."""

    seconds: float
    n_rows: int
    n_bytes: int


@dataclass(frozen=True)
class FlushPolicy:
    """Flush when every threshold in `all_of`, or any threshold in `any_of`, is reached."""

    all_of: BufferStats = BufferStats(seconds=10, n_rows=10_000, n_bytes=10_000_000)
    any_of: BufferStats = BufferStats(seconds=100, n_rows=100_000, n_bytes=100_000_000)

    def is_due(self, stats: BufferStats) -> bool:
        return all(map(ge, stats, self.all_of)) or any(map(ge, stats, self.any_of))


class LandingBuffer:
    """Buffers lines in a table alongside the layers, so that they survive a stop or crash.

    Each row carries the number of the write that added it, and each layer records the last number
    it loaded as a high-water mark. An interrupted flush is therefore completed by the next one.
    Receipts for files in a watched folder are written the same way, once both layers are loaded.
    """

    def __init__(
        self,
        layers: Layers,
        policy: FlushPolicy = FlushPolicy(),
        clock: Callable[[], datetime] = utc_now,
    ):
        self._layers = layers
        self._policy = policy
        self._clock = clock
        schema = f"{LAYER_SCHEMA}, kind string, file_path string, n_bytes int, write_no bigint"
        self._table = Table(layers.spark, f"{layers.folder}/buffer", schema)
        # The streaming thread adds rows while the caller's thread polls their age.
        self._lock = threading.RLock()
        self._oldest: datetime | None = None
        self._n_rows = self._n_bytes = 0
        if self._table.folders():
            self._measure()

    def land_stream(self, lines: DataFrame, run: StreamRun) -> None:
        """Buffer a stream of uploaded lines until it ends, then flush the remaining rows."""
        self._follow(run.write_batches(parse_lines(lines), self.add))

    def land_folder(self, folder: str, run: StreamRun) -> None:
        """Buffer the CSV files that appear under a folder until the stream ends, then flush."""
        self._follow(self.watch(folder, run))

    def watch(self, folder: str, run: StreamRun) -> StreamingQuery:
        """Start a streaming query that buffers each file under a folder exactly once."""

        def add_files(raw_df: DataFrame, batch: Batch) -> dict[str, int]:
            return self.add(parse_lines(add_line_numbers(raw_df)), batch)

        return run.write_batches(stream_uploads(self._layers.spark, folder), add_files)

    def add(self, parsed_df: DataFrame, batch: Batch) -> dict[str, int]:
        """Buffer a batch's lines and quarantine the invalid ones."""
        quarantine = self._layers.quarantine
        with self._lock, cached(parsed_df):
            lines = with_load_time(parsed_df, self._clock()).select(
                "*",
                when(expr(_IS_VALID), octet_length("line_text")).alias("n_bytes"),
                lit(self._table.n_writes() + 1).alias("write_no"),
            )
            counts = {
                "quarantined": quarantine.append(
                    parsed_df.filter("kind = 'bad'"), batch
                ),
                "buffered": self._table.append(lines, batch),
            }
            quarantine.tidy()
            self._measure()
            self.flush_if_due()
            return counts

    def flush_if_due(self) -> None:
        """Flush if the policy's thresholds are met."""
        with self._lock:
            if self._oldest:
                age = (self._clock() - self._oldest).total_seconds()
                if self._policy.is_due(BufferStats(age, self._n_rows, self._n_bytes)):
                    self.flush()

    def flush(self) -> None:
        """Append the pending rows to both layers and clear the buffer."""
        with self._lock:
            if self._oldest:
                batch = Batch(_WRITER_NAME, self._table.n_writes())
                for layer in (self._layers.stage, self._layers.current):
                    layer.load(self._waiting_for(layer).filter(_IS_VALID), batch)
                    layer.tidy()
                self._issue_receipts(batch)
                self._table.drop()
                self._oldest = None

    def summary(self) -> DataFrame:
        """Summarize the stage layer and pending rows together, by warehouse and state."""
        with self._lock:
            stage = self._layers.stage
            return summarize_landed_and_pending(
                stage.states(), self._waiting_for(stage).filter(_IS_VALID)
            )

    def _follow(self, query: StreamingQuery) -> None:
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                self.flush_if_due()
        finally:
            query.stop()
        self.flush()

    def _issue_receipts(self, batch: Batch) -> None:
        receipts = self._layers.receipts
        lines_by_file = (
            self._waiting_for(receipts)
            .filter("file_path is not null")
            .groupBy("file_path")
        )
        totals = lines_by_file.agg(
            expr(f"count_if({_IS_VALID}) as n_stage"),
            expr(f"count_if({_IS_VALID}) as n_current"),
            expr("count_if(kind = 'bad') as n_quarantined"),
            expr(f"max(if({_IS_VALID}, dt, null)) as last_dt"),
        )
        receipts.append(totals, batch)
        receipts.tidy()

    def _waiting_for(self, table: Table) -> DataFrame:
        return self._table.read().filter(
            col("write_no") > (table.last_batch(_WRITER_NAME) or 0)
        )

    def _measure(self) -> None:
        agg_exprs = "min(dt_load)", "count(n_bytes)", "nvl(sum(n_bytes), 0)"
        self._oldest, self._n_rows, self._n_bytes = (
            self._table.read().selectExpr(*agg_exprs).first()
        )
