"""Shared logic for streaming jobs that use the scan time as event time.

Rows that arrive more than a day after their scan are routed to a late-data table. A watermark would
also drop on-time rows whenever a clock runs ahead or a backlog is read out of order, so these jobs
keep no state in Spark. Their tables are partitioned by day: a batch reads at most the affected
days (the last two in a live stream) and writes only what changes. Small batch folders are
compacted while the stream runs.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from depotflow.functions.times import DAY, interval
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.schemas import STATE_LOG_SCHEMA
from depotflow.sources.keyed_tables import MergedTable
from depotflow.sources.tables import Batch, Table
from depotflow.streaming.runner import StreamRun, TargetTable

ALLOWED_LATENESS = DAY

# Above this many items, use a semi join instead of an IN filter.
MAX_PUSHDOWN_ITEMS = 1000


class EventTimeJob(ABC):
    """Base job that appends each batch's late rows to `late` and merges the rest into `table`."""

    table: MergedTable

    def __init__(self, spark: SparkSession, folder: str):
        self.late = Table(spark, f"{folder}/late", STATE_LOG_SCHEMA)

    @property
    def tables(self) -> list[TargetTable]:
        """All tables the job writes to."""
        return [self.table, self.late]

    def start(self, stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.write_batches(stream_df, self._route, self.tables)

    @abstractmethod
    def _merge(self, batch_df: DataFrame, batch: Batch) -> int:
        """Merge a batch's on-time rows into the table and return the number of rows written."""

    def _route(self, batch_df: DataFrame, batch: Batch) -> dict[str, int]:
        return {
            "written": self._merge(batch_df.filter(~is_late("dt_load")), batch),
            "late": self.late.append(batch_df.filter(is_late("dt_load")), batch),
        }


def is_late(arrival_column: str) -> Column:
    """Return whether the arrival time is more than `ALLOWED_LATENESS` after the scan time."""
    return col(arrival_column) > col("dt") + interval(ALLOWED_LATENESS)


def filter_to_batch_items(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter the stored rows to the items present in the batch.

    A small batch's barcodes are pushed down to the scan, skipping most data in barcode-sorted files.
    """
    items_df = batch_df.select("shk_id").distinct()
    barcodes = [
        str(barcode) for (barcode,) in items_df.limit(MAX_PUSHDOWN_ITEMS + 1).collect()
    ]
    if 0 < len(barcodes) <= MAX_PUSHDOWN_ITEMS:
        return stored_df.filter(f"shk_id in ({', '.join(barcodes)})")
    return skew_aware_join(stored_df, items_df, ["shk_id"], "semi")
