"""Exactly-once loading of uploads and documents for jobs that get the full input on every run."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from depotflow.operators.hot_keys import skew_aware_join
from depotflow.sources.tables import Batch, Table, get_writer_name

_ENTERED, _FINISHED = "entered", "finished"

# Callback that writes one load's rows to the target tables as the given batch.
LoadCallback = Callable[[DataFrame, Batch], object]


class LoadRegistry:
    """Tracks the IDs a job has registered and the load number assigned to each.

    IDs are registered before their rows are written, and each table commits a load at most once.
    After a failure, the next run retries the incomplete load with its original IDs, regardless of
    any data that has arrived since.
    """

    def __init__(self, spark: SparkSession, path: str, id_column: str):
        self._table = Table(
            spark, path, f"{id_column} bigint, load_no bigint", ["load_no"]
        )
        self._id = id_column

    def unfinished(self, df: DataFrame) -> DataFrame:
        """Return the distinct IDs in `df` that are not part of a completed load."""
        loaded_df = self._table.read().filter(col("load_no") <= self._last(_FINISHED))
        return df.select(self._id).distinct().join(loaded_df, self._id, "anti")

    def next_ids(self, candidates_df: DataFrame, limit: int) -> list[int]:
        """Return the IDs of the incomplete load if there is one, else up to `limit` new IDs."""
        ids_df = self.unfinished(candidates_df).limit(limit)
        if self._last(_ENTERED) > self._last(_FINISHED):
            ids_df = self._table.read().filter(col("load_no") == self._last(_ENTERED))
        return [row[self._id] for row in ids_df.collect()]

    def load_new(self, df: DataFrame, load_fn: LoadCallback) -> None:
        """Retry any incomplete load, whose rows must still be in `df`, then load the new IDs."""
        load_no = self._last(_ENTERED)
        if load_no > self._last(_FINISHED):
            self._finish(load_no, df, load_fn)
        entries_df = self.unfinished(df).withColumn("load_no", lit(load_no + 1))
        if self._table.append(entries_df, Batch(_ENTERED, load_no + 1)):
            self._finish(load_no + 1, df, load_fn)

    def _finish(self, load_no: int, df: DataFrame, load_fn: LoadCallback) -> None:
        ids_df = self._table.read().filter(col("load_no") == load_no)
        batch = Batch(get_writer_name(self._table.location), load_no)
        load_fn(skew_aware_join(df, ids_df, [self._id], "semi"), batch)
        self._table.note(Batch(_FINISHED, load_no))
        self._table.tidy()

    def _last(self, status: str) -> int:
        return self._table.last_batch(status) or 0
