"""Exact daily quality metrics, maintained incrementally from a stream of reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from depotflow.plans.quality.metrics import (
    DAILY_QUALITY_SCHEMA,
    DISTINCT_COUNT_METRICS,
    LOW_COUNT_METRICS,
    is_non_positive,
)
from depotflow.session import materialize
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.tables import Batch
from depotflow.streaming.new_keys import mark_new_keys
from depotflow.streaming.runner import StreamRun


class QualityMetrics:
    """Maintains one row per day, tracking each day's IDs and non-positive counts in Spark state.

    A batch never rereads earlier reports; it only adds its new ID counts to the affected days.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/metrics", DAILY_QUALITY_SCHEMA, ["dt_date"]
        )

    def start(self, stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        stack_args = ", ".join(
            f"'{name}', {column}" for name, column in DISTINCT_COUNT_METRICS.items()
        )
        # The extra stack row has a null kind and id, so its key covers all of the day's reports.
        unpivoted_df = stream_df.selectExpr(
            "*", f"stack({len(DISTINCT_COUNT_METRICS) + 1}, {stack_args}) as (kind, id)"
        )
        low_counts = [
            count_if(is_non_positive(column)).alias(name)
            for name, column in LOW_COUNT_METRICS.items()
        ]
        updates_df = mark_new_keys(unpivoted_df, ["dt_date", "kind", "id"], *low_counts)
        return run.write_batches(updates_df, self._write, [self.table], "update")

    def _write(self, updates_df: DataFrame, batch: Batch) -> dict[str, int]:
        is_new_id = col("is_new") & col("id").isNotNull()
        new_id_counts = [
            count_if(is_new_id & (col("kind") == name)).alias(name)
            for name in DISTINCT_COUNT_METRICS
        ]
        low_counts = [F.max(name).alias(name) for name in LOW_COUNT_METRICS]
        daily_df = materialize(
            updates_df.groupBy("dt_date").agg(*new_id_counts, *low_counts)
        )
        changed_df = (
            daily_df.unionByName(self.table.read().join(daily_df, "dt_date", "semi"))
            .groupBy("dt_date")
            .agg(
                *(F.sum(name).alias(name) for name in DISTINCT_COUNT_METRICS),
                *low_counts,
            )
        )
        return {"changed": self.table.merge(changed_df, batch)}
