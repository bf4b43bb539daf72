"""Streaming command that incrementally updates a table as new input files arrive."""

from functools import partial
from typing import Literal

from pyspark.sql import SparkSession

from depotflow.sources.inputs import read_input, stream_input
from depotflow.streaming import activity, dispatches, quality, totals
from depotflow.streaming.runner import DEFAULT_INTERVAL, StreamRun

StreamName = Literal[
    "item-states", "window-counts", "sessions", "dispatches", "exports", "quality"
]


def track(
    spark: SparkSession,
    subject: StreamName,
    data: str,
    target: str,
    interval: str = DEFAULT_INTERVAL,
) -> None:
    """Run the streaming job `subject`, updating its tables under `target` as input files arrive.

    The exports and quality jobs read the centers' daily reports; the others read the state log.
    """
    read_warehouses = partial(read_input, spark, data, "warehouses")
    source_name, job_factory = {
        "item-states": ("state_log", totals.ItemStates),
        "window-counts": (
            "state_log",
            partial(activity.WindowCounts, warehouses=read_warehouses),
        ),
        "sessions": ("state_log", activity.ScanSessions),
        "dispatches": ("state_log", dispatches.DispatchMatches),
        "exports": ("center_daily", totals.ExportTotals),
        "quality": ("center_daily", quality.QualityMetrics),
    }[subject]
    source_df = stream_input(spark, data, source_name)
    job_factory(spark, target).start(
        source_df, StreamRun.under(target, interval)
    ).awaitTermination()
