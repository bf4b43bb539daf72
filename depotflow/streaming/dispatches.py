"""Streaming job that matches each dispatch to the item's next arrival at another warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from depotflow.functions.times import DAY, interval
from depotflow.operators.sliced_window import SlicedWindow
from depotflow.schemas import ARRIVED, DISPATCHED
from depotflow.session import cached
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.tables import Batch, Days, Table
from depotflow.streaming.runner import TargetTable
from depotflow.streaming.scan_time import EventTimeJob, filter_to_batch_items

MAX_TRANSIT_DAYS = 1

_MOVEMENTS_SCHEMA = "shk_id bigint, dt timestamp_ntz, is_dispatch boolean, wh_id bigint"
_MATCHES_SCHEMA = """
    shk_id bigint, dispatched_at timestamp_ntz, from_wh_id bigint, arrived_at timestamp_ntz,
    to_wh_id bigint
"""
_DISPATCH_KEY = ["shk_id", "dispatched_at", "from_wh_id"]


class DispatchMatches(EventTimeJob):
    """Upserts each dispatch with its arrival. Arrival columns are null until a match is found."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/matches", _MATCHES_SCHEMA, _DISPATCH_KEY
        )
        self._movements = Table(
            spark, f"{folder}/movements", _MOVEMENTS_SCHEMA, ["shk_id"], day_of="dt"
        )

    @property
    def tables(self) -> list[TargetTable]:
        return [*super().tables, self._movements]

    def _merge(self, events: DataFrame, batch: Batch) -> int:
        filtered_df = events.filter(
            f"is_deleted = 0 and state_id in ('{DISPATCHED}', '{ARRIVED}')"
        )
        new_movements = filtered_df.selectExpr(
            "shk_id", "dt", f"state_id = '{DISPATCHED}' as is_dispatch", "wh_id"
        )
        days = Days.spanning(new_movements, "dt")
        if days is None:
            return 0
        self._movements.append(self._movements.by_day(new_movements.distinct()), batch)
        # A new arrival can match an earlier dispatch, and a new dispatch a later arrival.
        affected_days = days.widened(before=MAX_TRANSIT_DAYS)
        candidates = self._movements.read(affected_days.widened(after=MAX_TRANSIT_DAYS))
        with cached(filter_to_batch_items(candidates, new_movements)) as movements:
            matches = match_dispatches_to_arrivals(movements).filter(
                affected_days.cover("dispatched_at")
            )
            return self.table.merge(matches, batch)


def match_dispatches_to_arrivals(movements: DataFrame) -> DataFrame:
    """Match each distinct dispatch to the item's next arrival at another warehouse within a day.

    Uses window functions to avoid a self-join. The match is the next arrival, unless that is at
    the origin warehouse; then it is the first subsequent arrival where the warehouse changes.
    """
    window = SlicedWindow(
        movements.select("shk_id", "dt", "is_dispatch", "wh_id"), ["shk_id"]
    )
    arrival = expr("if(is_dispatch, null, struct(dt, wh_id))")
    arrival_at_other_wh = expr(
        "if(not is_dispatch and arrival.wh_id != wh_id, arrival, null)"
    )
    df = window.with_first_after(window.rows, "arrival", arrival)
    df = window.with_first_after(df, "arrival_elsewhere", arrival_at_other_wh)
    match = expr("if(arrival.wh_id != wh_id, arrival, arrival_elsewhere)")
    valid_match = when(
        match["dt"] <= col("dt") + interval(MAX_TRANSIT_DAYS * DAY), match
    )
    matches = df.filter("is_dispatch").select(
        "shk_id",
        "slice_no",
        col("dt").alias("dispatched_at"),
        col("wh_id").alias("from_wh_id"),
        valid_match["dt"].alias("arrived_at"),
        valid_match["wh_id"].alias("to_wh_id"),
    )
    # Duplicate dispatches share a slice, so deduplicating them needs no extra shuffle.
    return matches.distinct().drop("slice_no")
