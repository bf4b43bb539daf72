"""Warehouse activity streams: deduplicated state changes, ten-minute counts and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from depotflow.functions.times import floor_timestamp, interval
from depotflow.operators.lookups import get_partner_centers
from depotflow.operators.messages import (
    QUARANTINE_SCHEMA,
    get_invalid_messages,
    get_valid_messages,
    parse_messages,
)
from depotflow.schemas import (
    ARRIVED,
    DISPATCHED,
    POSITION_COLUMNS,
    STATE_FIELDS,
    STATE_MESSAGE_SCHEMA,
)
from depotflow.session import materialize
from depotflow.sources.keyed_tables import SummedTable
from depotflow.sources.tables import Batch, Days, Table
from depotflow.streaming.new_keys import mark_new_keys
from depotflow.streaming.runner import LookupLoader, StreamRun
from depotflow.streaming.scan_time import EventTimeJob, is_late

COUNT_WINDOW = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=30)

_WINDOW_COUNTS_SCHEMA = """
    wh_id bigint, window_start timestamp_ntz, n_rows bigint, n_deleted bigint, n_arrived bigint,
    n_dispatched bigint
"""
_LATE_MESSAGES_SCHEMA = f"partition_id bigint, msg_offset bigint, msg_ts timestamp_ntz, {STATE_MESSAGE_SCHEMA}"
_SESSIONS_SCHEMA = (
    "wh_id bigint, first_dt timestamp_ntz, last_dt timestamp_ntz, n_rows bigint"
)


class DistinctChanges:
    """Deduplicates a stream's state changes by parsed value, regardless of payload formatting.

    Spark's state store tracks the changes already emitted, so a batch never reads the table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark, f"{folder}/changes", STATE_MESSAGE_SCHEMA, ["shk_id"], day_of="dt"
        )
        self.late = Table(spark, f"{folder}/late", _LATE_MESSAGES_SCHEMA)
        self.quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def start(self, stream: DataFrame, run: StreamRun) -> StreamingQuery:
        # Invalid and late messages are also keyed by partition and offset, so each one is kept.
        is_rejected = col("reason").isNotNull() | is_late("msg_ts")
        rejected_key = when(
            is_rejected, struct(*POSITION_COLUMNS, "msg_ts", "payload", "reason")
        )
        keyed_df = parse_messages(stream).withColumn("aside", rejected_key)
        new_keys = mark_new_keys(keyed_df, [*STATE_FIELDS, "aside"]).filter("is_new")
        tables = [self.table, self.late, self.quarantine]
        return run.write_batches(new_keys, self._write, tables, "update")

    def _write(self, new_keys: DataFrame, batch: Batch) -> dict[str, int]:
        # The batch must be computed to update the state store, even if it is already committed.
        new_keys = materialize(new_keys)
        rejected_df = new_keys.filter("aside is not null").select(
            *STATE_FIELDS, "aside.*"
        )
        return {
            "written": self.table.append(
                self.table.by_day(new_keys.filter("aside is null")), batch
            ),
            "late": self.late.append(get_valid_messages(rejected_df), batch),
            "quarantined": self.quarantine.append(
                get_invalid_messages(rejected_df), batch
            ),
        }


class WindowCounts(EventTimeJob):
    """Counts events, deletions, arrivals and dispatches per partner center and ten-minute window."""

    def __init__(self, spark: SparkSession, folder: str, warehouses: LookupLoader):
        super().__init__(spark, folder)
        keys = ["wh_id", "window_start"]
        self.table = SummedTable(
            spark, f"{folder}/counts", _WINDOW_COUNTS_SCHEMA, keys, "window_start"
        )
        self._warehouses = warehouses

    def _merge(self, events: DataFrame, batch: Batch) -> int:
        window_start = floor_timestamp(col("dt"), COUNT_WINDOW).alias("window_start")
        counts = events.groupBy("wh_id", window_start).agg(
            expr("count(*) as n_rows"),
            expr("count_if(is_deleted != 0) as n_deleted"),
            expr(f"count_if(is_deleted = 0 and state_id = '{ARRIVED}') as n_arrived"),
            expr(
                f"count_if(is_deleted = 0 and state_id = '{DISPATCHED}') as n_dispatched"
            ),
        )
        partners = get_partner_centers(self._warehouses())
        return self.table.add(counts.join(partners, "wh_id", "semi"), batch)


class ScanSessions(EventTimeJob):
    """Sessionizes scans per warehouse. A gap of more than 30 minutes starts a new session."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["wh_id", "first_dt", "last_dt"]
        self.table = SummedTable(
            spark, f"{folder}/sessions", _SESSIONS_SCHEMA, keys, day_of="last_dt"
        )

    def _merge(self, events: DataFrame, batch: Batch) -> int:
        days = Days.spanning(events, "dt")
        if days is None:
            return 0
        # Scans in the same half-hour bucket always share a session. Pre-aggregating them limits
        # the window's new input to 48 rows per warehouse per day, regardless of scan volume.
        partial_sessions = (
            events.groupBy(
                "wh_id", floor_timestamp(col("dt"), SESSION_GAP).alias("half_hour")
            )
            .agg(
                expr("min(dt) first_dt"),
                expr("max(dt) last_dt"),
                expr("count(*) n_rows"),
            )
            .drop("half_hour")
        )
        recent_sessions = self.table.read(Days(first=days.first).widened(before=1))
        time_bounds = events.groupBy(col("wh_id").alias("site")).agg(
            (F.min("dt") - interval(SESSION_GAP)).alias("since"),
            (F.max("dt") + interval(SESSION_GAP)).alias("until"),
        )
        overlaps_batch = expr("wh_id = site and last_dt >= since and first_dt <= until")
        affected_df = recent_sessions.join(time_bounds, overlaps_batch, "semi")
        # Retract the affected sessions by negating their counts; unchanged sessions cancel out.
        retractions = affected_df.withColumn("n_rows", -col("n_rows"))
        return self.table.add(
            _merge_sessions(partial_sessions.union(affected_df)).union(retractions),
            batch,
        )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each warehouse's sessions that overlap or are at most `SESSION_GAP` apart."""
    window = Window.partitionBy("wh_id").orderBy("first_dt")
    prev_max_end = F.max("last_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "is_new", col("first_dt") > prev_max_end + interval(SESSION_GAP)
        )
        .withColumn("session_no", count_if("is_new").over(window))
        .groupBy("wh_id", "session_no")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("session_no")
    )
