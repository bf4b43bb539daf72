"""Test that streaming results are independent of micro-batch boundaries and crash recovery."""

import json
import logging
import re
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from depotflow.functions.times import DAY, SECOND
from depotflow.operators import numbering
from depotflow.operators.messages import (
    QUARANTINE_SCHEMA,
    get_invalid_messages,
    parse_messages,
)
from depotflow.plans.landing.enriched_log import open_enriched_log
from depotflow.plans.quality.sql import DAILY_METRICS
from depotflow.schemas import MESSAGES_SCHEMA
from depotflow.sources import tables
from depotflow.sources.inputs import input_path, read_input, stream_input
from depotflow.sources.keyed_tables import MergedTable
from depotflow.sources.tables import Table
from depotflow.sources.topics import FolderTopic
from depotflow.streaming import activity, consumers, dispatches, quality, sql, totals
from depotflow.streaming.ingest import add_names, ingest, validate_ingest_completeness
from depotflow.streaming.runner import ONCE, StreamRun
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    parse_ts,
    crashing_after,
    create_df,
    get_query_plan,
    collect_row_counts,
    with_settings,
)

SENT_AT = parse_ts("2025-05-20 08:00")

JOBS = {
    totals.ItemStates: ("state_log", sql.ITEM_STATES),
    totals.ExportTotals: ("center_daily", sql.EXPORT_TOTALS),
    quality.QualityMetrics: ("center_daily", DAILY_METRICS),
    activity.DistinctChanges: ("state_messages", sql.DISTINCT_CHANGES),
    activity.WindowCounts: ("state_log", sql.WINDOW_COUNTS),
    activity.ScanSessions: ("state_log", sql.SCAN_SESSIONS),
    dispatches.DispatchMatches: ("state_log", sql.DISPATCH_MATCHES),
}


@pytest.fixture
def run(tmp_path):
    return StreamRun.under(str(tmp_path), ONCE)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(
        spark, input_path(str(tmp_path), "state_messages"), segment_messages=2
    )


def make_message(offset: int) -> tuple:
    fields = {"shk_id": offset, "dt": str(SENT_AT), "is_deleted": 0, "wh_id": 2}
    return 0, offset, SENT_AT, json.dumps(fields).encode()


@pytest.mark.parametrize("job_class", JOBS)
def test_job_matches_sql_after_out_of_order_batches_and_crash(
    spark, as_if_large, odd_rows, odd_dir, tmp_path, run, job_class
):
    source, expected_sql = JOBS[job_class]
    if job_class is activity.WindowCounts:
        job_class = partial(
            job_class, warehouses=partial(read_input, spark, odd_dir, "warehouses")
        )
    job = job_class(spark, str(tmp_path))

    def process_batch(rows):
        add_parquet_file(tmp_path, source, rows)
        job.start(stream_input(spark, str(tmp_path), source), run).awaitTermination()

    # The last batch covers the middle of the date range, so earlier and later rows already exist.
    time_index = {"center_daily": 0, "state_log": 1, "state_messages": 2}[source]
    rows = sorted(odd_rows[source], key=lambda row: row[time_index])
    remaining_rows = rows[1::2]
    batch_size = len(rows) // 6
    process_batch(rows[::2])
    backing_table = (
        job.table.versions if isinstance(job.table, MergedTable) else job.table
    )
    with crashing_after(backing_table, "_commit"):
        process_batch(remaining_rows[:batch_size] + remaining_rows[-batch_size:])
    process_batch(remaining_rows[batch_size:-batch_size])

    assert_matches_sql(job.table.read(), expected_sql, odd_dir)
    if isinstance(job, activity.DistinctChanges):
        parsed_df = parse_messages(read_input(spark, odd_dir, source))
        assert collect_row_counts(job.quarantine.read()) == collect_row_counts(
            get_invalid_messages(parsed_df)
        )
        is_late = "reason is null and msg_ts > dt + interval 1 day"
        assert job.late.read().count() == parsed_df.filter(is_late).count() > 0
    elif hasattr(job, "late"):
        late_rows = [row for row in rows if row[-1] > row[1] + DAY]
        assert sorted(
            collect_row_counts(job.late.read()).elements(), key=str
        ) == sorted(late_rows, key=str)


@pytest.mark.parametrize(
    "job_class",
    [
        quality.QualityMetrics,
        activity.DistinctChanges,
        activity.ScanSessions,
        dispatches.DispatchMatches,
    ],
)
def test_files_scanned_per_batch_stay_bounded(
    spark, tmp_path, run, monkeypatch, job_class
):
    source, expected_sql = JOBS[job_class]
    for n in range(12):
        row = {
            "state_log": (
                n // 2,
                SENT_AT + n * SECOND,
                0,
                ("DSP", "ARV")[n % 2],
                n % 3,
                SENT_AT,
            ),
            "center_daily": (SENT_AT.date(), n % 5, n, 0, 1, 1, 1, 1, SENT_AT),
            "state_messages": make_message(n),
        }[source]
        add_parquet_file(tmp_path, source, [row])
    file_counts, original_scan = [0], Table.scan

    def scan_spy(table, folders):
        file_counts.append(len(original_scan(table, folders).inputFiles()))
        return original_scan(table, folders)

    monkeypatch.setattr(tables, "MERGE_WIDTH", 3)
    monkeypatch.setattr(Table, "scan", scan_spy)
    job = job_class(spark, str(tmp_path))
    with with_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        job.start(stream_input(spark, str(tmp_path), source, 1), run).awaitTermination()
    assert_matches_sql(job.table.read(), expected_sql, tmp_path)
    assert max(file_counts) <= 5


def test_out_of_order_scan_merges_sessions_across_midnight(spark, tmp_path, run):
    first_ts = parse_ts("2025-05-19 23:45")
    middle_ts = parse_ts("2025-05-20 00:15")
    last_ts = parse_ts("2025-05-20 00:45")
    job = activity.ScanSessions(spark, str(tmp_path))
    sessions = []
    for event_times in ([first_ts, last_ts], [middle_ts]):
        add_parquet_file(
            tmp_path, "state_log", [(1, dt, 0, "ARV", 2, SENT_AT) for dt in event_times]
        )
        job.start(
            stream_input(spark, str(tmp_path), "state_log"), run
        ).awaitTermination()
        sessions.append(sorted(job.table.read().collect()))
    assert sessions == [
        [(2, first_ts, first_ts, 1), (2, last_ts, last_ts, 1)],
        [(2, first_ts, last_ts, 3)],
    ]


def test_running_ingest_refreshes_names_and_logs_batch_counts(
    spark, topic, tmp_path, caplog
):
    enriched_log = open_enriched_log(spark, f"{tmp_path}/log")
    quarantine = Table(spark, f"{tmp_path}/quarantine", QUARANTINE_SCHEMA)
    add_parquet_file(tmp_path, "warehouse_names", [])
    add_parquet_file(tmp_path, "state_messages", [make_message(5), make_message(9)])
    enrich = add_names(partial(read_input, spark, str(tmp_path), "warehouse_names"))
    caplog.set_level(logging.INFO, "depotflow")

    query = ingest(
        topic,
        enriched_log,
        quarantine,
        StreamRun.under(str(tmp_path), "0 seconds"),
        enrich,
    )
    try:
        query.processAllAvailable()
        add_parquet_file(tmp_path, "warehouse_names", [(2, "North")])
        add_parquet_file(
            tmp_path, "state_messages", [make_message(10), (0, 11, SENT_AT, None)]
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert dict(enriched_log.read().select("shk_id", "wh_name").collect()) == {
        5: "",
        9: "",
        10: "North",
    }
    assert sorted(
        collect_row_counts(enriched_log.read().select("dt_load")).values()
    ) == [1, 2]
    assert quarantine.n_writes() == 1
    assert "batch 1: {'logged': 1, 'quarantined': 1}" in caplog.messages
    validate_ingest_completeness(topic, enriched_log, quarantine)
    add_parquet_file(tmp_path, "state_messages", [make_message(12)])
    with pytest.raises(RuntimeError, match="1 messages"):
        validate_ingest_completeness(topic, enriched_log, quarantine)


def test_ledger_records_rate_limited_batches_exactly_once(spark, topic, tmp_path, run):
    topic.store(
        create_df(
            spark, [(0, n, SENT_AT, b"abc") for n in range(9)], MESSAGES_SCHEMA
        ).coalesce(1)
    )
    ledger = Table(spark, f"{tmp_path}/ledger", consumers.BATCH_LEDGER_SCHEMA)
    with crashing_after(ledger, "append"):
        consumers.write_batch_ledger(
            topic, ledger, run, batch_limit=4
        ).awaitTermination()
    consumers.write_batch_ledger(topic, ledger, run, batch_limit=4).awaitTermination()
    assert max(entry.n_messages for entry in ledger.read().collect()) == 4
    assert collect_row_counts(consumers.summarize_ledger(ledger.read())) == {
        (0, 9, 27, 0, 8, 3): 1
    }


def test_oversized_file_is_split_into_same_batches_on_retry(
    spark, topic, tmp_path, run
):
    add_parquet_file(tmp_path, "state_messages", [make_message(n) for n in range(7)])
    ledger = Table(spark, f"{tmp_path}/ledger", consumers.BATCH_LEDGER_SCHEMA)
    with crashing_after(ledger, "append"):
        consumers.write_batch_ledger(
            topic, ledger, run, batch_limit=3
        ).awaitTermination()
    consumers.write_batch_ledger(topic, ledger, run, batch_limit=100).awaitTermination()
    entries = (
        ledger.read()
        .orderBy("batch_id")
        .select("first_offset", "last_offset")
        .collect()
    )
    assert entries == [(0, 2), (3, 5), (6, 6)]


def test_file_split_uses_few_range_partitions_and_excludes_payloads(
    spark, tmp_path, run, monkeypatch
):
    descending_offsets = reversed(range(120_000))
    add_parquet_file(
        tmp_path,
        "state_messages",
        [(n % 2, n, SENT_AT, b"abc") for n in descending_offsets],
    )
    topic = FolderTopic(spark, input_path(str(tmp_path), "state_messages"))
    ledger = Table(spark, f"{tmp_path}/ledger", consumers.BATCH_LEDGER_SCHEMA)
    range_partitionings = []
    original_materialize = numbering.materialize

    def materialize_spy(df):
        for columns, n_partitions in re.findall(
            r"rangepartitioning\((.*), (\d+)\)", get_query_plan(df)
        ):
            range_partitionings.append(
                (re.findall(r"(\w+)#", columns), int(n_partitions))
            )
        return original_materialize(df)

    monkeypatch.setattr(numbering, "materialize", materialize_spy)
    consumers.write_batch_ledger(
        topic, ledger, run, batch_limit=45_000
    ).awaitTermination()
    assert ledger.read().orderBy("batch_id", "partition_id").drop(
        "batch_id"
    ).collect() == [
        (0, 45_000, 135_000, 0, 89_998),
        (0, 15_000, 45_000, 90_000, 119_998),
        (1, 30_000, 90_000, 1, 59_999),
        (1, 30_000, 90_000, 60_001, 119_999),
    ]
    assert range_partitionings == [(["partition_id", "msg_offset"], 3)]


@pytest.mark.parametrize("start, offsets", [("earliest", [1, 2]), ("latest", [2])])
def test_consumer_honors_starting_offsets_and_resumes(
    spark, topic, tmp_path, run, start, offsets
):
    for offset in (1, 2):
        add_parquet_file(tmp_path, "state_messages", [make_message(offset)])
        consumers.consume_text(
            topic, run, f"{tmp_path}/texts", start
        ).awaitTermination()
    messages = spark.read.parquet(f"{tmp_path}/texts").collect()
    assert sorted(message.msg_offset for message in messages) == offsets


def test_consumer_fails_on_read_error(topic, tmp_path, run):
    add_parquet_file(tmp_path, "state_messages", [])
    (tmp_path / "state_messages.parquet" / "torn.parquet").write_text("no Parquet")
    with pytest.raises(StreamingQueryException):
        consumers.consume_text(topic, run).awaitTermination()
