"""Tests for landing, buffering, backfills and retention. The malformed lines are synthetic."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from depotflow.functions.times import DAY, MICROSECOND, SECOND
from depotflow.operators.csv_lines import UPLOAD_HEADER, parse_lines
from depotflow.plans.landing import upkeep
from depotflow.plans.landing.enriched_log import (
    backfill_enriched_log,
    open_enriched_log,
)
from depotflow.plans.landing.layers import Layers, backfill_current
from depotflow.plans.landing.uploads import land_folder, land_uploads
from depotflow.schemas import (
    INPUT_SCHEMAS,
    LAYER_SCHEMA,
    STATE_LOG_SCHEMA,
    UPLOAD_LINES_SCHEMA,
)
from depotflow.sources.tables import Batch
from depotflow.streaming.buffer import BufferStats, FlushPolicy, LandingBuffer
from depotflow.streaming.runner import ONCE, StreamRun
from tests.support import parse_ts, crashing_after, create_df, collect_row_counts

SCANNED_AT = parse_ts("2025-05-20 08:00")


@pytest.fixture
def layers(spark, tmp_path):
    return Layers(spark, str(tmp_path))


def uploads(spark, *file_ids: int):
    """Build uploads with one malformed line and two identical records per file (item ID = file ID)."""
    rows = []
    for file_id in file_ids:
        lines = [UPLOAD_HEADER, "bad", ""] + [f"{file_id},A,2,{SCANNED_AT}"] * 2
        rows += [
            (file_id, line_no, SCANNED_AT, line)
            for line_no, line in enumerate(lines, 1)
        ]
    return create_df(spark, rows, UPLOAD_LINES_SCHEMA)


def collect_item_ids(layer) -> list[int]:
    return sorted(row.shk_id for row in layer.states().collect())


def create_layer_df(spark, *item_load_times):
    return create_df(
        spark,
        [
            (item_id, "A", 2, SCANNED_AT, loaded_at)
            for item_id, loaded_at in item_load_times
        ],
        LAYER_SCHEMA,
    )


def test_each_layer_gets_its_own_load_timestamp(spark, layers):
    land_uploads(uploads(spark, 1, 2), layers)
    [stage_load_time] = collect_row_counts(layers.stage.read().select("dt_load"))
    [current_load_time] = collect_row_counts(layers.current.read().select("dt_load"))
    assert stage_load_time < current_load_time
    assert "dt_load" not in layers.stage.states().columns


def test_load_is_sorted_and_partitioned_by_load_date(spark, layers, tmp_path):
    layers.stage.load(
        create_layer_df(
            spark, *[(item_id, SCANNED_AT) for item_id in (3, 1, 2)]
        ).coalesce(1)
    )
    [file] = tmp_path.glob("stage/data/*/*/*.parquet")
    stored = pq.ParquetFile(file).read().to_pydict()
    assert stored["shk_id"] == [1, 2, 3]
    assert (
        file.parent.name
        == f"day={stored['dt_load'][0].date()}"
        != f"day={SCANNED_AT.date()}"
    )


@pytest.mark.parametrize("table", ["quarantine", "stage", "current"])
def test_rerun_after_crash_completes_both_layers_without_duplicating_uploads(
    spark, layers, table
):
    with crashing_after(getattr(layers, table), "append"):
        land_uploads(uploads(spark, 1), layers)
    land_uploads(uploads(spark, 1, 2), layers)
    assert (
        collect_item_ids(layers.stage)
        == collect_item_ids(layers.current)
        == [1, 1, 2, 2]
    )
    assert collect_row_counts(layers.quarantine.read()) == Counter(
        [(1, 2, "bad"), (2, 2, "bad")]
    )


def test_backfill_adds_missing_duplicates_idempotently(spark, layers):
    layers.stage.append(create_layer_df(spark, *[(1, SCANNED_AT)] * 3, (2, SCANNED_AT)))
    layers.current.append(create_layer_df(spark, (1, SCANNED_AT), (2, SCANNED_AT)))
    assert collect_row_counts(backfill_current(layers)) == {
        (1, "A", 2, SCANNED_AT, 3, 1, 2): 1
    }
    assert (
        layers.current.read().filter(f"dt_load > timestamp_ntz '{SCANNED_AT}'").count()
        == 2
    )
    assert backfill_current(layers).isEmpty()


def test_backfill_raises_on_rows_only_in_current_layer(spark, layers):
    layers.current.append(create_layer_df(spark, (1, SCANNED_AT)))
    with pytest.raises(RuntimeError, match="differ after the backfill"):
        backfill_current(layers)


def test_enriched_log_backfill_is_idempotent(spark, tmp_path):
    source_df = create_df(
        spark,
        [(1, SCANNED_AT, 0, None, wh_id, SCANNED_AT) for wh_id in (1, 2)],
        STATE_LOG_SCHEMA,
    )
    names_df = create_df(spark, [(1, "North")], INPUT_SCHEMAS["warehouse_names"])
    log = open_enriched_log(spark, str(tmp_path))
    assert [
        backfill_enriched_log(source_df, names_df, log, entry="history")
        for _ in range(2)
    ] == [2, 0]
    row_counts = collect_row_counts(log.read().select("wh_name", "entry"))
    assert row_counts == {("North", "history"): 1, ("", "history"): 1}

    with pytest.raises(ValueError, match="different backfill"):
        backfill_enriched_log(source_df.limit(1), names_df, log, entry="history")
    assert (
        backfill_enriched_log(source_df.limit(1), names_df, log, load_id="second") == 1
    )


def test_maintenance_resumes_after_crash_and_deletes_replaced_files(
    spark, layers, tmp_path
):
    tables = [layers.stage, layers.current]
    for table in tables:
        for item_id in (1, 2):
            table.append(
                create_layer_df(
                    spark, (item_id, SCANNED_AT), (9, SCANNED_AT - 14 * DAY)
                )
            )
    with crashing_after(layers.stage, "drop"):
        upkeep.run_maintenance(tables, SCANNED_AT)
    assert upkeep.run_maintenance(tables, SCANNED_AT) == [
        {},
        {SCANNED_AT.date() - 14 * DAY: 2},
    ]
    assert collect_item_ids(layers.stage) == collect_item_ids(layers.current) == [1, 2]
    files = set(tmp_path.rglob("*.parquet"))
    assert upkeep.run_maintenance(tables, SCANNED_AT) == [{}, {}]
    assert len(files) == 2 and set(tmp_path.rglob("*.parquet")) == files


def test_land_folder_limits_batch_size_and_resumes_after_crash(spark, layers, tmp_path):
    (upload_dir := tmp_path / "files").mkdir()
    (upload_dir / "no lines.csv").touch()
    for item_id in range(5):
        (upload_dir / f"{item_id}.csv").write_text(
            f"{UPLOAD_HEADER}\n{item_id},A,2,{SCANNED_AT}\n"
        )
    with crashing_after(layers.stage, "append"):
        land_folder(str(upload_dir), layers, files_per_load=3)
    land_folder(str(upload_dir), layers, files_per_load=1)
    assert (
        collect_item_ids(layers.stage)
        == collect_item_ids(layers.current)
        == [0, 1, 2, 3, 4]
    )
    assert (
        max(collect_row_counts(layers.current.read().select("dt_load")).values()) <= 3
    )


def test_streamed_file_gets_one_receipt_after_both_layers_are_written(
    spark, layers, tmp_path
):
    (upload_dir := tmp_path / "files").mkdir()
    (upload_dir / "a.csv").write_text(f"{UPLOAD_HEADER}\n1,A,2,{SCANNED_AT}\nbad\n\n")
    run = StreamRun.under(str(tmp_path), ONCE)
    with crashing_after(layers.stage, "append"):
        LandingBuffer(layers).land_folder(str(upload_dir), run)
    assert layers.receipts.read().isEmpty()

    (upload_dir / "b.csv").write_text(f"{UPLOAD_HEADER}\n")
    LandingBuffer(layers).land_folder(str(upload_dir), run)
    receipts = sorted(
        (path[-5:], *stats) for path, *stats in layers.receipts.read().collect()
    )
    assert receipts == [("a.csv", 1, 1, 1, SCANNED_AT), ("b.csv", 0, 0, 0, None)]
    assert collect_item_ids(layers.stage) == collect_item_ids(layers.current) == [1]


def test_rows_expire_at_midnight_14_days_after_load_date(spark, layers):
    midnight = parse_ts("2025-05-02")
    expiry = parse_ts("2025-05-15")
    layers.stage.append(
        create_layer_df(spark, *[(1, midnight - SECOND)] * 2, (2, midnight))
    )
    assert upkeep.delete_expired_rows(layers.stage, expiry - MICROSECOND) == {}
    assert upkeep.delete_expired_rows(layers.stage, expiry) == {date(2025, 5, 1): 2}
    assert upkeep.delete_expired_rows(layers.stage, expiry) == {}
    assert collect_item_ids(layers.stage) == [2]


def test_compaction_merges_daily_partition_into_one_file(spark, layers):
    for load_index in range(3):
        layers.stage.append(
            create_layer_df(spark, (load_index % 2, SCANNED_AT + load_index * SECOND))
        )
    layers.stage.compact()
    assert collect_row_counts(upkeep.summarize_storage(layers.stage)) == {
        (SCANNED_AT.date(), 3, 3, 2, 0, 1, 1): 1
    }


@pytest.mark.parametrize(
    "fill, is_due",
    [
        (BufferStats(10, 10_000, 10_000_000), True),
        (BufferStats(9.9, 99_999, 99_999_999), False),
        (BufferStats(99.9, 9_999, 99_999_999), False),
        (BufferStats(99.9, 99_999, 9_999_999), False),
        (BufferStats(100, 1, 1), True),
        (BufferStats(0, 100_000, 1), True),
        (BufferStats(0, 1, 100_000_000), True),
    ],
)
def test_flush_is_due_at_all_min_thresholds_or_any_max_threshold(fill, is_due):
    assert FlushPolicy().is_due(fill) == is_due


def test_buffered_rows_are_visible_and_flushed_by_age_after_restart(spark, layers):
    LandingBuffer(layers, clock=lambda: SCANNED_AT).add(
        parse_lines(uploads(spark, 1)), Batch("s", 0)
    )

    restarted_buffer = LandingBuffer(layers, clock=lambda: SCANNED_AT + 99 * SECOND)
    restarted_buffer.flush_if_due()
    assert collect_row_counts(
        restarted_buffer.summary().select("n_landed", "n_pending")
    ) == {(0, 2): 1}

    LandingBuffer(layers, clock=lambda: SCANNED_AT + 100 * SECOND).flush_if_due()
    assert collect_item_ids(layers.stage) == collect_item_ids(layers.current) == [1, 1]


def test_interrupted_flush_is_completed_by_next_flush(spark, layers):
    row_count_policy = FlushPolicy(
        any_of=BufferStats(seconds=3600, n_rows=2, n_bytes=10**9)
    )
    with crashing_after(layers.stage, "append"):
        LandingBuffer(layers, row_count_policy).add(
            parse_lines(uploads(spark, 1)), Batch("s", 0)
        )

    restarted_buffer = LandingBuffer(layers)
    for batch_id in (0, 1):
        restarted_buffer.add(
            parse_lines(uploads(spark, batch_id + 1)), Batch("s", batch_id)
        )
    assert collect_row_counts(
        restarted_buffer.summary().select("n_landed", "n_pending")
    ) == {(2, 2): 1}
    restarted_buffer.flush()
    assert (
        collect_item_ids(layers.stage)
        == collect_item_ids(layers.current)
        == [1, 1, 2, 2]
    )
    assert layers.quarantine.read().count() == 2
