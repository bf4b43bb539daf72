"""Tests for reruns and crash recovery of mart loads and the daily run."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from depotflow.functions.times import DAY, EPOCH
from depotflow.plans.landing.layers import Layer
from depotflow.plans.mart import loading, reporting
from depotflow.plans.mart.daily_run import DailyRun
from depotflow.plans.quality.metrics import (
    create_quality_table,
    open_quality_table,
    refresh_quality_table,
)
from depotflow.schemas import CENTER_REPORTS_SCHEMA, LAYER_SCHEMA
from tests.support import parse_ts, crashing_after, create_df, collect_row_counts

MONDAY = date(2025, 5, 19)
TUESDAY = date(2025, 5, 20)
MORNING = parse_ts("2025-05-20 06:15")

COMPLETED_STEPS = Counter(
    [("mart_load", 2, 1), ("export", 2, 1), ("quality", 2, 1), ("retention", 1, 1)]
)


def reports(spark, *daily_exports, loaded=MORNING):
    rows = [
        (day, 1, None, qty_export, 0, 0, 0, 0, loaded)
        for day, qty_export in daily_exports
    ]
    return create_df(spark, rows, CENTER_REPORTS_SCHEMA)


def read_daily_totals(mart) -> dict[date, int]:
    return dict(mart.read().select("dt_date", "total_qty_export").collect())


@pytest.fixture
def mart(spark, tmp_path):
    return loading.open_mart(spark, f"{tmp_path}/mart")


@pytest.fixture
def run(spark, mart, tmp_path):
    stage = Layer(spark, f"{tmp_path}/stage")
    stage_rows = [
        (1, "A", 1, MORNING, MORNING - age_days * DAY) for age_days in (13, 14)
    ]
    stage.append(create_df(spark, stage_rows, LAYER_SCHEMA))
    return DailyRun(
        run_at=MORNING,
        reports=reports(spark, (MONDAY, 5), (TUESDAY, 1)),
        mart=mart,
        report=reporting.open_report(spark, f"{tmp_path}/report"),
        quality=open_quality_table(spark, f"{tmp_path}/quality"),
        stage=stage,
        folder=f"{tmp_path}/run",
    )


def test_refresh_recomputes_latest_day_and_repair_recomputes_older_days(spark, mart):
    initial_df = reports(spark, (MONDAY, 5), (TUESDAY, 1))
    first_load = loading.refresh_mart(mart, initial_df, MORNING)
    complete_df = initial_df.union(
        reports(spark, (MONDAY, 2), (TUESDAY, 3), loaded=MORNING + DAY)
    )
    second_load = loading.refresh_mart(mart, complete_df, MORNING)

    assert (first_load.mark, second_load.mark) == (EPOCH.date(), TUESDAY)
    assert second_load.loaded_at > first_load.loaded_at
    assert read_daily_totals(mart) == {MONDAY: 5, TUESDAY: 4}
    assert collect_row_counts(loading.repair_late_days(mart, complete_df)) == {
        (1, MONDAY, 5, 7, 1): 1
    }
    assert read_daily_totals(mart) == {MONDAY: 7, TUESDAY: 4}
    assert loading.repair_late_days(mart, complete_df).isEmpty()


def test_empty_load_does_not_reexport_previous_load(spark, mart, tmp_path):
    report = reporting.open_report(spark, f"{tmp_path}/report")
    assert reporting.load_and_export(mart, reports(spark, (TUESDAY, 1)), report) == 1
    assert reporting.load_and_export(mart, reports(spark, (MONDAY, 1)), report) == 0
    assert report.read().count() == 1


@pytest.mark.parametrize("crashes_in", ["mart", "report"])
def test_each_load_is_exported_exactly_once_after_crash(
    spark, mart, tmp_path, crashes_in
):
    report = reporting.open_report(spark, f"{tmp_path}/report")
    with crashing_after(mart.versions if crashes_in == "mart" else report, "append"):
        reporting.load_and_export(
            mart, reports(spark, (MONDAY, 5), (TUESDAY, 1)), report
        )
    reporting.load_and_export(mart, reports(spark, (MONDAY, 5), (TUESDAY, 2)), report)
    exported = collect_row_counts(report.read().select("index", "total_qty_export"))
    assert exported == Counter([(0, 5), (1, 1), (0, 2)])


def test_create_quality_table_sorts_by_date_descending_and_never_overwrites(
    spark, tmp_path
):
    table = open_quality_table(spark, str(tmp_path))
    reports_df = reports(spark, (MONDAY, 5), (TUESDAY, 0))
    rows = (
        create_quality_table(reports_df, table).select("dt_date", "export_0").collect()
    )
    assert rows == [(TUESDAY, 1), (MONDAY, 0)]
    with pytest.raises(FileExistsError):
        create_quality_table(reports_df, table)


def test_daily_run_is_idempotent_with_crash_after_each_write(run):
    tables = [run.mart.versions, run.report, run.quality, run.stage]
    for table, method in zip(
        tables, ["append", "append", "replace", "drop"], strict=True
    ):
        with crashing_after(table, method):
            run.execute()
    run.execute()
    assert collect_row_counts(run.ledger()) == COMPLETED_STEPS
    assert [table.read().count() for table in tables] == [2, 2, 2, 1]

    next_day_run = replace(run, run_at=MORNING + DAY)
    next_day_run.execute()
    assert dict(next_day_run.ledger().select("task", "n_rows").collect())["export"] == 1
    assert run.report.read().count() == 3


def test_resumed_run_exports_only_its_own_load(spark, run):
    run.execute(last_task="mart_load")
    loading.repair_late_days(
        run.mart, reports(spark, (MONDAY, 70), loaded=MORNING + DAY)
    )
    run.execute()
    assert collect_row_counts(run.report.read().select("total_qty_export")) == {
        (5,): 1,
        (1,): 1,
    }


def test_older_run_resumed_after_newer_run_exports_exactly_once(spark, run):
    run.execute(last_task="mart_load")
    replace(run, run_at=MORNING + DAY, reports=reports(spark, (TUESDAY, 2))).execute()
    run.execute()
    run.execute()
    assert collect_row_counts(run.report.read().select("total_qty_export")) == {
        (5,): 1,
        (1,): 1,
        (2,): 1,
    }
    assert dict(run.ledger().select("task", "n_rows").collect())["export"] == 2


def test_load_prunes_partitions_before_watermark(spark, mart, tmp_path):
    loading.refresh_mart(mart, reports(spark, (MONDAY, 5), (TUESDAY, 1)), MORNING)
    [monday_file] = tmp_path.glob(f"mart/data/*/day={MONDAY}/*.parquet")
    monday_file.write_text("deliberately corrupted, so that any read of it fails")
    report = reporting.open_report(spark, f"{tmp_path}/report")
    assert reporting.load_and_export(mart, reports(spark, (TUESDAY, 4)), report) == 1


def test_quality_refresh_recomputes_only_changed_days(spark, tmp_path):
    table = open_quality_table(spark, f"{tmp_path}/quality")
    state_dir = f"{tmp_path}/days"
    initial_exports = [(MONDAY, 0), (TUESDAY, 1)]
    assert (
        refresh_quality_table(
            reports(spark, *initial_exports, (MONDAY - DAY, 1)), table, state_dir
        )
        == 3
    )
    table.replace(table.read().selectExpr("* except (wh_ids)", "99L as wh_ids"))
    assert (
        refresh_quality_table(
            reports(spark, *initial_exports, (TUESDAY, 0)), table, state_dir
        )
        == 2
    )
    row_counts = collect_row_counts(
        table.read().select("dt_date", "wh_ids", "export_0")
    )
    assert row_counts == {(MONDAY, 99, 1): 1, (TUESDAY, 1, 1): 1}


def test_concurrent_daily_run_is_rejected(run, monkeypatch):
    monkeypatch.setattr(run.mart, "merge", lambda *args: run.execute())
    with pytest.raises(RuntimeError, match="another run is active"):
        run.execute()


def test_stale_lock_expires_after_lease(run):
    run.execute(last_task="mart_load")
    # Simulate a killed run by deleting the lock release record it would never have written.
    max(Path(run.folder, "locks").glob("0*.json")).unlink()
    with pytest.raises(RuntimeError, match="another run is active"):
        run.execute()
    replace(run, lease=timedelta()).execute(last_task="export")
    run.execute()
    assert collect_row_counts(run.ledger()) == COMPLETED_STEPS
