"""Test queries against hand-computed results, covering ties, nulls and boundary values."""

from collections import Counter
from datetime import date

import pytest

from depotflow.catalog import QUERIES
from depotflow.functions.times import DAY, HOUR, SECOND
from tests.support import add_parquet_file, parse_ts, collect_row_counts

MONDAY = date(2025, 3, 31)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **input_tables):
        for table_name, rows in input_tables.items():
            add_parquet_file(tmp_path, table_name, rows)
        return collect_row_counts(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def timestamp_at_hour(hour):
    return parse_ts("2025-03-31") + hour * HOUR


def date_at_day(day):
    return MONDAY + day * DAY


def scan(item_id, hour, state, wh_id, deleted=0, delay=0):
    return (
        item_id,
        timestamp_at_hour(hour),
        deleted,
        state,
        wh_id,
        timestamp_at_hour(hour + delay),
    )


def report(day, wh_id, export_qty, arrival_qty=1, office_id=1):
    return (
        date_at_day(day),
        wh_id,
        office_id,
        export_qty,
        arrival_qty,
        1,
        1,
        1,
        timestamp_at_hour(0),
    )


def test_item_state_history(run):
    scans = [
        scan(1, 0, "ARV", 7),
        scan(1, 1, "ARV", 7),
        scan(1, 1, "ARV", 7),
        # When two states share an event time, the one with the later load time is kept.
        scan(1, 2, "SRT", 7),
        scan(1, 2, None, 7, delay=1),
        scan(1, 3, None, 7),
        scan(1, 4, None, 7, deleted=1),
        scan(1, 5, None, 7),
        scan(1, 6, None, 8),
        scan(2, 0, "ARV", 7),
        scan(2, 0, "ARV", 7, deleted=2),
    ]
    assert run("item_state_history", state_log=scans) == Counter(
        [
            (1, timestamp_at_hour(0), timestamp_at_hour(2), "ARV", 7, 2),
            (1, timestamp_at_hour(2), timestamp_at_hour(4), None, 7, 2),
            (1, timestamp_at_hour(5), timestamp_at_hour(6), None, 7, 1),
            (1, timestamp_at_hour(6), None, None, 8, 1),
        ]
    )


def test_warehouse_daily_stock(run):
    scans = [
        scan(1, 1, "ARV", 7),
        scan(1, 24, "DSP", 7),
        scan(1, 72, "ARV", 8),
        scan(2, 23, None, 7),
        scan(3, 2, "ARV", 7),
        scan(3, 2, "ARV", 8),
        scan(3, 80, "ARV", 8, deleted=1),
        scan(4, 30, "hnd", 7),
    ]
    # Day 2 has no scans, so it is omitted from the report.
    assert run("warehouse_daily_stock", state_log=scans) == Counter(
        (wh_id, date_at_day(day), n_items)
        for wh_id, n_items in [(7, 2), (8, 1)]
        for day in (0, 1, 3)
    )


def test_center_backlog(run):
    reports = [report(0, 7, 2, 5)] * 2 + [report(1, 7, 9, None), report(6, 7, -1, 2)]
    reports += [report(7, 7, None, 0)]
    assert run("center_backlog", center_daily=reports) == Counter(
        [
            (7, date_at_day(0), 10, 4, 6, 4),
            (7, date_at_day(1), 0, 9, 0, 13),
            (7, date_at_day(6), 2, -1, 3, 12),
            (7, date_at_day(7), 0, 0, 3, 8),
        ]
    )


def test_export_weekly_leaders(run):
    reports = [report(6, wh_id, 5) for wh_id in range(1, 12)]
    reports += [
        report(7, 11, 3),
        report(13, 11, 3),
        report(7, 12, None),
        report(21, 11, 1),
    ]
    names = [(11, "north"), (11, "West"), (11, None), (None, "nowhere")]
    assert run(
        "export_weekly_leaders", center_daily=reports, warehouse_names=names
    ) == Counter(
        [
            *(
                (date_at_day(0), wh_id, wh_id, "", 5, None, None)
                for wh_id in range(1, 11)
            ),
            (date_at_day(7), 1, 11, "West", 6, 5, 11),
            (date_at_day(7), 2, 12, "", 0, None, None),
            (date_at_day(21), 1, 11, "West", 1, None, None),
        ]
    )


def test_export_monthly_report(run):
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    reports = [report(0, 7, 5, 2)] * 2 + [
        report(1, 7, -1, None),
        report(1, 8, None, 3, None),
    ]
    assert run("export_monthly_report", center_daily=reports) == Counter(
        [
            ("warehouse_month", 7, march, 10, 4, 1, 1),
            ("warehouse_month", 7, april, -1, 0, 1, 1),
            ("warehouse_month", 8, april, 0, 3, 0, 1),
            ("warehouse", 7, None, 9, 4, 1, 2),
            ("warehouse", 8, None, 0, 3, 0, 1),
            ("month", None, march, 10, 4, 1, 1),
            ("month", None, april, -1, 3, 1, 1),
            ("total", None, None, 9, 7, 1, 2),
        ]
    )


def test_quality_daily_alerts(run):
    exports_by_day = {
        0: [0, 1, 1],
        14: [0, -1, 1],
        15: [None],
        29: [1, 1, 1, 0],
        30: [0, 0, 1],
    }
    reports = [
        report(day, 7, value)
        for day, values in exports_by_day.items()
        for value in values
    ]
    alerts = run("quality_daily_alerts", center_daily=reports)
    assert alerts.total() == 25
    assert {(row[0], *row[2:]) for row in alerts if row[1] == "qty_export"} == {
        (date_at_day(0), 3, 1, 1 / 3, None, False),
        (date_at_day(14), 3, 2, 2 / 3, 1 / 3, False),
        (date_at_day(15), 0, 0, None, 2 / 3, False),
        (date_at_day(29), 4, 1, 1 / 4, None, False),
        (date_at_day(30), 3, 2, 2 / 3, 1 / 4, True),
    }


def test_daily_quality_table(run):
    reports = [report(0, 7, 0)] * 2 + [
        report(0, 8, -1, None, None),
        report(0, 8, 1, 0, 2),
    ]
    assert run("daily_quality_table", center_daily=reports) == {
        (date_at_day(0), 2, 2, 3, 1, 0, 0, 0): 1
    }


def test_land_csv_to_stage_and_current(run):
    csv_lines = [
        "shk_id,state_id,wh_id,dt",
        f"2308229190,,7,{timestamp_at_hour(1)}.999\r",
        "",
        f"1,A,x,{timestamp_at_hour(1)}",
    ]
    csv_rows = [
        (1, line_no, timestamp_at_hour(2), line)
        for line_no, line in enumerate(csv_lines, 1)
    ]
    existing_rows = [(5, "PUT", 8, timestamp_at_hour(0), timestamp_at_hour(0))]
    result = run(
        "land_csv_to_stage_and_current",
        state_csv_lines=csv_rows,
        stage_log=existing_rows,
    )
    assert result == Counter(
        [
            ("stage", 5, "PUT", 8, timestamp_at_hour(0)),
            ("stage", 2308229190, "", 7, timestamp_at_hour(1)),
            ("current", 2308229190, "", 7, timestamp_at_hour(1)),
        ]
    )


def test_mart_load_history(run):
    versions = [
        (7, date_at_day(-1), 1, timestamp_at_hour(6)),
        (7, date_at_day(0), 1, timestamp_at_hour(6)),
        (8, date_at_day(0), 1, timestamp_at_hour(23)),
    ]
    versions += [
        (7, date_at_day(0), 1, timestamp_at_hour(24)),
        (8, date_at_day(1), 1, timestamp_at_hour(24)),
        (7, date_at_day(4), 1, timestamp_at_hour(96)),
    ]
    assert run("mart_load_history", export_mart=versions) == Counter(
        [
            (timestamp_at_hour(6), 2, 1, date_at_day(-1), date_at_day(0), True, 0),
            (timestamp_at_hour(23), 1, 1, date_at_day(0), date_at_day(0), False, 0),
            (timestamp_at_hour(24), 2, 2, date_at_day(0), date_at_day(1), False, 2),
            (timestamp_at_hour(96), 1, 1, date_at_day(4), date_at_day(4), False, 0),
        ]
    )


def test_scanner_clock_audit(run):
    clock_skews = [
        (7, 60 * SECOND),
        (7, -365 * DAY),
        (8, 61 * SECOND),
        (8, 3 * HOUR),
        (8, -HOUR),
    ]
    clock_skews += [(9, -365 * DAY - SECOND)]
    scans = [
        (1, timestamp_at_hour(hour) + skew, 0, None, wh_id, timestamp_at_hour(hour))
        for hour, (wh_id, skew) in enumerate(clock_skews)
    ]
    assert run("scanner_clock_audit", state_log=scans) == Counter(
        [
            (8, 3, 2, 10_800, 0, timestamp_at_hour(3)),
            (9, 1, 0, None, 1, timestamp_at_hour(5)),
        ]
    )


def test_volume_dictionary_audit(run):
    products = [(n, n) for n in range(1, 6)] + [(1, 1), (6, 1), (7, None)]
    volumes = [
        (2, None),
        (2, 0),
        (3, 10),
        (3, 1000),
        (4, 10),
        (4, 999),
        (5, 8),
        (5, 8),
        (5, -1),
    ]
    volumes += [(9, 0), (None, 0)]
    findings = run(
        "volume_dictionary_audit", shk_products=products, product_volumes=volumes
    )
    assert findings == Counter(
        [
            (1, 2, 0, None, None, "missing"),
            (2, 1, 2, None, None, "unusable"),
            (3, 1, 2, 10, 1000, "unit_mixup"),
            (4, 1, 2, 10, 999, "conflicting"),
        ]
    )
