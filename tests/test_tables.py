"""Test that table writes are atomic and idempotent, and only delete files they own."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from depotflow.sources import tables
from depotflow.sources.files import Location
from depotflow.sources.keyed_tables import (
    KeyedTable,
    SummedTable,
    open_table,
    query_tables,
)
from depotflow.sources.tables import KEPT_VERSIONS, Batch, Days, Table
from tests.support import parse_ts, create_df, get_query_plan, collect_row_counts

SCHEMA = "id bigint, dt timestamp_ntz"
FIRST = parse_ts("2025-03-08 23:59:59.999999")
SECOND = parse_ts("2025-03-09")
FIRST_DAY = Days(last=date(2025, 3, 8))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a table", SCHEMA, sort_by=["id"], day_of="dt")


def read_sorted_rows(table) -> list[tuple]:
    return sorted(collect_row_counts(table.read()).elements())


def test_empty_append_writes_nothing(table, rows, tmp_path):
    assert table.append(rows()) == 0
    assert read_sorted_rows(table) == [] and table.n_writes() == 0
    assert not list(tmp_path.rglob("*.parquet"))


def test_small_multi_day_write_runs_in_parallel_with_one_file_per_day(
    table, spark, tmp_path
):
    dt_expr = "timestamp_ntz'2025-01-01' + id % 40 * interval 1 day as dt"
    assert (
        table.append(table.by_day(spark.range(20_000).selectExpr("id", dt_expr)))
        == 20_000
    )
    files = list(tmp_path.rglob("*.parquet"))
    assert len(files) == len(table.folders()) == 40
    n_tasks = len({file.name.split("-")[1] for file in files})
    assert n_tasks >= min(2, spark.sparkContext.defaultParallelism)


def test_append_is_idempotent_per_writer_and_batch(table, rows):
    batches = [
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
    ]
    assert [table.append(rows((1, FIRST)), batch) for batch in batches] == [
        1,
        0,
        1,
        1,
        0,
    ]
    assert read_sorted_rows(table) == [(1, FIRST)] * 3


def test_failed_write_preserves_existing_rows(table, rows):
    table.create(rows((1, FIRST)))
    failing_df = rows((2, FIRST)).selectExpr(
        "bigint(raise_error('planned failure')) as id", "dt"
    )
    with pytest.raises(Exception, match="planned failure"):
        table.replace(failing_df)
    assert read_sorted_rows(table) == [(1, FIRST)]


def test_create_rejects_existing_empty_table(table, rows):
    table.create(rows())
    with pytest.raises(FileExistsError):
        table.create(rows((2, FIRST)))


def test_table_rejects_folder_with_unmanaged_files(spark, rows, tmp_path):
    rows((1, FIRST)).write.parquet(f"{tmp_path}/foreign")
    with pytest.raises(FileExistsError, match="adopt"):
        Table(spark, f"{tmp_path}/foreign", SCHEMA)


def test_read_compact_and_drop_only_touch_selected_partitions(table, rows):
    table.append(rows((1, FIRST), (2, SECOND)))
    snapshot_df = table.read()
    [second_day_file] = table.read(Days(first=SECOND.date())).inputFiles()
    table.compact(FIRST_DAY)
    assert read_sorted_rows(table) == [(1, FIRST), (2, SECOND)]
    table.drop(FIRST_DAY)
    assert table.read().inputFiles() == [second_day_file]
    assert len(table.unused_folders()) == 2
    assert collect_row_counts(snapshot_df) == Counter([(1, FIRST), (2, SECOND)])


def test_drop_does_not_modify_adopted_files(spark, table, rows, tmp_path):
    rows((1, FIRST), (2, SECOND)).write.parquet(f"{tmp_path}/given")
    table.adopt(f"{tmp_path}/given").drop(FIRST_DAY)
    assert read_sorted_rows(table) == [(2, SECOND)]
    assert spark.read.parquet(f"{tmp_path}/given").count() == 2
    assert table.unused_folders() == []


def test_compaction_merges_small_appends_into_one_sorted_file(table, rows, tmp_path):
    for batch_index in range(3):
        table.append(rows(*[(n, FIRST) for n in range(30 - batch_index, 0, -2)]))
    expected_rows = read_sorted_rows(table)
    table.compact()
    [folder] = table.folders()
    [file] = (tmp_path / "a table" / folder).glob("*.parquet")
    assert pq.read_table(file)["id"].to_pylist() == [
        row_id for row_id, _ in expected_rows
    ]


def test_rewrite_that_loses_rows_is_not_committed(table, rows):
    table.append(rows((1, FIRST), (1, FIRST)))
    with pytest.raises(RuntimeError, match="rows differ"):
        table.rewrite(lambda df: df.distinct(), keeps_rows=True)
    assert read_sorted_rows(table) == [(1, FIRST)] * 2


def test_rewrite_preserves_concurrent_append_but_fails_on_concurrent_rewrite(
    table, rows
):
    def append_during_rewrite(df):
        table.append(rows((2, FIRST)))
        return df

    def compact_during_rewrite(df):
        table.compact()
        return df

    table.append(rows((1, FIRST)))
    table.rewrite(append_during_rewrite)
    with pytest.raises(RuntimeError, match="another writer"):
        table.rewrite(compact_during_rewrite)
    assert read_sorted_rows(table) == [(1, FIRST), (2, FIRST)]


def test_commit_retries_with_next_version_on_conflict(table, rows, monkeypatch):
    def create_json_with_conflict(location, value):
        monkeypatch.undo()
        table.append(rows((2, FIRST)))
        location.create_json(value)

    monkeypatch.setattr(Location, "create_json", create_json_with_conflict)
    table.append(rows((1, FIRST)))
    assert read_sorted_rows(table) == [(1, FIRST), (2, FIRST)]


def test_writer_expires_only_its_own_versions(spark, table):
    table.drop()
    reopened_table = open_table(spark, table.location.uri)
    for _ in range(KEPT_VERSIONS + 5):
        reopened_table.drop()
    version_files = (table.location / "_versions").names()
    assert len(version_files) == 1 + KEPT_VERSIONS and version_files[0].endswith(
        "01.json"
    )


@pytest.mark.parametrize("recency, current", [((), FIRST), (["dt"], SECOND)])
def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(
    spark, rows, tmp_path, recency, current
):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], recency)
    keyed_table.merge(rows((1, SECOND), (2, SECOND)))
    keyed_table.merge(rows((1, FIRST)))
    assert read_sorted_rows(keyed_table) == [(1, current), (2, SECOND)]
    open_table(spark, str(tmp_path)).compact()
    assert keyed_table.versions.read().count() == 2
    keyed_table.merge(rows((2, FIRST)))
    assert read_sorted_rows(keyed_table) == [(1, current), (2, current)]


def test_summed_table_aggregates_counts_and_omits_zero_totals(spark, tmp_path):
    summed_table = SummedTable(
        spark, str(tmp_path), "dt timestamp_ntz, n bigint", ["dt"], day_of="dt"
    )
    for counts in ([(FIRST, 1), (FIRST, 2), (SECOND, 5)], [(FIRST, 4), (SECOND, -5)]):
        assert (
            summed_table.add(create_df(spark, counts, "dt timestamp_ntz, n bigint"))
            == 2
        )
    assert read_sorted_rows(summed_table) == [(FIRST, 7)]
    open_table(spark, str(tmp_path)).compact(FIRST_DAY)
    assert read_sorted_rows(summed_table.versions) == [
        (FIRST, 7),
        (SECOND, -5),
        (SECOND, 5),
    ]
    assert "Exchange" not in get_query_plan(summed_table.read(FIRST_DAY))


def test_table_rejects_layout_mismatch(spark, table, rows):
    table.append(rows((1, FIRST)))
    with pytest.raises(ValueError, match="another layout"):
        Table(spark, table.location.uri, "id bigint").drop()
    assert read_sorted_rows(open_table(spark, table.location.uri)) == [(1, FIRST)]


def test_incremental_compaction_bounds_active_and_retained_folders(
    table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_WIDTH", 3)
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 2)
    folder_counts = []
    for n in range(10):
        table.append(rows((n, FIRST)))
        table.tidy()
        folder_counts.append(len(table.folders()))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert len(list(tmp_path.glob("*/data/*"))) == 5
    assert read_sorted_rows(table) == [(n, FIRST) for n in range(10)]


def test_sql_reads_current_snapshot_and_drops_temp_view(spark, table, rows):
    table.append(rows((1, FIRST), (2, SECOND)))
    table.drop(FIRST_DAY)
    result_df = query_tables(
        spark, "select id from events", {"events": table.location.uri}
    )
    assert collect_row_counts(result_df) == {(2,): 1}
    assert not spark.catalog.dropTempView("events")


def test_open_table_fails_when_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_table(spark, str(tmp_path))
