"""Tests for the JDBC sink, using in-memory Derby embedded in Spark's JVM so no server is needed."""

import uuid

import pytest

from depotflow.plans.mart.reporting import REPORT_SCHEMA, open_report
from depotflow.sources.relational import RelationalTable
from depotflow.sources.tables import Batch
from tests.support import parse_ts, create_df, collect_row_counts, with_settings

ROW_WITH_ID = (0, 2**40, parse_ts("2025-03-09"), -5)
ROW_WITHOUT_ID = (None, 2, parse_ts("2025-05-02"), None)


@pytest.fixture
def url() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex}"


@pytest.fixture
def report(spark, url):
    # Derby creates the database only if this connection property is passed through to it.
    with with_settings(spark, {"spark.depotflow.jdbc.create": "true"}):
        return open_report(spark, url, table='"Report"')


def get_table_names(spark, url) -> set[str]:
    tables_df = spark.read.jdbc(
        url, "(select tablename from sys.systables where tabletype = 'T') t"
    )
    return {name for (name,) in tables_df.collect()}


def test_append_is_idempotent_per_batch_and_replace_overwrites(spark, report, url):
    df = create_df(spark, [ROW_WITH_ID, ROW_WITHOUT_ID], REPORT_SCHEMA)
    batches = [Batch("run", 2**40), Batch("run", 2**40), None]
    assert [report.append(df, batch) for batch in batches] == [2, 0, 2]
    assert collect_row_counts(report.read()) == {ROW_WITH_ID: 2, ROW_WITHOUT_ID: 2}
    assert report.replace(df.filter("index = 0")) == 1
    assert collect_row_counts(report.read()) == {ROW_WITH_ID: 1}
    assert get_table_names(spark, url) == {"Report", "Report_batches"}


def test_duplicates_from_task_retry_are_not_committed(spark, report, url, monkeypatch):
    report.append(create_df(spark, [ROW_WITH_ID], REPORT_SCHEMA))
    original_save = RelationalTable._save

    def save_twice(table, df, *args, **kwargs):
        original_save(table, df, *args, **kwargs)
        if not df.isEmpty():
            original_save(table, df, *args, **kwargs)

    monkeypatch.setattr(RelationalTable, "_save", save_twice)
    with pytest.raises(RuntimeError, match="doubled rows"):
        report.replace(create_df(spark, [ROW_WITHOUT_ID], REPORT_SCHEMA))
    assert collect_row_counts(report.read()) == {ROW_WITH_ID: 1}
    assert get_table_names(spark, url) == {"Report"}
