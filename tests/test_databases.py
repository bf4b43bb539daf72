"""Tests for JDBC jobs, using embedded Derby in the Spark JVM so that no server is needed."""

import uuid

import pytest

from depotflow.cli import main
from depotflow.functions.times import HOUR
from depotflow.operators.multisets import RowMismatchError
from depotflow.plans.databases.migration import migrate_report
from depotflow.plans.databases.replication import REPLICATED_LOG_SCHEMA, Replication
from depotflow.schemas import INPUT_SCHEMAS
from depotflow.sources.inputs import read_input
from depotflow.sources.relational import DEFAULT_CONNECTIONS, open_database_table
from depotflow.sources.topics import FolderTopic
from tests.support import (
    parse_ts,
    crashing_after,
    create_df,
    get_query_plan,
    collect_row_counts,
    with_settings,
)

START = parse_ts("2025-05-20 08:00")

SOURCE_ROWS = {
    "state_log": [
        *[(1, START, 0, None, 2, START)] * 2,
        (-5, START, 0, "ARV", 2, START),
        (6, START, 0, "ARV", 3, START),
        (100, START, 1, "", 2, START + HOUR),
    ],
    "warehouses": [(2, 1), (3, None)],
    "warehouse_names": [(2, "North"), (None, ""), (3, None)],
    "center_daily": [(START.date(), 2, None, 5, None, 0, 0, -1, START)] * 2,
}


def make_database_url() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="module")
def source(spark) -> str:
    url = make_database_url()
    for name, rows in SOURCE_ROWS.items():
        create_df(spark, rows, INPUT_SCHEMAS[name]).write.jdbc(url, name)
    return url


def test_jdbc_read_limits_connections(spark, source):
    log_df = read_input(spark, source, "state_log")
    assert f"numPartitions={DEFAULT_CONNECTIONS}" in get_query_plan(log_df)
    assert "*GreaterThan(dt_load" in get_query_plan(
        log_df.filter(f"dt_load > timestamp_ntz '{START}'")
    )
    with with_settings(spark, {"spark.depotflow.jdbc.numPartitions": "2"}):
        assert "numPartitions=2" in get_query_plan(
            read_input(spark, source, "state_log")
        )
    for name, rows in SOURCE_ROWS.items():
        assert sorted(read_input(spark, source, name).collect(), key=hash) == sorted(
            rows, key=hash
        )


def test_replication_is_exactly_once_across_failures(spark, source, tmp_path):
    class DuplicatingTopic(FolderTopic):
        def publish(self, messages):
            return super().publish(messages.union(messages))

    target_url = make_database_url()
    log_table = open_database_table(
        spark, target_url, "replicated_log", REPLICATED_LOG_SCHEMA
    )
    replication = Replication(
        source, DuplicatingTopic(spark, f"{tmp_path}/topic"), log_table, str(tmp_path)
    )
    with crashing_after(DuplicatingTopic, "publish"):
        replication.run(START)
    with crashing_after(log_table, "append"):
        replication.run(START)
    common_args = [
        "--data",
        source,
        "--database",
        target_url,
        "--topic",
        f"{tmp_path}/topic",
    ]
    for run_at in (START + HOUR, START, START + HOUR):
        main(
            [
                "replicate",
                "--run-at",
                run_at.isoformat(),
                *common_args,
                "--records",
                str(tmp_path),
            ]
        )

    replicated_df = log_table.read().select("run_no", "shk_id", "state_id", "wh_name")
    assert collect_row_counts(replicated_df) == {
        (1, 1, None, "North"): 2,
        (2, 100, "", "North"): 1,
    }
    assert collect_row_counts(replication.quarantine.read().select("reason")) == {
        ("malformed",): 1
    }


def test_ingests_topic_into_database_table(spark, source, tmp_path):
    target_url = make_database_url()
    common_args = ["--data", source, "--topic", f"{tmp_path}/topic"]
    main(["publish-backlog", *common_args])
    main(
        [
            "ingest",
            *common_args,
            "--database",
            target_url,
            "--target",
            str(tmp_path),
            "--interval",
            "once",
        ]
    )
    log_df = spark.read.jdbc(target_url, "enriched_log")
    assert collect_row_counts(log_df.select("shk_id", "wh_name")) == {
        (1, "North"): 2,
        (100, "North"): 1,
    }


def test_migration_is_idempotent_and_reports_mismatched_tables(spark, source, capsys):
    target_url = make_database_url()
    main(["migrate-report", "--data", source, "--database", target_url])
    assert "total_qty_export" in capsys.readouterr().out
    mart_rows = collect_row_counts(spark.read.jdbc(target_url, "mart"))

    column_stats = {
        row[:2]: row[2:] for row in migrate_report(spark, source, target_url).collect()
    }
    assert collect_row_counts(spark.read.jdbc(target_url, "mart")) == mart_rows
    assert column_stats["mart", "total_qty_export"] == (1, 0, 1, 10)
    assert column_stats["center_daily", "qty_arrived"] == (2, 2, 0, 0)
    assert column_stats["warehouse_names", "wh_name"] == (3, 1, 2, None)

    for name in ("warehouses", "warehouse_names"):
        create_df(spark, [(9, None)], INPUT_SCHEMAS[name]).write.jdbc(
            target_url, name, "append"
        )
    with pytest.raises(RowMismatchError, match="source: warehouses, warehouse_names"):
        migrate_report(spark, source, target_url)
