"""End-to-end tests for every CLI command."""

import re
from pathlib import Path

import pytest

from depotflow.catalog import QUERIES
from depotflow.cli import build_parser, main
from depotflow.functions.times import utc_now
from depotflow.plans.landing.enriched_log import ENRICHED_LOG_SCHEMA, open_enriched_log
from depotflow.plans.landing.sql import VALID_LINES
from depotflow.plans.mart.sql import (
    DAILY_RUN_LEDGER,
    DAILY_TOTALS,
    IMPORTED_ELEMENTS,
    REBUILT_MART,
)
from depotflow.plans.quality.sql import DAILY_METRICS
from depotflow.sources.csv_files import read_layer_export
from depotflow.sources.keyed_tables import open_table
from depotflow.streaming.sql import WINDOW_COUNTS
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    parse_ts,
    create_df,
    collect_row_counts,
    run_sql,
)

NOW = parse_ts("2025-05-20 08:00")


@pytest.fixture
def depotflow(spark, tmp_path):
    """Return a CLI runner that replaces `@` with the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: open_table(spark, f"{tmp_path}/{name}").read()


def test_option_types_and_defaults():
    parser = build_parser()
    ingest_args = parser.parse_args("ingest --data d --topic t --target l".split())
    assert (ingest_args.batch_limit, ingest_args.interval) == (50, "5 seconds")
    sweep_args = parser.parse_args(
        "sweep --layer l --now 2025-05-20T11:00+03:00 --days 7".split()
    )
    assert (sweep_args.now, sweep_args.days) == (NOW, 7)
    with pytest.raises(SystemExit):
        parser.parse_args("consume --topic t --checkpoint c --start never".split())


def test_publishes_and_consumes_source_log(spark, depotflow, stored, tmp_path):
    now = utc_now()
    add_parquet_file(
        tmp_path, "state_log", [(1, now, 0, "ARV", 2, now), (3, now, 0, None, 2, now)]
    )
    add_parquet_file(tmp_path, "warehouses", [(2, 1)])
    add_parquet_file(tmp_path, "warehouse_names", [(2, "North")])
    add_parquet_file(tmp_path, "partner_staff", [(7, 2)])
    add_parquet_file(tmp_path, "shk_products", [(1, 40)])
    (tmp_path / "volumes.csv").write_text("nm_id,volume_ml\n40,500\n40,-1\n,9\n")

    depotflow("publish-recent --data @ --topic @/topic --limit 1")
    depotflow("publish-backlog --data @ --topic @/topic")
    depotflow("publish-staff --data @ --topic @/topic")
    depotflow(f"replay --topic @/topic --since {now.isoformat()} --target @/replayed")
    depotflow("import-volumes --csv @/volumes.csv --volumes @/volumes")
    for command in (
        "consume --checkpoint @/consumer --target @/texts",
        "ingest --data @ --target @/named --entry test",
        "ingest-with-volume --data @ --volumes @/volumes --target @/sized --batch-limit 0",
        "deduplicate --target @/once",
        "keep-ledger --target @/counted",
    ):
        depotflow(f"{command} --topic @/topic --interval once")

    consumed = collect_row_counts(spark.read.parquet(f"{tmp_path}/texts"))
    assert len(consumed) == 4 and consumed == collect_row_counts(
        spark.read.parquet(f"{tmp_path}/replayed")
    )
    assert collect_row_counts(stored("named/log").select("wh_name", "entry")) == {
        ("North", "test"): 3
    }
    assert collect_row_counts(stored("named/quarantine").select("reason")) == {
        ("missing",): 1
    }
    assert collect_row_counts(stored("sized/log").select("nm_id", "volume_ml")) == {
        (40, 500): 2,
        (None, 0): 1,
    }
    assert collect_row_counts(stored("once/changes").select("shk_id")) == {
        (1,): 1,
        (3,): 1,
    }
    assert sum(entry.n_messages for entry in stored("counted/ledger").collect()) == 4


@pytest.mark.parametrize("segment", [2, 1000])
def test_batch_size_does_not_exceed_limit(depotflow, stored, tmp_path, segment):
    add_parquet_file(
        tmp_path, "state_log", [(n, NOW, 0, "ARV", 2, NOW) for n in range(9)]
    )
    add_parquet_file(tmp_path, "warehouses", [(2, 1)])
    depotflow(f"publish-backlog --data @ --topic @/topic --segment-messages {segment}")
    depotflow(
        "keep-ledger --topic @/topic --target @/counted --batch-limit 4 --interval once"
    )
    batch_sizes = [entry.n_messages for entry in stored("counted/ledger").collect()]
    assert (max(batch_sizes), sum(batch_sizes), len(batch_sizes)) == (4, 9, 3)


def test_maintenance_and_sql_commands_preserve_log_columns(spark, depotflow, tmp_path):
    log = open_enriched_log(spark, f"{tmp_path}/log")
    now = utc_now()
    rows = [
        (n, NOW, 1, None, 2, "North", "tag", ts, 0, n)
        for n, ts in enumerate([NOW, now])
    ]
    log.append(create_df(spark, rows, ENRICHED_LOG_SCHEMA))
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "one.csv").write_text(
        f"shk_id,state_id,wh_id,dt\n1,SRT,2,{NOW}\n"
    )
    depotflow("watch-uploads --uploads @/uploads --layers @/layers --interval once")
    depotflow("sweep --layer @/log")
    depotflow("keep-up --layers @/layers --log @/log")

    query = "select is_deleted, wh_name, entry, s.state_id from log left join s using (shk_id)"
    tables = f"log={tmp_path}/log,s={tmp_path}/layers/stage"
    main(["sql", "--text", query, "--tables", tables, "--csv", f"{tmp_path}/answer"])
    [output_file] = tmp_path.glob("answer/*.csv")
    assert (
        output_file.read_text()
        == "is_deleted,wh_name,entry,state_id\n1,North,tag,SRT\n"
    )


def test_csv_to_layers_pipeline(spark, depotflow, stored, tmp_path, capsys):
    (tmp_path / "uploads").mkdir()
    for item in (2308229190, 7):
        text = f"shk_id,state_id,wh_id,dt\r\n{item},SRT,390,{NOW}.913\r\n"
        (tmp_path / "uploads" / f"{item}.csv").write_text(text, newline="")
        depotflow("land --uploads @/uploads --layers @/layers")
    depotflow("backfill-layer --layers @/layers")
    depotflow("compact --table @/layers/stage --last-days 1")
    depotflow("export-csv --layer @/layers/stage --target @/export")
    depotflow("list-unused --table @/layers/stage")
    assert len(capsys.readouterr().out.splitlines()) == 2
    depotflow("sweep --layer @/layers/stage --days 0")

    expected = {(2308229190, "SRT", 390, NOW): 1, (7, "SRT", 390, NOW): 1}
    assert (
        collect_row_counts(
            read_layer_export(spark, f"{tmp_path}/export").drop("dt_load")
        )
        == expected
    )
    assert collect_row_counts(stored("layers/current").drop("dt_load")) == expected
    assert stored("layers/stage").isEmpty()


def test_center_reports_to_reporting_table_pipeline(depotflow, stored, odd_dir):
    n_keys = run_sql(REBUILT_MART, odd_dir).num_rows
    depotflow(f"load-mart --data {odd_dir} --mart @/mart --report @/report")
    depotflow(
        f"load-mart --data {odd_dir} --mart @/mart --report @/report --json-folder @/json"
    )
    assert (
        stored("report").count()
        > stored("report").filter("index is not null").count()
        == n_keys
    )
    # Only a repair picks up the pre-1970 report.
    expected_sql = {
        "load": REBUILT_MART,
        "repair": DAILY_TOTALS,
        "rebuild": REBUILT_MART,
    }
    for action, sql in expected_sql.items():
        depotflow(f"{action}-mart --data {odd_dir} --mart @/mart")
        assert_matches_sql(stored("mart").drop("dt_load"), sql, odd_dir)

    depotflow("export-mart --mart @/mart --report @/report")
    depotflow(f"import-json --data {odd_dir} --report @/report --records @/imported")
    assert (
        stored("report").count()
        == n_keys + run_sql(IMPORTED_ELEMENTS, odd_dir).num_rows
    )
    depotflow(f"insert-absent --data {odd_dir} --mart @/mart --records @/inserted")
    assert stored("mart").count() > n_keys


def test_daily_run(depotflow, stored, odd_dir):
    depotflow(f"adopt-mart --mart @/mart --files {odd_dir}/export_mart.parquet")
    depotflow(f"adopt-layer --layer @/stage --files {odd_dir}/stage_log.parquet")
    depotflow(f"adopt-layer --layer @/current --files {odd_dir}/stage_log.parquet")
    depotflow(f"create-quality --data {odd_dir} --quality @/quality")
    depotflow(
        f"daily-run --run-at 2025-03-14T06:15 --data {odd_dir} --mart @/mart --report @/report"
        " --quality @/quality --stage @/stage --current @/current --records @/runs"
    )
    assert collect_row_counts(stored("current")) == collect_row_counts(stored("stage"))
    assert_matches_sql(stored("quality"), DAILY_METRICS, odd_dir)
    ledger = stored("runs/ledger").selectExpr("task", "n_rows", "1 as times_completed")
    assert_matches_sql(ledger, DAILY_RUN_LEDGER, odd_dir)


def test_streams_and_backfills_from_input_tables(depotflow, stored, odd_dir):
    depotflow(
        f"track --subject window-counts --data {odd_dir} --target @/windows --interval once"
    )
    depotflow(f"land-buffered --data {odd_dir} --layers @/layers --interval once")
    depotflow(f"backfill-log --data {odd_dir} --log @/log")
    assert_matches_sql(stored("windows/counts"), WINDOW_COUNTS, odd_dir)
    assert_matches_sql(stored("layers/current").drop("dt_load"), VALID_LINES, odd_dir)
    assert not stored("log").isEmpty()


def test_lists_and_runs_catalog_queries(spark, depotflow, odd_dir, tmp_path, capsys):
    depotflow("list-queries")
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == [*QUERIES]
    depotflow(f"query --name daily_quality_table --data {odd_dir} --target @/result")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/result"), DAILY_METRICS, odd_dir)
    with pytest.raises(SystemExit, match="no query 'unknown'"):
        depotflow("query --name unknown --data @")


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert sorted(re.findall(r"(?m)^\| `(\w+)`", text)) == sorted(QUERIES)
