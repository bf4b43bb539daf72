"""Tests for Spark query plan properties that determine performance at scale."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from depotflow.catalog import QUERIES
from depotflow.functions.times import EPOCH, SECOND
from depotflow.operators.graphs import connected_components
from depotflow.operators.messages import get_valid_messages, parse_messages
from depotflow.plans.items import states
from depotflow.schemas import STATE_LOG_SCHEMA
from depotflow.session import (
    CHECKPOINT_DIR_SETTING,
    clearing_up,
    materialize,
    new_run_folder,
)
from depotflow.sources.inputs import read_input
from tests.support import create_df, get_query_plan, collect_row_counts


@pytest.mark.parametrize(
    "name",
    [
        "topic_lost_offsets",
        "warehouse_daily_stock",
        "warehouse_daily_volume",
        "state_transition_counts",
        "topic_source_reconciliation",
        "quality_reporting_gaps",
        "mart_newest_load",
        "export_per_employee",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, as_if_large, sample_dir, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_query_plan(QUERIES[name](spark, sample_dir))
    )


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, sample_dir):
    plan = get_query_plan(QUERIES["mart_drift_audit"](spark, sample_dir))
    assert len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(dt_date", plan)) == 2
    assert "ReadSchema: struct<dt_date:date,wh_id:bigint,qty_export:bigint>" in plan


def test_stuck_items_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        QUERIES["stuck_items"](spark, sample_dir)
    )


@pytest.mark.parametrize("n_scans, n_steps", [(3, 1), (300, 2)])
def test_state_history_sorts_once_per_step_without_aggregation(
    spark, as_if_large, monkeypatch, n_scans, n_steps
):
    scan_times = {i: EPOCH + i * SECOND for i in range(n_scans)}
    log_df = create_df(
        spark,
        [(1, dt, 0, "ARV", i // 7, dt) for i, dt in scan_times.items()],
        STATE_LOG_SCHEMA,
    )
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr(states, "materialize", record_plan_and_materialize)
    assert collect_row_counts(
        record_plan_and_materialize(states.build_state_history(log_df))
    ) == {
        (1, scan_times[i], "ARV", i // 7, scan_times.get(i + 7), min(7, n_scans - i)): 1
        for i in range(0, n_scans, 7)
    }
    blocking_operators = [
        re.findall(r"^\(\d+\) (\w*Aggregate|Sort)", plan, re.M) for plan in plans
    ]
    assert blocking_operators == [["Sort"]] * n_steps


def test_filters_do_not_duplicate_message_parsing(spark, sample_dir):
    valid_df = get_valid_messages(
        parse_messages(read_input(spark, sample_dir, "state_messages"))
    )
    plan = get_query_plan(valid_df.filter("is_deleted = 0 and wh_id > 5"))
    assert plan.count("from_json") == plan.count("RLIKE") == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_intermediate_results_are_cleaned_up_between_iterations_and_after_job(spark):
    checkpoint_dir = Path(new_run_folder(spark, "step").removeprefix("file:")).parent
    existing_dirs = set(checkpoint_dir.glob("step-*"))
    with clearing_up():
        edges_df = spark.range(40).selectExpr("id as src", "id + 1 as dst")
        assert connected_components(spark.range(41), edges_df).first().size == 41
        assert len(set(checkpoint_dir.glob("step-*")) - existing_dirs) == 1
    assert set(checkpoint_dir.glob("step-*")) == existing_dirs


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        new_run_folder(cluster_session, "step")
