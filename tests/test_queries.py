"""Tests comparing catalog queries with their reference SQL on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from depotflow.catalog import QUERIES
from depotflow.plans.centers import sql as centers
from depotflow.plans.databases import sql as databases
from depotflow.plans.items import sql as items
from depotflow.plans.landing import sql as landing
from depotflow.plans.mart import sql as mart
from depotflow.plans.quality import sql as quality
from depotflow.plans.topic import sql as topic
from depotflow.streaming import sql as streaming
from tests.conftest import LARGE_INPUT_CONF
from tests.support import assert_same_table, run_sql

EXPECTED_SQL = {
    "publish_recent_partner_states": topic.RECENT_PARTNER_MESSAGES,
    "publish_partner_backlog": topic.ALL_PARTNER_MESSAGES,
    "publisher_window_coverage": topic.PUBLISHER_COVERAGE,
    "parse_state_messages": topic.PARSED_MESSAGES,
    "quarantine_state_messages": topic.QUARANTINED_MESSAGES,
    "topic_replay_from_time": topic.REPLAYED_MESSAGES,
    "topic_lost_offsets": topic.OFFSET_GAPS,
    "topic_to_daily_flow_mart": topic.DAILY_FLOW,
    "land_csv_to_stage_and_current": landing.LAYERS_AFTER_LANDING,
    "csv_upload_audit": landing.UPLOAD_AUDIT,
    "buffer_read_through": landing.LANDED_AND_PENDING,
    "stage_retention_sweep": landing.RETAINED_STAGE,
    "stage_sorted_compaction": landing.STAGE_BY_LOAD_DAY,
    "stage_csv_export": landing.EXPORTED_STAGE,
    "enriched_log_backfill": landing.ENRICHED_HISTORY,
    "daily_export_mart_refresh": mart.REFRESHED_MART,
    "daily_mart_to_relational_table": mart.NUMBERED_NEW_LOAD,
    "daily_mart_to_json_import": mart.IMPORTED_NEW_LOAD,
    "import_json_documents": mart.IMPORTED_ELEMENTS,
    "mart_insert_if_absent": mart.INSERTED_KEYS,
    "mart_json_documents": mart.MART_DOCUMENTS,
    "mart_latest_versions": mart.MERGED_VERSIONS,
    "mart_newest_load": mart.NEWEST_LOAD_CHANGES,
    "mart_numbered_export": mart.NUMBERED_MART,
    "mart_full_rebuild": mart.REBUILT_MART,
    "mart_late_row_repair": mart.REPAIRED_KEYS,
    "mart_scheduled_runs": mart.MORNING_LOADS,
    "mart_drift_audit": mart.MART_DRIFT,
    "mart_load_history": mart.LOAD_HISTORY,
    "daily_run_with_resume": mart.DAILY_RUN_LEDGER,
    "item_current_state": items.CURRENT_STATES,
    "item_current_state_merge": items.MERGE_CHANGES,
    "item_state_history": items.STATE_PERIODS,
    "warehouse_daily_stock": items.DAILY_STOCK,
    "stuck_items": items.LONGEST_IDLE_ITEMS,
    "state_dwell_times": items.DWELL_TIMES,
    "state_transition_counts": items.TRANSITION_COUNTS,
    "warehouse_daily_volume": items.DAILY_VOLUME,
    "warehouse_transfer_lanes": items.TRANSFER_LANES,
    "item_loss_risk": items.OPEN_ITEMS_AND_OUTCOMES,
    "daily_quality_table": quality.DAILY_METRICS,
    "quality_by_warehouse": quality.WAREHOUSE_SCORES,
    "quality_column_profile": quality.COLUMN_PROFILE,
    "quality_reporting_gaps": quality.REPORTING_GAPS,
    "quality_daily_alerts": quality.LOW_SHARE_ALERTS,
    "source_stage_reconciliation": quality.SOURCE_STAGE_RECONCILIATION,
    "topic_source_reconciliation": quality.SOURCE_TOPIC_RECONCILIATION,
    "warehouse_key_audit": quality.WAREHOUSE_KEY_AUDIT,
    "scanner_clock_audit": quality.CLOCK_ANOMALIES,
    "volume_dictionary_audit": quality.VOLUME_ANOMALIES,
    "export_monthly_report": centers.MONTHLY_REPORT,
    "export_weekly_leaders": centers.WEEKLY_LEADERS,
    "center_backlog": centers.BACKLOG,
    "export_per_employee": centers.EXPORTS_PER_EMPLOYEE,
    "export_forecast": centers.TEST_WEEK_AND_BASELINE,
    "center_profile_clusters": centers.WORK_SHARES,
    "consume_topic_text": streaming.MESSAGE_TEXTS,
    "stream_ingest_enriched_log": streaming.ENRICHED_MESSAGES,
    "publish_and_ingest_end_to_end": streaming.ENRICHED_RECENT_STATES,
    "stream_buffered_landing": streaming.BUFFERED_LAYERS,
    "stream_item_current_state": streaming.ITEM_STATES,
    "stream_export_mart": streaming.EXPORT_TOTALS,
    "stream_quality_metrics": quality.DAILY_METRICS,
    "stream_dedupe_messages": streaming.DISTINCT_CHANGES,
    "stream_partner_window_counts": streaming.WINDOW_COUNTS,
    "stream_scan_sessions": streaming.SCAN_SESSIONS,
    "stream_dispatch_arrival_match": streaming.DISPATCH_MATCHES,
    "stream_batch_ledger": streaming.PARTITION_TOTALS,
    "topic_field_census": topic.MESSAGE_FIELD_PROFILE,
    "database_log_replication": databases.REPLICATED_ROWS,
    "report_migration": databases.MIGRATION_SUMMARY,
}

# Columns the reference SQL cannot compute. They are covered by feature-specific tests.
UNCOMPARED_COLUMNS = {
    "stage_sorted_compaction": ["n_files"],
    "item_loss_risk": ["risk"],
    "export_forecast": ["forecast"],
    "center_profile_clusters": ["cluster_id"],
    "stream_batch_ledger": ["n_batches"],
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since a single query cannot saturate the cores."""
    large_input_session = spark.newSession()
    for key, value in LARGE_INPUT_CONF.items():
        large_input_session.conf.set(key, value)
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (large_input_session, odd_dir),
        "empty": (spark, empty_dir),
    }

    def run_query(name, tables):
        return QUERIES[name](*inputs[tables]).toArrow()

    selected_tests = request.session.items
    cases = [
        test.callspec.params for test in selected_tests if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    actual = (
        results[name, tables].result().drop_columns(UNCOMPARED_COLUMNS.get(name, []))
    )
    assert_same_table(
        actual, run_sql(EXPECTED_SQL[name], request.getfixturevalue(f"{tables}_dir"))
    )
    assert actual.num_rows > 0 or tables == "empty"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in EXPECTED_SQL])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0
