"""Tests that compare approximations with exact results and evaluate models on held-out days."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import to_date

from depotflow.functions.times import DAY
from depotflow.plans.centers import clusters, weekday_model
from depotflow.plans.centers import queries as centers
from depotflow.plans.items import estimates, loss_risk
from depotflow.plans.items import queries as items
from depotflow.plans.items.sql import ACTIVE_ITEMS, ROWS_PER_PRODUCT, SORTED_LOAD_LAGS
from depotflow.plans.quality.metrics import estimate_distinct_counts
from depotflow.plans.quality.queries import quality_distinct_approx
from depotflow.plans.quality.sql import DAILY_METRICS
from depotflow.schemas import CENTER_REPORTS_SCHEMA
from depotflow.sources.inputs import read_input
from depotflow.sources.tables import Days, Table
from tests.support import create_df, collect_row_counts, run_sql

MONDAY = date(2025, 3, 3)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact, keys: list[str], columns: list[str]) -> None:
    sort_keys = [(key, "ascending") for key in keys]
    estimated = estimated.toArrow().sort_by(sort_keys)
    exact = exact.sort_by(sort_keys)
    assert estimated.select(keys).to_pydict() == exact.select(keys).to_pydict()
    for column in columns:
        assert estimated[column].to_pylist() == pytest.approx(
            exact[column].to_pylist(), 0.05, 2
        )


def test_active_item_estimates_are_within_tolerance(spark, data_dir):
    estimated = items.active_items_approx(spark, data_dir)
    exact = run_sql(ACTIVE_ITEMS, data_dir)
    assert_close_counts(
        estimated, exact, ["wh_id", "dt_date", "n_rows"], ["items_1d", "items_7d"]
    )


def test_sketches_estimate_distinct_items_over_date_ranges(spark):
    log_df = spark.range(400_000).selectExpr(
        "1L as wh_id",
        "id % 150000 as shk_id",
        f"date '{MONDAY}' + int(id div 100000) as dt",
    )
    sketches = estimates.build_item_sketches(log_df)
    for n_days, n_items in [(1, 100_000), (4, 150_000)]:
        estimated = estimates.estimate_active_items_in_range(
            sketches, Days(MONDAY, MONDAY + (n_days - 1) * DAY)
        )
        assert estimated.first().n_items == pytest.approx(n_items, rel=0.03)


def test_distinct_warehouse_and_office_estimates_are_within_tolerance(spark, data_dir):
    estimated = quality_distinct_approx(spark, data_dir)
    exact = run_sql(DAILY_METRICS, data_dir)
    assert_close_counts(estimated, exact, ["dt_date"], ["wh_ids", "office_id"])


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    unique_df = spark.range(50_000, numPartitions=1).selectExpr(
        f"date '{MONDAY}' as dt_date", "id as wh_id", "bigint(null) as office_id"
    )
    duplicated_df = unique_df.union(unique_df).repartition(5)
    first, second = (
        estimate_distinct_counts(df).first() for df in (unique_df, duplicated_df)
    )
    assert (first.wh_ids, first.office_id) == (second.wh_ids, 0)


def test_lag_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = {
        row["wh_id"]: row["lags"]
        for row in run_sql(SORTED_LOAD_LAGS, data_dir).to_pylist()
    }
    estimated = items.load_lag_quantiles_approx(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for wh_id, n_rows, n_over_minute, *quantiles in estimated:
        lags = exact[wh_id]
        assert (n_rows, n_over_minute) == (len(lags), sum(lag > 60_000 for lag in lags))
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            assert min_rank <= max_rank
            assert (
                max(min_rank - probability * n_rows, probability * n_rows - max_rank)
                <= 0.005 * n_rows + 1
            )


def test_frequent_products_match_exact_counts(spark, data_dir):
    exact = {
        row["nm_id"]: row["n_rows"]
        for row in run_sql(ROWS_PER_PRODUCT, data_dir).to_pylist()
    }
    total = sum(exact.values())
    expected = [
        (product, n, total) for product, n in exact.items() if n >= 0.0015 * total
    ]
    assert sorted(items.frequent_products_approx(spark, data_dir).collect()) == sorted(
        expected
    )


def test_loss_risk_auc_exceeds_threshold(spark, large_dir):
    result = items.item_loss_risk(spark, large_dir)
    scored = result.toPandas()
    n_lost = scored.was_lost.sum()
    rank_sum = scored.risk.rank()[scored.was_lost].sum()
    reference_auc = (
        (rank_sum - n_lost * (n_lost + 1) / 2) / n_lost / (len(scored) - n_lost)
    )
    assert scored.risk.between(0, 1).all()
    assert loss_risk.compute_auc(result) == pytest.approx(reference_auc)
    assert reference_auc > 0.75


def test_loss_risk_ignores_scans_after_cutoff(spark, odd_dir, tmp_path):
    log_df = read_input(spark, odd_dir, "state_log")
    cutoff = MONDAY + 9 * DAY
    model = loss_risk.LossModel(spark, str(tmp_path))
    full_log_risks, pre_cutoff_risks = (
        dict(
            loss_risk.assess_loss_risk(df, cutoff, model)
            .select("shk_id", "risk")
            .collect()
        )
        for df in (log_df, log_df.where(to_date("dt") < cutoff))
    )
    assert full_log_risks == pytest.approx(pre_cutoff_risks)
    assert 0 < min(pre_cutoff_risks.values()) < max(pre_cutoff_risks.values()) <= 1


def test_forecast_outperforms_mean_baseline(spark, sample_dir):
    backtest = centers.export_forecast(spark, sample_dir).toPandas()
    assert backtest.forecast.between(0, float("inf"), inclusive="left").all()
    assert (
        abs(backtest.forecast - backtest.actual).sum()
        < 0.75 * abs(backtest.baseline - backtest.actual).sum()
    )


def create_seasonal_reports_df(spark, exports_on_day_35: int):
    """Create six weeks of one center's reports: metrics are 1000 on weekdays, 100 on weekends."""
    quantities = [[100 if day % 7 > 4 else 1000] * 5 for day in range(42)]
    quantities[35][0] = exports_on_day_35
    rows = [
        (MONDAY + day * DAY, 1, 1, *values, None)
        for day, values in enumerate(quantities)
    ]
    return create_df(spark, rows, CENTER_REPORTS_SCHEMA)


def test_forecast_captures_weekly_seasonality_and_ignores_holdout_week(spark, tmp_path):
    model = Table(spark, str(tmp_path), weekday_model.WEEKDAY_MODEL_SCHEMA)
    reports_df = create_seasonal_reports_df(spark, -9)
    backtest = weekday_model.backtest_export_forecast(
        reports_df, MONDAY + 35 * DAY, model
    )
    forecasts = [row.forecast for row in backtest.orderBy("dt_date").collect()]
    assert (
        forecasts
        == pytest.approx([1000] * 5 + [100] * 2)
        == model.read().first().normal
    )


def test_weekend_volume_on_monday_is_only_outlier(spark, tmp_path):
    model = Table(spark, str(tmp_path), weekday_model.WEEKDAY_MODEL_SCHEMA)
    scores = weekday_model.compute_outlier_scores(
        create_seasonal_reports_df(spark, 100), MONDAY + 41 * DAY, model
    )
    assert collect_row_counts(scores.select("is_open_day")) == {
        (False,): 41,
        (True,): 1,
    }
    outliers = scores.where("is_outlier").select("dt_date", "metric", "observed")
    assert collect_row_counts(outliers) == {(MONDAY + 35 * DAY, "qty_export", 100): 1}


def test_single_office_spike_in_large_center_is_only_outlier(
    spark, as_if_large, tmp_path
):
    last_day = MONDAY + 27 * DAY
    rows = [
        (MONDAY + day * DAY, 1, office or None, *[500 + (day * office) % 40] * 5, None)
        for day in range(28)
        for office in range(60)
    ]
    rows[-1] = (last_day, 1, 59, 500, 1500, None, 500, 500, None)
    rows += [rows[0], (last_day, 2, None, *[None] * 6)]
    model = Table(spark, str(tmp_path), weekday_model.WEEKDAY_MODEL_SCHEMA)
    scores = weekday_model.compute_outlier_scores(
        create_df(spark, rows, CENTER_REPORTS_SCHEMA), last_day, model
    )
    assert scores.where("score >= 0").count() == len(rows)
    outliers = scores.where("is_outlier").select(
        "office_id", "dt_date", "metric", "is_open_day"
    )
    assert collect_row_counts(outliers) == {(59, last_day, "qty_arrived", True): 1}


def test_edge_case_reports_produce_finite_forecasts_and_scores(spark, odd_dir):
    forecasts = centers.export_forecast(spark, odd_dir).toPandas().forecast
    scores = centers.center_outlier_scores(spark, odd_dir).toPandas().score
    for values in (forecasts, scores):
        assert len(values) and values.between(0, float("inf"), inclusive="left").all()


def test_clusters_explain_most_variance(spark, sample_dir, tmp_path):
    clusters_table = Table(spark, str(tmp_path), clusters.CLUSTERS_SCHEMA)
    reports_df = read_input(spark, sample_dir, "center_daily")
    assignments = clusters.cluster_centers(reports_df, clusters_table).toPandas()
    shares = assignments[list(clusters.SHARE_COLUMNS)]
    groups = shares.groupby(assignments.cluster_id)
    cluster_residuals = shares - groups.transform("mean")
    global_residuals = shares - shares.mean()
    assert (cluster_residuals**2).to_numpy().sum() < 0.1 * (
        global_residuals**2
    ).to_numpy().sum()
    summary = clusters_table.read().orderBy("cluster_id").toPandas()
    assert summary.n_centers.tolist() == groups.size().tolist()
    assert summary[shares.columns].to_numpy() == pytest.approx(groups.mean().to_numpy())


def test_single_center_forms_one_cluster(spark, tmp_path):
    clusters_table = Table(spark, str(tmp_path), clusters.CLUSTERS_SCHEMA)
    assignments = clusters.cluster_centers(
        create_seasonal_reports_df(spark, 1000), clusters_table
    )
    assert collect_row_counts(assignments) == {(1, *[0.2] * 5, 0): 1}
