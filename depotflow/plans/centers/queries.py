"""Entry points that run sorting center reports and models against a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.times import DAY, EPOCH
from depotflow.plans.centers import clusters, reports, weekday_model
from depotflow.session import new_run_folder
from depotflow.sources.inputs import read_input
from depotflow.sources.tables import Table


def export_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly exports, arrivals and offices per center, with subtotals and a grand total."""
    return reports.build_monthly_report(read_input(spark, data_dir, "center_daily"))


def export_weekly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten centers by exports, with names and previous-week results."""
    warehouse_names = read_input(spark, data_dir, "warehouse_names")
    return reports.rank_weekly_top_centers(
        read_input(spark, data_dir, "center_daily"), warehouse_names
    )


def center_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each center's daily backlog of items that have arrived but are not yet exported."""
    return reports.compute_backlog(read_input(spark, data_dir, "center_daily"))


def export_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partner center's exports per employee per reported day."""
    return reports.compute_exports_per_employee(
        read_input(spark, data_dir, "center_daily"),
        read_input(spark, data_dir, "partner_staff"),
        read_input(spark, data_dir, "warehouses"),
    )


def export_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each center's export forecast against actuals for the last complete week."""
    daily_reports = read_input(spark, data_dir, "center_daily")
    start_date = _get_latest_report_date(daily_reports) - 7 * DAY
    return weekday_model.backtest_export_forecast(
        daily_reports, start_date, _model_table(spark)
    )


def center_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each report by its deviation from the office's expected values for that weekday."""
    daily_reports = read_input(spark, data_dir, "center_daily")
    return weekday_model.compute_outlier_scores(
        daily_reports, _get_latest_report_date(daily_reports), _model_table(spark)
    )


def center_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group centers into four clusters by workload profile for peer comparison."""
    clusters_table = Table(
        spark, new_run_folder(spark, "center-clusters"), clusters.CLUSTERS_SCHEMA
    )
    return clusters.cluster_centers(
        read_input(spark, data_dir, "center_daily"), clusters_table
    )


def _get_latest_report_date(daily_reports: DataFrame) -> date:
    """Return the latest report date, which is treated as an incomplete day."""
    return daily_reports.agg(F.max("dt_date")).first()[0] or EPOCH.date()


def _model_table(spark: SparkSession) -> Table:
    return Table(
        spark,
        new_run_folder(spark, "weekday-model"),
        weekday_model.WEEKDAY_MODEL_SCHEMA,
    )
