"""Data quality jobs that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from depotflow.plans.quality import audits, metrics, reconciliation
from depotflow.session import new_run_folder
from depotflow.sources.inputs import read_input


def daily_quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the daily quality metrics table and return its rows, latest day first."""
    table = metrics.open_quality_table(spark, new_run_folder(spark, "quality"))
    return metrics.create_quality_table(
        read_input(spark, data_dir, "center_daily"), table
    )


def quality_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct warehouse and office counts without shuffling their IDs."""
    return metrics.estimate_distinct_counts(read_input(spark, data_dir, "center_daily"))


def quality_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, all-zero, negative, duplicate and late reports per centre to trace bad data."""
    return metrics.compute_warehouse_scores(read_input(spark, data_dir, "center_daily"))


def quality_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric report column by day."""
    return metrics.profile_columns(read_input(spark, data_dir, "center_daily"))


def quality_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a centre sent no report."""
    return metrics.find_reporting_gaps(read_input(spark, data_dir, "center_daily"))


def quality_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily shares of non-positive values, flagged if over twice the prior 14 days' share."""
    return metrics.compute_low_share_alerts(read_input(spark, data_dir, "center_daily"))


def source_stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the staging table exactly matches the source log, per warehouse and day."""
    return reconciliation.reconcile_source_with_stage(
        read_input(spark, data_dir, "state_log"),
        read_input(spark, data_dir, "stage_log"),
    )


def topic_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each partner centre's state changes that are missing or duplicated in the topic."""
    return reconciliation.reconcile_source_with_topic(
        read_input(spark, data_dir, "state_log"),
        read_input(spark, data_dir, "state_messages"),
        read_input(spark, data_dir, "warehouses"),
    )


def warehouse_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the lookup tables for missing or duplicate warehouse keys."""
    return reconciliation.audit_warehouse_keys(
        read_input(spark, data_dir, "state_log"),
        read_input(spark, data_dir, "center_daily"),
        read_input(spark, data_dir, "warehouses"),
        read_input(spark, data_dir, "warehouse_names"),
    )


def scanner_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouses whose scanner clocks run ahead or have been reset."""
    return audits.find_clock_anomalies(read_input(spark, data_dir, "state_log"))


def volume_dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products in use whose volume is missing, invalid or inconsistent."""
    products = read_input(spark, data_dir, "shk_products")
    return audits.find_volume_anomalies(
        products, read_input(spark, data_dir, "product_volumes")
    )
