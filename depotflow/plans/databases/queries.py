"""Entry points for database jobs. Each reads a directory of input tables and writes to a new one."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from depotflow.functions.times import DAY
from depotflow.operators.latest import get_max_timestamp
from depotflow.plans.databases.migration import migrate_report
from depotflow.plans.databases.replication import REPLICATED_LOG_SCHEMA, Replication
from depotflow.session import new_run_folder
from depotflow.sources.inputs import read_input
from depotflow.sources.tables import Table
from depotflow.sources.topics import FolderTopic


def database_log_replication(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = ()
) -> DataFrame:
    """Replicate partner center rows at each of `run_times` and return the replicated log.

    By default, runs one day before the log's latest timestamp and then twice at that timestamp.
    """
    run_dir = new_run_folder(spark, "replication")
    log_table = Table(spark, f"{run_dir}/log", REPLICATED_LOG_SCHEMA)
    replication = Replication(
        data_dir, FolderTopic(spark, f"{run_dir}/topic"), log_table, run_dir
    )
    if not run_times:
        max_timestamp = get_max_timestamp(read_input(spark, data_dir, "state_log"))
        run_times = (max_timestamp - DAY, max_timestamp, max_timestamp)
    for run_at in run_times:
        replication.run(run_at)
    return log_table.read().drop("dt_load")


def report_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the export report's source tables, build its mart, and return the table profiles."""
    return migrate_report(spark, data_dir, new_run_folder(spark, "migration"))
