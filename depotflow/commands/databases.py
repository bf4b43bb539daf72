"""Commands that move data between databases, each given as a JDBC URL or a directory.

Credentials and connection counts come from the session config; see `relational.open_relational`.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from depotflow.plans.databases import migration
from depotflow.plans.databases.replication import REPLICATED_LOG_SCHEMA, Replication
from depotflow.sources.relational import open_database_table
from depotflow.sources.topics import open_topic


def replicate(
    spark: SparkSession,
    run_at: datetime,
    data: str,
    topic: str,
    database: str,
    records: str,
    table: str = "replicated_log",
) -> None:
    """Replicate partner rows loaded since the last run to a log table via the topic.

    Run history and quarantined rows are stored in the `records` directory. Choose `run_at` so that
    the source has already received every row with an earlier load time.
    """
    log_table = open_database_table(spark, database, table, REPLICATED_LOG_SCHEMA)
    Replication(data, open_topic(spark, topic), log_table, records).run(run_at)


def migrate_report(
    spark: SparkSession,
    data: str,
    database: str,
    tables: str = ",".join(migration.REPORT_SOURCES),
) -> None:
    """Copy the input `tables` to another database, validate them, and build the mart there."""
    summary_df = migration.migrate_report(spark, data, database, tables.split(","))
    summary_df.orderBy("table_name", "column_name").show(1000, truncate=False)
