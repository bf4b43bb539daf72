"""The log of state changes, enriched with the warehouse name and a source tag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from depotflow.operators.lookups import DEFAULT_ENTRY, with_name_and_entry
from depotflow.operators.multisets import checksum
from depotflow.schemas import STATE_FIELDS
from depotflow.sources.tables import Batch, Table

# Database table name for the enriched log.
LOG_TABLE = "enriched_log"

DEFAULT_LOAD_ID = "history"

# Partition and offset identify the source message; both are null for rows that bypassed the topic.
ENRICHED_LOG_SCHEMA = """
    shk_id bigint, dt timestamp_ntz, is_deleted int, state_id string, wh_id bigint, wh_name string,
    entry string, dt_load timestamp_ntz, partition_id bigint, msg_offset bigint
"""


def open_enriched_log(spark: SparkSession, path: str) -> Table:
    """Open the log table that both the ingestion and backfill jobs append to."""
    return Table(spark, path, ENRICHED_LOG_SCHEMA, sort_by=["shk_id"], day_of="dt_load")


def backfill_enriched_log(
    state_log: DataFrame,
    warehouse_names: DataFrame,
    enriched_log: Table,
    entry: str = DEFAULT_ENTRY,
    load_id: str = DEFAULT_LOAD_ID,
) -> int:
    """Enrich and append source log rows as a single batch, bypassing the topic.

    Reruns are idempotent. Different rows or a different source tag require a new `load_id`; reusing
    one raises ValueError, since the load could duplicate part of the history.
    """
    source_checksum = checksum(
        state_log.select(*STATE_FIELDS, lit(entry).alias("entry"))
    )
    batch = Batch(f"backfill-{load_id}", source_checksum)
    if enriched_log.last_batch(batch.writer) not in (None, source_checksum):
        raise ValueError(
            f"the log holds a different backfill as {load_id!r}; give a new load id"
        )
    return enriched_log.load(
        with_name_and_entry(state_log, warehouse_names, entry), batch
    )
