"""Running aggregates held in Spark's state store that accept arbitrarily late rows.

Rows are partially aggregated before the shuffle, so hot keys cause no skew. There is no watermark
because any key may be updated again, so the state holds one row for every key in the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from depotflow.operators.latest import latest_per_key
from depotflow.plans.items.states import ITEM_RECENCY_COLUMNS
from depotflow.plans.mart.loading import MART_KEY
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.streaming.runner import StreamRun

_ITEM_STATES_SCHEMA = """
    shk_id bigint, state_id string, wh_id bigint, dt timestamp_ntz, is_deleted int,
    first_dt timestamp_ntz, n_rows bigint
"""
_EXPORT_TOTALS_SCHEMA = """
    wh_id bigint, dt_date date, total_qty_export bigint, n_rows bigint,
    last_source_load timestamp_ntz
"""


class ItemStates:
    """Maintains each item's latest log row (even if deleted), first timestamp and row count."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/states", _ITEM_STATES_SCHEMA, ["shk_id"]
        )

    def start(self, stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        aggregates = {"first_dt": F.min("dt"), "n_rows": count("*")}
        states_df = latest_per_key(
            stream_df, ["shk_id"], ITEM_RECENCY_COLUMNS, **aggregates
        )
        return run.merge_updates(states_df, self.table)


class ExportTotals:
    """Maintains the export total, report count and latest load time per warehouse and day."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/mart", _EXPORT_TOTALS_SCHEMA, MART_KEY
        )

    def start(self, stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        totals_df = stream_df.groupBy(*MART_KEY).agg(
            zeroifnull(F.sum("qty_export")).alias("total_qty_export"),
            count("*").alias("n_rows"),
            F.max("dt_load").alias("last_source_load"),
        )
        return run.merge_updates(totals_df, self.table)
