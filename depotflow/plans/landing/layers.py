"""The stage and current layers, and replication from stage to current."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from depotflow.operators.csv_lines import BAD_LINES_SCHEMA, UPLOAD_COLUMNS
from depotflow.operators.multisets import count_copies, repeat_rows, require_same_rows
from depotflow.schemas import LAYER_SCHEMA
from depotflow.session import materialize
from depotflow.sources.register import LoadRegistry
from depotflow.sources.tables import Batch, Table

logger = logging.getLogger(__name__)

LANDED_FILES_SCHEMA = """
    file_path string, n_stage bigint, n_current bigint, n_quarantined bigint, last_dt timestamp_ntz
"""


class Layer(Table):
    """An item state log, partitioned by load day for retention, sorted by barcode for lookups."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, LAYER_SCHEMA, sort_by=["shk_id"], day_of="dt_load"
        )

    def states(self) -> DataFrame:
        """Return only the upload columns. Use `read` to include the load time."""
        return self.read().select(*UPLOAD_COLUMNS)


class Layers:
    """The landing tables: `stage`, `current`, a `quarantine` for bad lines, and file metadata."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.stage = Layer(spark, f"{folder}/stage")
        self.current = Layer(spark, f"{folder}/current")
        self.quarantine = Table(spark, f"{folder}/quarantine", BAD_LINES_SCHEMA)
        self.uploads = LoadRegistry(spark, f"{folder}/uploads", "file_id")
        self.receipts = Table(spark, f"{folder}/receipts", LANDED_FILES_SCHEMA)

    def land(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch to stage, then to current. A retry performs only the missing writes."""
        n_stage = self.stage.load(df, batch)
        n_current = self.current.load(df, batch)
        logger.info(
            "load %d: %d rows to stage, %d to current", batch.number, n_stage, n_current
        )

    def states(self) -> DataFrame:
        """Return the union of both layers, with each row tagged by its `layer`."""
        stage = self.stage.states().select(lit("stage").alias("layer"), "*")
        return stage.union(self.current.states().select(lit("current"), "*"))


def backfill_current(layers: Layers) -> DataFrame:
    """Append stage rows missing from current, such as rows that predate replication.

    Duplicates are preserved. Returns each distinct appended row with its counts `n_stage`,
    `n_before` and `n_added`. Raises if the layers still differ, meaning current has extra rows.
    """
    stage = layers.stage.states()
    missing = materialize(
        count_copies(n_stage=stage, n_before=layers.current.states())
        .selectExpr("*", "n_stage - n_before as n_added")
        .filter("n_added > 0")
    )
    layers.current.load(
        repeat_rows(missing.select(*UPLOAD_COLUMNS, "n_added"), "n_added")
    )
    require_same_rows(stage, layers.current.states(), "backfill")
    return missing


def summarize_landed_and_pending(landed: DataFrame, pending: DataFrame) -> DataFrame:
    """Aggregate landed and pending rows together by warehouse and state."""
    combined = landed.selectExpr(*UPLOAD_COLUMNS, "true as is_landed").union(
        pending.selectExpr(*UPLOAD_COLUMNS, "false")
    )
    return combined.groupBy("wh_id", "state_id").agg(
        count_if("is_landed").alias("n_landed"),
        count_if(~col("is_landed")).alias("n_pending"),
        count_distinct("shk_id").alias("n_items"),
        F.max("dt").alias("last_dt"),
    )
