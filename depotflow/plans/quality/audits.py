"""Audits of two inputs that the item jobs do not validate: scanner clocks and product volumes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from depotflow.functions.times import SECOND, elapsed, interval

# A scan's event time cannot exceed its load time by more than this allowance for normal clock skew.
CLOCK_TOLERANCE = timedelta(minutes=1)

# Ingestion lag is never this long, so a larger gap means the scanner's clock was reset.
CLOCK_RESET_THRESHOLD = timedelta(days=365)

# Measurements of one product that differ by at least this factor indicate a unit mismatch.
UNIT_MISMATCH_FACTOR = 100


def find_clock_anomalies(scan_log: DataFrame) -> DataFrame:
    """Return warehouses with invalid scan timestamps and the load time of their latest anomaly.

    Item state is determined by event time, so a clock that runs ahead masks later scans, while
    scans from a reset clock appear stale and are ignored.
    """
    scanned_at = col("dt")
    loaded_at = col("dt_load")
    is_ahead = scanned_at > loaded_at + interval(CLOCK_TOLERANCE)
    is_reset = scanned_at < loaded_at - interval(CLOCK_RESET_THRESHOLD)
    return (
        scan_log.groupBy("wh_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_ahead).alias("n_ahead"),
            F.max(when(is_ahead, elapsed(loaded_at, scanned_at, SECOND))).alias(
                "max_ahead_seconds"
            ),
            count_if(is_reset).alias("n_reset"),
            F.max(when(is_ahead | is_reset, loaded_at)).alias("last_fault_at"),
        )
        .filter("last_fault_at is not null")
    )


def find_volume_anomalies(products: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return in-use products with unreliable volumes and the number of barcodes affected.

    `finding` is 'missing' if there are no measurements, 'unusable' if none is positive,
    'unit_mixup' if the positive ones differ by a factor of at least `UNIT_MISMATCH_FACTOR`, and
    'conflicting' if they differ by less.
    """
    item_counts = (
        products.filter("nm_id is not null")
        .groupBy("nm_id")
        .agg(count_distinct("shk_id").alias("n_items"))
    )
    positive_volume = when(col("volume_ml") > 0, col("volume_ml"))
    volume_stats = volumes.groupBy("nm_id").agg(
        count("*").alias("n_measurements"),
        F.min(positive_volume).alias("min_volume_ml"),
        F.max(positive_volume).alias("max_volume_ml"),
    )
    finding = f"""
        case
            when n_measurements = 0 then 'missing'
            when max_volume_ml is null then 'unusable'
            when max_volume_ml div min_volume_ml >= {UNIT_MISMATCH_FACTOR} then 'unit_mixup'
            when max_volume_ml != min_volume_ml then 'conflicting'
        end as finding
    """
    return (
        item_counts.join(volume_stats, "nm_id", "left")
        .fillna({"n_measurements": 0})
        .selectExpr("*", finding)
        .filter("finding is not null")
    )
