"""Item state transitions, dwell times and warehouse throughput."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    zeroifnull,
)

from depotflow.functions.times import MILLISECOND, elapsed
from depotflow.operators.hot_keys import HotKeys
from depotflow.operators.lookups import get_max_volumes, get_item_volumes
from depotflow.operators.quantiles import compute_exact_statistics
from depotflow.operators.sliced_window import SlicedWindow
from depotflow.session import materialize

_SCAN_ORDER = ("dt", "state_id", "wh_id")


def filter_scans(log: DataFrame) -> DataFrame:
    """Return non-deleted log rows with a non-null state, including duplicates."""
    return log.filter("is_deleted = 0 and state_id is not null").select(
        "shk_id", *_SCAN_ORDER
    )


def build_scan_transitions(log: DataFrame) -> DataFrame:
    """Pair each distinct scan with the item's `next` scan, or null if it is the last."""
    return SlicedWindow(filter_scans(log), ["shk_id"]).with_next()


def compute_dwell_times(log: DataFrame) -> DataFrame:
    """Compute dwell time statistics per warehouse and state.

    Dwell time is the number of milliseconds until the item's next scan at any warehouse.
    """
    dwell_ms = elapsed(col("dt"), col("next.dt"), MILLISECOND).alias("stay_ms")
    group_keys = ["wh_id", "state_id"]
    dwell_times = materialize(
        build_scan_transitions(log)
        .filter("next is not null")
        .select(*group_keys, dwell_ms)
    )
    return compute_exact_statistics(
        dwell_times, group_keys, "stay_ms", percents=[50, 95]
    ).selectExpr(
        *group_keys,
        "n_values as n_stays",
        "mean_value as mean_ms",
        "p50 as median_ms",
        "p95 as p95_ms",
        "max_value as max_ms",
    )


def count_transitions(log: DataFrame) -> DataFrame:
    """Count transitions per state pair, with their `share` of all transitions from that state."""
    outgoing_total = F.sum("n_transitions").over(Window.partitionBy("from_state"))
    return (
        build_scan_transitions(log)
        .filter("next is not null")
        .groupBy(
            col("state_id").alias("from_state"), col("next.state_id").alias("to_state")
        )
        .agg(
            count("*").alias("n_transitions"), count_distinct("shk_id").alias("n_items")
        )
        .withColumn("share", col("n_transitions") / outgoing_total)
    )


def compute_daily_volume(
    log: DataFrame, products: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Count distinct items handled and sum their known volumes per warehouse and day."""
    handled_items = log.filter("is_deleted = 0").selectExpr(
        "shk_id", "wh_id", "date(dt) as dt_date"
    )
    return (
        HotKeys(handled_items, ["shk_id"])
        .join(
            handled_items.distinct(),
            get_item_volumes(products, get_max_volumes(volumes)),
        )
        .groupBy("wh_id", "dt_date")
        .agg(
            count("*").alias("n_items"),
            count_if(isnull("volume_ml")).alias("n_unmeasured"),
            zeroifnull(F.sum("volume_ml")).alias("total_volume_ml"),
        )
    )
