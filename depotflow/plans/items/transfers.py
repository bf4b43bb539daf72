"""Graph analysis of item transfers between warehouses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from depotflow.functions.times import SECOND, elapsed
from depotflow.operators.graphs import connected_components, page_rank, shortest_paths
from depotflow.operators.quantiles import compute_exact_statistics
from depotflow.plans.items.flow import build_scan_transitions
from depotflow.session import materialize

_LANE_KEY = ["src", "dst"]


def extract_transfers(log: DataFrame) -> DataFrame:
    """Pair an item's consecutive scans at different warehouses, with transit time in `seconds`."""
    return (
        build_scan_transitions(log)
        .filter("next.wh_id != wh_id")
        .withColumn("seconds", elapsed(col("dt"), col("next.dt"), SECOND))
        .selectExpr("shk_id", "wh_id as src", "next.wh_id as dst", "seconds")
    )


def compute_lane_stats(log: DataFrame) -> DataFrame:
    """Compute transfer counts and transit times for each lane (directed pair of warehouses)."""
    transfers = materialize(extract_transfers(log))
    item_counts = transfers.groupBy(*_LANE_KEY).agg(
        count_distinct("shk_id").alias("n_items")
    )
    return (
        compute_exact_statistics(transfers, _LANE_KEY, "seconds", percents=[50])
        .join(item_counts, _LANE_KEY)
        .selectExpr(
            "src as from_wh_id",
            "dst as to_wh_id",
            "n_values as n_transfers",
            "n_items",
            "min_value as min_seconds",
            "p50 as median_seconds",
            "max_value as max_seconds",
        )
    )


def find_warehouse_networks(log: DataFrame) -> DataFrame:
    """Assign each warehouse to its connected component in the transfer graph."""
    components = connected_components(*_build_transfer_graph(log))
    return components.selectExpr(
        "id as wh_id", "component as network_id", "size as n_warehouses"
    )


def compute_hub_rank(log: DataFrame) -> DataFrame:
    """Compute each warehouse's PageRank, with lanes weighted by transfer count."""
    return page_rank(*_build_transfer_graph(log)).withColumnRenamed("id", "wh_id")


def find_fastest_routes(log: DataFrame) -> DataFrame:
    """Find shortest paths by median transit time from the hub with the most outbound transfers."""
    transit_stats = compute_exact_statistics(
        materialize(extract_transfers(log).drop("shk_id")),
        _LANE_KEY,
        "seconds",
        percents=[50],
    )
    edges = materialize(
        transit_stats.selectExpr(*_LANE_KEY, "p50 as cost", "n_values as n_transfers")
    )
    busiest_hub = (
        edges.groupBy(col("src").alias("id"))
        .agg(F.sum("n_transfers").alias("n_sent"))
        .orderBy(desc("n_sent"), "id")
        .limit(1)
    )
    return shortest_paths(busiest_hub, edges).toDF("wh_id", "total_seconds", "n_legs")


def _build_transfer_graph(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the vertices (warehouses) and weighted edges (lanes) in one pass over the scans."""
    transitions = build_scan_transitions(log).selectExpr(
        "wh_id as src", "next.wh_id as dst"
    )
    counts = materialize(
        transitions.groupBy(*_LANE_KEY).agg(count("*").alias("weight"))
    )
    return counts.selectExpr("src as id").distinct(), counts.filter("src != dst")
