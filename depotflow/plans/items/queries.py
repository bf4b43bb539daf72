"""Item jobs that run against a directory of input tables."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from depotflow.functions.times import DAY, timestamp_literal
from depotflow.operators.latest import get_max_timestamp
from depotflow.plans.items import estimates, flow, loss_risk, states, transfers
from depotflow.session import new_run_folder
from depotflow.sources.inputs import read_input
from depotflow.sources.tables import Table


def item_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each non-deleted item's current state, sorted by barcode, and read the table back."""
    table = Table(
        spark,
        new_run_folder(spark, "item-states"),
        states.CURRENT_STATES_SCHEMA,
        ["shk_id"],
    )
    table.create(
        table.in_ranges(states.get_current_states(_read_state_log(spark, data_dir)))
    )
    return table.read()


def item_current_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot states as of the log's last midnight, upsert later rows, and return the changes."""
    log = _read_state_log(spark, data_dir)
    is_new = col("dt_load") >= timestamp_literal(
        datetime.combine(get_max_timestamp(log), time())
    )
    table = states.open_item_states(spark, new_run_folder(spark, "item-states"))
    table.merge(states.get_latest_rows(log.filter(~is_new)))
    return states.merge_increment(table, log.filter(is_new))


def item_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each item's state and warehouse."""
    folder = new_run_folder(spark, "item-history")
    table = Table(spark, folder, states.STATE_HISTORY_SCHEMA, ["shk_id", "valid_from"])
    table.create(states.build_state_history(_read_state_log(spark, data_dir)))
    return table.read()


def warehouse_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items on hand at each warehouse at the end of each day."""
    return states.compute_daily_stock(_read_state_log(spark, data_dir))


def stuck_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten open items per partner center that have gone longest without a scan."""
    log = _read_state_log(spark, data_dir)
    return states.find_longest_idle_items(
        log, read_input(spark, data_dir, "warehouses"), get_max_timestamp(log)
    )


def state_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics per warehouse and state."""
    return flow.compute_dwell_times(_read_state_log(spark, data_dir))


def state_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed state transitions, including invalid ones."""
    return flow.count_transitions(_read_state_log(spark, data_dir))


def warehouse_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume of goods handled per warehouse and day."""
    products = read_input(spark, data_dir, "shk_products")
    volumes = read_input(spark, data_dir, "product_volumes")
    return flow.compute_daily_volume(
        _read_state_log(spark, data_dir), products, volumes
    )


def warehouse_transfer_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer counts and transit times for each lane between warehouses."""
    return transfers.compute_lane_stats(_read_state_log(spark, data_dir))


def transfer_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transfer graph's connected components; small ones indicate isolated warehouses."""
    return transfers.find_warehouse_networks(_read_state_log(spark, data_dir))


def transfer_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's PageRank centrality in the transfer graph."""
    return transfers.compute_hub_rank(_read_state_log(spark, data_dir))


def transfer_fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths by median transit time from the busiest hub to reachable warehouses."""
    return transfers.find_fastest_routes(_read_state_log(spark, data_dir))


def active_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write item sketches per warehouse and day, then estimate daily and weekly active items."""
    sketches = Table(
        spark, new_run_folder(spark, "item-sketches"), estimates.ITEM_SKETCHES_SCHEMA
    )
    sketches.create(estimates.build_item_sketches(_read_state_log(spark, data_dir)))
    return estimates.estimate_active_items(sketches.read())


def load_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag between event time and load time for each warehouse."""
    return estimates.estimate_load_lag_quantiles(_read_state_log(spark, data_dir))


def frequent_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for the most state changes."""
    products = read_input(spark, data_dir, "shk_products")
    return estimates.find_frequent_products(_read_state_log(spark, data_dir), products)


def item_loss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk scores and actual outcomes for the items open a week before the log ends."""
    log = _read_state_log(spark, data_dir)
    model = loss_risk.LossModel(spark, new_run_folder(spark, "loss-model"))
    cutoff = get_max_timestamp(log).date() - loss_risk.HORIZON_DAYS * DAY
    return loss_risk.assess_loss_risk(log, cutoff, model)


def _read_state_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "state_log")
