"""Source-to-target reconciliation and referential integrity checks for lookup tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, to_date

from depotflow.functions.times import (
    MILLISECOND,
    SECOND,
    floor_timestamp,
    timestamp_literal,
)
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.operators.lookups import filter_to_partner_centers
from depotflow.operators.messages import get_valid_messages, parse_messages
from depotflow.operators.multisets import count_copies
from depotflow.schemas import STATE_FIELDS
from depotflow.session import materialize


def reconcile_source_with_stage(state_log: DataFrame, stage: DataFrame) -> DataFrame:
    """Count missing and extra staging rows per day, for each warehouse present in `stage`."""

    def normalize(df: DataFrame) -> DataFrame:
        dt = floor_timestamp(col("dt"), SECOND).alias("dt")
        return df.select("shk_id", expr("nvl(state_id, '') as state_id"), "wh_id", dt)

    filtered_source = skew_aware_join(
        state_log, materialize(stage.select("wh_id").distinct()), ["wh_id"], "semi"
    )
    return (
        count_copies(n_source=normalize(filtered_source), n_stage=normalize(stage))
        .groupBy("wh_id", to_date("dt").alias("dt_date"))
        .agg(
            expr("sum(n_source) as n_source"),
            expr("sum(n_stage) as n_stage"),
            expr("sum(greatest(n_source - n_stage, 0)) as n_missing"),
            expr("sum(greatest(n_stage - n_source, 0)) as n_extra"),
        )
    )


def reconcile_source_with_topic(
    state_log: DataFrame, messages: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Count each partner centre's state changes that were delivered zero, one or multiple times.

    Only changes loaded at or after the topic's earliest message are counted.
    """
    min_msg_ts = messages.agg(F.min("msg_ts")).first()[0]
    recent_states = state_log.filter(
        col("dt_load") >= timestamp_literal(min_msg_ts) if min_msg_ts else lit(False)
    )
    expected = filter_to_partner_centers(
        recent_states.select(*STATE_FIELDS), warehouses
    )
    return (
        count_copies(
            n_logged=expected.withColumn("dt", floor_timestamp(col("dt"), MILLISECOND)),
            n_sent=get_valid_messages(parse_messages(messages)).select(*STATE_FIELDS),
        )
        .filter("n_logged > 0")
        .groupBy("wh_id")
        .agg(
            expr("count(*) as n_expected"),
            expr("count_if(n_sent = 0) as n_missing"),
            expr("count_if(n_sent = 1) as n_once"),
            expr("count_if(n_sent > 1) as n_repeated"),
        )
    )


def audit_warehouse_keys(
    state_log: DataFrame,
    reports: DataFrame,
    warehouses: DataFrame,
    warehouse_names: DataFrame,
) -> DataFrame:
    """Count rows per warehouse ID in each table, and extra log rows from fan-out in the name join."""
    table_counts = [
        state_log.groupBy("wh_id").agg(count("*").alias("n_state_rows")),
        reports.groupBy("wh_id").agg(count("*").alias("n_daily_rows")),
        warehouses.selectExpr("wh_id", "1L as n_entries"),
        warehouse_names.filter("wh_id is not null")
        .groupBy("wh_id")
        .agg(
            count("*").alias("n_name_rows"), count_distinct("wh_name").alias("n_names")
        ),
    ]
    all_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_counts
    )
    return (
        all_counts.groupBy("wh_id")
        .agg(
            *(
                expr(f"nvl(sum({column}), 0) as {column}")
                for column in all_counts.columns[1:]
            )
        )
        .selectExpr(
            "wh_id",
            "n_state_rows",
            "n_daily_rows",
            "n_name_rows",
            "n_entries > 0 as in_dictionary",
            "n_names",
            "n_state_rows * greatest(n_name_rows - 1, 0) as n_extra_rows",
        )
    )
