"""Batch processing of topic messages: quarantine, offset gaps, field profiling and daily flow."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    explode,
    lit,
    to_date,
)

from depotflow.functions.json_values import parse_object_entries, get_json_type
from depotflow.functions.text import decode_utf8
from depotflow.operators.latest import with_load_time
from depotflow.operators.lookups import get_partner_centers
from depotflow.operators.messages import (
    REJECTION_REASONS,
    get_invalid_messages,
    get_valid_messages,
    parse_messages,
)
from depotflow.operators.sliced_window import SlicedWindow
from depotflow.schemas import (
    ARRIVED,
    DISPATCHED,
    POSITION_COLUMNS,
    SORTED,
    STATE_FIELDS,
)
from depotflow.session import cached, materialize_with_metric
from depotflow.sources.tables import Table

logger = logging.getLogger(__name__)

FLOW_MART_SCHEMA = """
    wh_id bigint, dt_date date, n_items bigint, n_arrived bigint, n_sorted bigint,
    n_dispatched bigint, dt_load timestamp_ntz
"""

_FLOW_STATES = {"n_arrived": ARRIVED, "n_sorted": SORTED, "n_dispatched": DISPATCHED}


def quarantine_messages(messages: DataFrame, quarantine: Table) -> dict[str, int]:
    """Overwrite the quarantine table with invalid messages and return counts by rejection reason."""
    return _write_quarantine(parse_messages(messages), quarantine)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition."""
    return (
        SlicedWindow(messages.select(*POSITION_COLUMNS, "msg_ts"), ["partition_id"])
        .with_next()
        .filter("next.msg_offset - msg_offset > 1")
        .selectExpr(
            "partition_id",
            "msg_offset + 1 as first_lost",
            "next.msg_offset - 1 as last_lost",
            "next.msg_offset - msg_offset - 1 as n_lost",
            "msg_ts as ts_before",
            "next.msg_ts as ts_after",
        )
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level fields and their JSON types in messages that are JSON objects.

    `declared` indicates whether a field is in the message schema. `first_seen` and `last_seen`
    show when a publisher changed its format.
    """
    # Wrap the parsing in a generator so predicate pushdown does not duplicate it in the filter.
    entries = explode(array(parse_object_entries(decode_utf8(col("payload")))))
    json_objects = messages.select("msg_ts", entries.alias("members")).filter(
        "members is not null"
    )
    # Append a null sentinel entry to count the objects in the same pass.
    entry = explode(array_append("members", lit(None))).alias("member")
    json_type = get_json_type(col("member.value")).alias("json_type")
    field_counts, n_objects = materialize_with_metric(
        json_objects.select("msg_ts", entry)
        .groupBy(col("member.name").alias("field_name"), json_type)
        .agg(
            count("*").alias("n_messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        ),
        F.max("n_messages"),
    )
    return field_counts.filter("field_name is not null").select(
        "field_name",
        "json_type",
        col("field_name").isin(*STATE_FIELDS).alias("declared"),
        "n_messages",
        (col("n_messages") / (n_objects or 1)).alias("share"),
        "first_seen",
        "last_seen",
    )


def compute_daily_flow(states: DataFrame) -> DataFrame:
    """Count the distinct items seen, arrived, sorted and dispatched per warehouse and day."""
    item_flags = (
        states.filter("is_deleted = 0")
        .groupBy("wh_id", to_date("dt").alias("dt_date"), "shk_id")
        .agg(
            *(
                F.max(col("state_id") == code).alias(name)
                for name, code in _FLOW_STATES.items()
            )
        )
    )
    return item_flags.groupBy("wh_id", "dt_date").agg(
        count("*").alias("n_items"),
        *(count_if(name).alias(name) for name in _FLOW_STATES)
    )


def build_flow_mart(
    messages: DataFrame, warehouses: DataFrame, mart: Table, quarantine: Table
) -> int:
    """Rebuild the partner centres' daily flow mart from raw messages and return its row count."""
    with cached(parse_messages(messages)) as parsed:
        _write_quarantine(parsed, quarantine)
        daily_flow = compute_daily_flow(get_valid_messages(parsed)).join(
            get_partner_centers(warehouses), "wh_id", "semi"
        )
        return mart.replace(with_load_time(daily_flow))


def _write_quarantine(parsed: DataFrame, quarantine: Table) -> dict[str, int]:
    observation = Observation()
    reason_counts = [
        count_if(col("reason") == reason).alias(reason) for reason in REJECTION_REASONS
    ]
    quarantine.replace(
        get_invalid_messages(parsed).observe(observation, *reason_counts)
    )
    logger.info("quarantined messages by reason: %s", observation.get)
    return observation.get
