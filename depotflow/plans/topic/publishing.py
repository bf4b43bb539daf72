"""Jobs that publish table rows as JSON messages. Each returns the number of messages delivered."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from depotflow.functions.times import timestamp_literal, utc_now
from depotflow.operators.lookups import filter_to_partner_centers
from depotflow.operators.messages import to_messages
from depotflow.schemas import STATE_FIELDS
from depotflow.sources.topics import Topic

logger = logging.getLogger(__name__)

RECENT_MINUTES = 10
RECENT_LIMIT = 1000
STAFF_LIMIT = 100

STAFF_FIELDS = ("employee_id", "wh_id")


def publish_recent_states(
    state_log: DataFrame,
    warehouses: DataFrame,
    topic: Topic,
    now: datetime | None = None,
    lookback: timedelta = timedelta(minutes=RECENT_MINUTES),
    limit: int = RECENT_LIMIT,
) -> int:
    """Publish the latest `limit` state changes at partner centres since `now - lookback`.

    If the log is partitioned by `dt_date` (the scan date), older partitions are pruned.
    """
    window_start = (now or utc_now()) - lookback
    recent_states = state_log.filter(col("dt") >= timestamp_literal(window_start))
    if "dt_date" in state_log.columns:
        recent_states = recent_states.filter(col("dt_date") >= window_start.date())
    latest_states = (
        filter_to_partner_centers(recent_states.select(*STATE_FIELDS), warehouses)
        .orderBy(desc("dt"), "shk_id", "wh_id", "is_deleted", "state_id")
        .limit(limit)
    )
    return _publish(latest_states, STATE_FIELDS, topic)


def publish_all_states(
    state_log: DataFrame, warehouses: DataFrame, topic: Topic
) -> int:
    """Publish the partner centres' full history to backfill a new topic."""
    return _publish(
        filter_to_partner_centers(state_log, warehouses), STATE_FIELDS, topic
    )


def publish_staff(
    staff: DataFrame, topic: Topic, limit: int | None = STAFF_LIMIT
) -> int:
    """Publish up to `limit` arbitrary employee-warehouse assignments, or all if `limit` is None."""
    assignments = staff.filter("wh_id is not null")
    return _publish(
        assignments if limit is None else assignments.limit(limit), STAFF_FIELDS, topic
    )


def _publish(df: DataFrame, fields: Sequence[str], topic: Topic) -> int:
    n_delivered = topic.publish(to_messages(df, fields))
    logger.info("delivered %d messages", n_delivered)
    return n_delivered
