"""DuckDB reference SQL for the streaming queries' results after all input is processed."""

from depotflow.plans.items.sql import IS_LATEST
from depotflow.plans.landing.sql import VALID_LINES
from depotflow.plans.topic.sql import (
    VALID_MESSAGES,
    PARTNER_WAREHOUSE_IDS,
    RECENT_PARTNER_STATES,
)

_ON_TIME_LOG = "(select * from state_log where dt_load <= dt + interval 24 hour)"

_ENRICHED_COLUMNS = """
    shk_id, date_trunc('millisecond', dt) as dt, is_deleted, state_id, wh_id::int as wh_id,
    coalesce(wh_name, '') as wh_name, 'shkOnPlace_kafka' as entry
"""

MESSAGE_TEXTS = """
    select partition_id, msg_offset, try(decode(payload)) as message_text,
        octet_length(payload) as n_bytes
    from state_messages
"""

ENRICHED_MESSAGES = f"""
    select {_ENRICHED_COLUMNS} from {VALID_MESSAGES} left join warehouse_names using (wh_id)
"""

ENRICHED_RECENT_STATES = f"""
    select {_ENRICHED_COLUMNS} from {RECENT_PARTNER_STATES} log
    left join warehouse_names using (wh_id)
    where shk_id >= 0 and is_deleted between 0 and 65535 and log.wh_id between 0 and 2147483647
"""

BUFFERED_LAYERS = f"""
    select unnest(['stage', 'current']) as layer, wh_id, count(*) as n_rows,
        min(dt) as first_dt, max(dt) as last_dt
    from {VALID_LINES}
    group by wh_id
"""

ITEM_STATES = f"""
    select shk_id, state_id, wh_id, dt, is_deleted,
        min(dt) over (partition by shk_id) as first_dt,
        count(*) over (partition by shk_id) as n_rows
    from state_log
    qualify {IS_LATEST}
"""

EXPORT_TOTALS = """
    select wh_id, dt_date, coalesce(sum(qty_export), 0)::bigint as total_qty_export,
        count(*) as n_rows, max(dt_load) as last_source_load
    from center_daily
    group by all
"""

DISTINCT_CHANGES = f"""
    select distinct shk_id, dt, is_deleted, state_id, wh_id from {VALID_MESSAGES}
    where msg_ts <= dt + interval 24 hour
"""

WINDOW_COUNTS = f"""
    select wh_id, time_bucket(interval 10 minute, dt) as window_start, count(*) as n_rows,
        count(*) filter (is_deleted != 0) as n_deleted,
        count(*) filter (is_deleted = 0 and state_id = 'ARV') as n_arrived,
        count(*) filter (is_deleted = 0 and state_id = 'DSP') as n_dispatched
    from {_ON_TIME_LOG}
    where wh_id in {PARTNER_WAREHOUSE_IDS}
    group by all
"""

SCAN_SESSIONS = f"""
    with gaps as (
        select wh_id, dt, dt - lag(dt) over (partition by wh_id order by dt) as gap
        from {_ON_TIME_LOG}
    ), numbered as (
        select *,
            count(*) filter (gap > interval 30 minute) over (partition by wh_id order by dt) as n
        from gaps
    )
    select wh_id, min(dt) as first_dt, max(dt) as last_dt, count(*) as n_rows
    from numbered
    group by wh_id, n
"""

DISPATCH_MATCHES = f"""
    with scans as (
        select distinct shk_id, dt, state_id, wh_id from {_ON_TIME_LOG} where is_deleted = 0
    )
    select sent.shk_id, sent.dt as dispatched_at, sent.wh_id as from_wh_id,
        came.dt as arrived_at, came.wh_id as to_wh_id
    from (from scans where state_id = 'DSP') sent
    left join (from scans where state_id = 'ARV') came
        on came.shk_id = sent.shk_id and came.wh_id != sent.wh_id
        and came.dt > sent.dt and came.dt <= sent.dt + interval 24 hour
    qualify row_number()
        over (partition by sent.shk_id, sent.dt, sent.wh_id order by came.dt, came.wh_id) = 1
"""

PARTITION_TOTALS = """
    select partition_id, count(*) as n_messages,
        coalesce(sum(octet_length(payload)), 0)::bigint as n_bytes,
        min(msg_offset) as first_offset, max(msg_offset) as last_offset
    from state_messages
    group by partition_id
"""
