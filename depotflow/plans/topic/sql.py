"""DuckDB reference SQL for the topic queries."""

PARTNER_WAREHOUSE_IDS = "(select wh_id from warehouses where is_partner_sc = 1)"

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?"

_VALIDATED_MESSAGES = f"""(
    with texts as (
        select *, try(decode(payload)) as text from state_messages
    ), objects as (
        select *,
            case when json_valid(text) then if(json_type(text) = 'OBJECT', text, null) end as j
        from texts
    ), typed as (
        select *,
            j is not null as is_object,
            if(json_type(j, 'shk_id') like '%BIGINT', try_cast(j ->> 'shk_id' as bigint), null)
                as shk_id,
            try_cast(regexp_extract(j ->> 'dt', '^{TIMESTAMP_PATTERN}$') as timestamp) as dt,
            if(json_type(j, 'is_deleted') like '%BIGINT', try_cast(j ->> 'is_deleted' as int), null)
                as is_deleted,
            if(json_type(j, 'state_id') = 'VARCHAR', j ->> 'state_id', null) as state_id,
            if(json_type(j, 'wh_id') like '%BIGINT', try_cast(j ->> 'wh_id' as int), null) as wh_id
        from objects
    )
    select *,
        case
            when coalesce(octet_length(payload), 0) = 0 then 'empty'
            when not is_object
                or (j ->> 'shk_id') is not null and (shk_id >= 0) is not true
                or (j ->> 'dt') is not null and dt is null
                or (j ->> 'is_deleted') is not null and (is_deleted between 0 and 65535) is not true
                or (j ->> 'state_id') is not null and state_id is null
                or (j ->> 'wh_id') is not null and (wh_id >= 0) is not true
                then 'malformed'
            when shk_id is null or dt is null or is_deleted is null or wh_id is null then 'missing'
        end as reason
    from typed
)"""

VALID_MESSAGES = f"""(
    select partition_id, msg_offset, msg_ts, shk_id, dt, is_deleted, state_id, wh_id
    from {_VALIDATED_MESSAGES} where reason is null
)"""

RECENT_PARTNER_STATES = f"""(
    select * from state_log
    where dt >= (select max(dt_load) from state_log) - interval 10 minute and wh_id in {PARTNER_WAREHOUSE_IDS}
    order by dt desc, shk_id, wh_id, is_deleted, state_id nulls first
    limit 1000
)"""

_STATE_MESSAGE_COLUMNS = """
    shk_id, date_trunc('millisecond', dt) as dt, is_deleted, state_id, wh_id,
    json_object(
        'shk_id', shk_id, 'dt', strftime(dt, '%Y-%m-%d %H:%M:%S.%g'), 'is_deleted', is_deleted,
        'state_id', state_id, 'wh_id', wh_id
    )::varchar as message
"""

RECENT_PARTNER_MESSAGES = (
    f"select {_STATE_MESSAGE_COLUMNS} from {RECENT_PARTNER_STATES}"
)

ALL_PARTNER_MESSAGES = f"select {_STATE_MESSAGE_COLUMNS} from state_log where wh_id in {PARTNER_WAREHOUSE_IDS}"

PUBLISHER_COVERAGE = f"""
    with log as (
        select *, time_bucket(interval 10 minute, dt_load - interval 1 microsecond)
            + interval 10 minute as first_run
        from state_log
    ), seen as (
        select dt, first_run, unnest(generate_series(
            first_run, greatest(first_run, dt + interval 10 minute), interval 10 minute
        )) as run_at
        from log where wh_id in {PARTNER_WAREHOUSE_IDS}
    )
    select run_at, count(*) filter (run_at = first_run) as n_arrived,
        count(*) filter (dt < run_at - interval 10 minute) as n_too_old,
        count(*) - n_too_old as n_in_window,
        greatest(n_in_window - 1000, 0) as n_over_limit
    from seen
    where run_at <= (select max(first_run) from log)
    group by run_at
"""

PARSED_MESSAGES = f"""
    select partition_id, msg_offset, is_object, shk_id, dt, is_deleted, state_id, wh_id
    from {_VALIDATED_MESSAGES}
"""

QUARANTINED_MESSAGES = f"""
    select partition_id, msg_offset, msg_ts, reason, coalesce(octet_length(payload), 0) as n_bytes
    from {_VALIDATED_MESSAGES} where reason is not null
"""

REPLAYED_MESSAGES = """
    select partition_id, msg_offset, msg_ts,
        min(msg_offset)
            filter (msg_ts >= (select max(msg_ts) from state_messages) - interval 24 hour)
            over (partition by partition_id) as start_offset,
        try(decode(payload)) as message_text
    from state_messages
    qualify msg_offset >= start_offset
"""

OFFSET_GAPS = """
    select partition_id,
        msg_offset + 1 as first_lost,
        lead(msg_offset) over w - 1 as last_lost,
        last_lost - msg_offset as n_lost,
        msg_ts as ts_before,
        lead(msg_ts) over w as ts_after
    from state_messages
    window w as (partition by partition_id order by msg_offset)
    qualify n_lost > 0
"""

DAILY_FLOW = f"""
    select wh_id::bigint as wh_id, dt::date as dt_date,
        count(distinct shk_id) as n_items,
        count(distinct shk_id) filter (state_id = 'ARV') as n_arrived,
        count(distinct shk_id) filter (state_id = 'SRT') as n_sorted,
        count(distinct shk_id) filter (state_id = 'DSP') as n_dispatched
    from {VALID_MESSAGES}
    where is_deleted = 0 and wh_id in {PARTNER_WAREHOUSE_IDS}
    group by all
"""

MESSAGE_FIELD_PROFILE = f"""
    with objects as (
        select partition_id, msg_offset, msg_ts, j from {_VALIDATED_MESSAGES} where is_object
    ), members as (
        select msg_ts, member.key as field_name, arg_max(member.type, member.id) as kind
        from objects, json_each(j) as member
        group by partition_id, msg_offset, msg_ts, member.key
    )
    select field_name,
        case
            when kind = 'VARCHAR' then 'string'
            when kind in ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') then lower(kind)
            else 'number'
        end as json_type,
        field_name in ('shk_id', 'dt', 'is_deleted', 'state_id', 'wh_id') as declared,
        count(*) as n_messages, count(*) / (select count(*) from objects) as share,
        min(msg_ts) as first_seen, max(msg_ts) as last_seen
    from members
    group by field_name, json_type
"""
