"""DuckDB reference SQL for the item queries, with exact results for the approximate ones."""

_LATEST_FIRST = (
    "dt desc, dt_load desc, is_deleted desc, state_id desc nulls last, wh_id desc"
)
IS_LATEST = f"row_number() over (partition by shk_id order by {_LATEST_FIRST}) = 1"

_SCANS = """(
    select distinct shk_id, dt, state_id, wh_id from state_log
    where is_deleted = 0 and state_id is not null
)"""

_SCAN_TRANSITIONS = f"""(
    select *,
        lead(state_id) over w as next_state,
        lead(wh_id) over w as next_wh_id,
        epoch_us(lead(dt) over w) - epoch_us(dt) as micros
    from {_SCANS}
    window w as (partition by shk_id order by dt, state_id, wh_id)
    qualify micros is not null
)"""

CURRENT_STATES = f"""
    select shk_id, state_id, wh_id, dt from state_log qualify {IS_LATEST} and is_deleted = 0
"""

MERGE_CHANGES = f"""
    with log as (
        select *, dt_load::date = (select max(dt_load)::date from state_log) as is_new
        from state_log
    ), live_before as (
        select shk_id from log where not is_new qualify {IS_LATEST} and is_deleted = 0
    ), afterwards as (
        select *, shk_id in (from live_before) as was_live from log
        qualify {IS_LATEST} and bool_or(is_new) over (partition by shk_id)
    )
    select shk_id,
        case
            when is_deleted = 0 and not was_live then 'insert'
            when is_deleted != 0 and was_live then 'delete'
            when is_deleted = 0 and is_new then 'update'
            else 'none'
        end as change_type,
        state_id, wh_id, dt
    from afterwards
"""

STATE_PERIODS = f"""
    with kept as (
        select * from state_log
        qualify row_number() over (partition by shk_id, dt order by {_LATEST_FIRST}) = 1
    ), runs as (
        select *,
            lead(dt) over (partition by shk_id order by dt) as next_dt,
            row_number() over (partition by shk_id order by dt)
                - row_number() over (partition by shk_id, is_deleted, state_id, wh_id order by dt)
                as run
        from kept
    )
    select shk_id, min(dt) as valid_from, last(next_dt order by dt) as valid_to, state_id, wh_id,
        count(*) as n_scans
    from runs
    where is_deleted = 0
    group by shk_id, state_id, wh_id, run
"""

DAILY_STOCK = f"""
    with day_ends as (
        select * from state_log
        join (select distinct dt::date as dt_date from state_log) on dt::date <= dt_date
        qualify row_number() over (partition by shk_id, dt_date order by {_LATEST_FIRST}) = 1
    )
    select wh_id, dt_date, count(*) as n_items from day_ends
    where is_deleted = 0 and coalesce(state_id, '') not in ('DSP', 'HND', 'LST')
    group by all
"""

LONGEST_IDLE_ITEMS = f"""
    with latest as (
        select *, max(dt_load) over () as now from state_log qualify {IS_LATEST}
    )
    select wh_id, (row_number() over (partition by wh_id order by dt, shk_id))::int as place,
        shk_id, state_id, dt,
        (epoch_us(now) - epoch_us(dt)) // 3600000000 as idle_hours,
        count(*) over (partition by wh_id) as n_stuck
    from latest
    where is_deleted = 0 and coalesce(state_id, '') not in ('HND', 'LST')
        and dt < now - interval 72 hour
        and wh_id in (select wh_id from warehouses where is_partner_sc = 1)
    qualify place <= 10
"""

DWELL_TIMES = f"""
    select wh_id, state_id, len(stays) as n_stays, list_avg(stays) as mean_ms,
        stays[(n_stays + 1) // 2] as median_ms,
        stays[(95 * n_stays + 99) // 100] as p95_ms,
        stays[-1] as max_ms
    from (
        select wh_id, state_id, list(micros // 1000 order by micros) as stays
        from {_SCAN_TRANSITIONS} group by all
    )
"""

TRANSITION_COUNTS = f"""
    select state_id as from_state, next_state as to_state, count(*) as n_transitions,
        count(distinct shk_id) as n_items,
        count(*) / sum(count(*)) over (partition by state_id) as share
    from {_SCAN_TRANSITIONS}
    group by state_id, next_state
"""

ITEM_VOLUMES = """(
    select shk_id, nm_id, max(volume_ml) filter (volume_ml > 0) as volume_ml
    from shk_products left join product_volumes using (nm_id)
    group by all
)"""

DAILY_VOLUME = f"""
    select wh_id, dt_date, count(*) as n_items, count(*) - count(volume_ml) as n_unmeasured,
        coalesce(sum(volume_ml), 0)::bigint as total_volume_ml
    from (select distinct shk_id, wh_id, dt::date as dt_date from state_log where is_deleted = 0)
    left join {ITEM_VOLUMES} using (shk_id)
    group by all
"""

TRANSFER_LANES = f"""
    select wh_id as from_wh_id, next_wh_id as to_wh_id, count(*) as n_transfers,
        count(distinct shk_id) as n_items,
        min(micros) // 1000000 as min_seconds,
        list(micros order by micros)[(count(*) + 1) // 2] // 1000000 as median_seconds,
        max(micros) // 1000000 as max_seconds
    from {_SCAN_TRANSITIONS}
    where wh_id != next_wh_id
    group by wh_id, next_wh_id
"""

SCANNING_WAREHOUSES = f"select distinct wh_id from {_SCANS}"

ACTIVE_ITEMS = """
    with days as (
        select wh_id, dt::date as dt_date, count(*) as n_rows, count(distinct shk_id) as items_1d
        from state_log group by all
    )
    select days.*, count(distinct shk_id) as items_7d
    from days join state_log log
        on log.wh_id = days.wh_id and dt::date between dt_date - 6 and dt_date
    group by all
"""

SORTED_LOAD_LAGS = """
    select wh_id, list_sort(list(floor((epoch_us(dt_load) - epoch_us(dt)) / 1000)::bigint)) as lags
    from state_log group by all
"""

ROWS_PER_PRODUCT = """
    select nm_id, count(*) as n_rows
    from state_log join (select distinct * from shk_products) using (shk_id)
    where nm_id is not null
    group by all
"""

OPEN_ITEMS_AND_OUTCOMES = f"""
    with scans as (
        select *, dt < (select max(dt_load)::date - 7 from state_log) as is_known from {_SCANS}
    )
    select shk_id, state_id, wh_id,
        shk_id in (select shk_id from scans where state_id = 'LST' and not is_known) as was_lost
    from scans
    where is_known
    qualify row_number() over (partition by shk_id order by dt desc, state_id desc, wh_id desc) = 1
        and state_id not in ('HND', 'LST')
"""
