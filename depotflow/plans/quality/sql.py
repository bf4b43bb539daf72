"""DuckDB reference SQL for the data quality queries."""

from depotflow.plans.topic.sql import VALID_MESSAGES, PARTNER_WAREHOUSE_IDS

_QUANTITY_COLUMNS = (
    "qty_export, qty_arrived, qty_sort, qty_third_party_shipment, received_shks_qty"
)

DAILY_METRICS = """
    select dt_date, count(distinct wh_id) as wh_ids, count(distinct office_id) as office_id,
        count(*) filter (qty_export < 1) as export_0,
        count(*) filter (qty_arrived < 1) as arrived_0,
        count(*) filter (qty_sort < 1) as sort_0,
        count(*) filter (qty_third_party_shipment < 1) as third_party_shipment_0,
        count(*) filter (received_shks_qty < 1) as received_shks_0
    from center_daily
    group by dt_date
"""

WAREHOUSE_SCORES = f"""
    with judged as (
        select wh_id, center_daily as whole_row,
            list_count([office_id, {_QUANTITY_COLUMNS}]) < 6 as is_incomplete,
            least(0, {_QUANTITY_COLUMNS}) < 0 as is_negative,
            len([q for q in [{_QUANTITY_COLUMNS}] if q = 0]) = 5 as is_all_zero,
            dt_load > dt_date + 1 + time '06:15' as is_late
        from center_daily
    )
    select wh_id, count(*) as n_rows,
        count(*) filter (is_incomplete) as n_incomplete,
        count(*) filter (is_negative) as n_negative,
        count(*) filter (is_all_zero) as n_all_zero,
        count(*) filter (is_late) as n_late,
        count(*) - count(distinct whole_row) as n_repeats,
        avg((not (is_incomplete or is_negative or is_all_zero or is_late))::int) as clean_share
    from judged
    group by wh_id
"""

COLUMN_PROFILE = f"""
    select dt_date, column_name, count(*) as n_rows, count(*) - count(v) as n_null,
        count(distinct v) as n_distinct, min(v) as min_value, max(v) as max_value,
        avg(v) as mean_value,
        list(v order by v nulls last)[(count(v) + 1) // 2] as median_value
    from center_daily unpivot include nulls (v for column_name in (wh_id, office_id, {_QUANTITY_COLUMNS}))
    group by dt_date, column_name
"""

REPORTING_GAPS = """
    with spans as (
        select wh_id, min(dt_date) as opened, (select max(dt_date) from center_daily) as final_day
        from center_daily group by wh_id
    ), expected as (
        select *, opened + unnest(range(final_day - opened + 1))::int as dt_date from spans
    ), silent as (
        select *, dt_date - (row_number() over (partition by wh_id order by dt_date))::int as run
        from expected anti join center_daily using (wh_id, dt_date)
    )
    select wh_id, min(dt_date) as first_day, max(dt_date) as last_day, count(*)::int as n_days,
        max(dt_date) = final_day as still_silent
    from silent
    group by wh_id, final_day, run
"""

LOW_SHARE_ALERTS = f"""
    with days as (
        select dt_date, metric, count(v) as n_values, count(*) filter (v < 1) as n_low
        from center_daily unpivot include nulls (v for metric in ({_QUANTITY_COLUMNS}))
        group by all
    ), compared as (
        select day.*, sum(earlier.n_values) as usual_values, sum(earlier.n_low) as usual_low
        from days day left join days earlier
            on earlier.metric = day.metric and day.dt_date - earlier.dt_date between 1 and 14
        group by all
    )
    select dt_date, metric, n_values, n_low,
        n_low / nullif(n_values, 0) as low_share,
        usual_low / nullif(usual_values, 0) as baseline_share,
        coalesce(n_low * usual_values > 2 * usual_low * n_values, false) as alert
    from compared
"""

SOURCE_STAGE_RECONCILIATION = """
    with source as (
        select shk_id, coalesce(state_id, '') as state_id, wh_id, date_trunc('second', dt) as dt
        from state_log where wh_id in (select wh_id from stage_log)
    ), stage as (
        select shk_id, state_id, wh_id, date_trunc('second', dt) as dt from stage_log
    )
    select wh_id, dt::date as dt_date,
        count(*) filter (side = 'source') as n_source,
        count(*) filter (side = 'stage') as n_stage,
        count(*) filter (side = 'missing') as n_missing,
        count(*) filter (side = 'extra') as n_extra
    from (
        select *, 'source' as side from source
        union all select *, 'stage' from stage
        union all select *, 'missing' from (from source except all from stage)
        union all select *, 'extra' from (from stage except all from source)
    )
    group by all
"""

SOURCE_TOPIC_RECONCILIATION = f"""
    with expected as (
        select distinct shk_id, date_trunc('millisecond', dt) as dt, is_deleted, state_id, wh_id
        from state_log
        where wh_id in {PARTNER_WAREHOUSE_IDS} and dt_load >= (select min(msg_ts) from state_messages)
    ), matched as (
        select e.*, count(m.shk_id) as n_sent
        from expected e left join {VALID_MESSAGES} m
            on e.shk_id = m.shk_id and e.dt = m.dt and e.is_deleted = m.is_deleted
            and e.wh_id = m.wh_id and e.state_id is not distinct from m.state_id
        group by all
    )
    select wh_id, count(*) as n_expected, count(*) filter (n_sent = 0) as n_missing,
        count(*) filter (n_sent = 1) as n_once, count(*) filter (n_sent > 1) as n_repeated
    from matched
    group by wh_id
"""

WAREHOUSE_KEY_AUDIT = """
    select wh_id,
        count(*) filter (source = 'log') as n_state_rows,
        count(*) filter (source = 'daily') as n_daily_rows,
        count(*) filter (source = 'names') as n_name_rows,
        bool_or(source = 'dictionary') as in_dictionary,
        count(distinct wh_name) as n_names,
        if(n_name_rows = 0, 0, n_state_rows * (n_name_rows - 1)) as n_extra_rows
    from (
        select wh_id, 'names' as source, wh_name from warehouse_names
        union all select wh_id, 'log', null from state_log
        union all select wh_id, 'daily', null from center_daily
        union all select wh_id, 'dictionary', null from warehouses
    )
    where wh_id is not null
    group by wh_id
"""

CLOCK_ANOMALIES = """
    with judged as (
        select *, dt > dt_load + interval 1 minute as is_ahead,
            dt < dt_load - interval 365 day as is_reset
        from state_log
    )
    select wh_id, count(*) as n_rows, count(*) filter (is_ahead) as n_ahead,
        max(epoch_us(dt) - epoch_us(dt_load)) filter (is_ahead) // 1000000 as max_ahead_seconds,
        count(*) filter (is_reset) as n_reset,
        max(dt_load) filter (is_ahead or is_reset) as last_fault_at
    from judged
    group by wh_id
    having n_ahead + n_reset > 0
"""

VOLUME_ANOMALIES = """
    with products as (
        select nm_id, count(distinct shk_id) as n_items,
            array(select volume_ml from product_volumes v where v.nm_id = p.nm_id) as volumes
        from shk_products p
        where nm_id is not null
        group by nm_id
    )
    select nm_id, n_items, len(volumes) as n_measurements,
        list_min([v for v in volumes if v > 0]) as min_volume_ml,
        list_max([v for v in volumes if v > 0]) as max_volume_ml,
        case
            when n_measurements = 0 then 'missing'
            when min_volume_ml is null then 'unusable'
            when max_volume_ml >= 100 * min_volume_ml then 'unit_mixup'
            when max_volume_ml > min_volume_ml then 'conflicting'
        end as finding
    from products
    where finding is not null
"""
