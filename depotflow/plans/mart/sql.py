"""DuckDB reference SQL defining the expected results of the mart queries."""

DAILY_TOTALS = """(
    select wh_id, dt_date, coalesce(sum(qty_export), 0)::bigint as total_qty_export
    from center_daily group by all
)"""

_NEW_LOAD = f"""(
    select * from {DAILY_TOTALS}
    where dt_date >= (select coalesce(max(dt_date), date '1970-01-01') from export_mart)
)"""

_IS_CURRENT = """
    row_number() over (partition by wh_id, dt_date order by dt_load desc, total_qty_export desc) = 1
"""

_CURRENT_MART = f"(select * from export_mart qualify {_IS_CURRENT})"

_DATE_PATTERN = r"^\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$"

_ACCEPTED_ELEMENTS = rf"""(
    with arrays as (
        select doc_id, sent_at,
            case when json_valid(doc_text) then json_extract(doc_text, '$[*]') end as elements
        from import_docs
    ), elements as (
        select doc_id, sent_at,
            (generate_subscripts(elements, 1) - 1)::int as element_no, unnest(elements) as j
        from arrays
    ), typed as (
        select *,
            try_cast(regexp_extract(j ->> 'wh_id', '^[+-]?\d+$') as int)::bigint as wh_id,
            try_cast(regexp_extract(j ->> 'dt_date', '{_DATE_PATTERN}')[:10] as date) as dt_date,
            try_cast(regexp_extract(j ->> 'total_qty_export', '^[+-]?\d+$') as bigint)
                as total_qty_export
        from elements
    )
    select * from typed
    qualify bool_and(
        json_type(j) = 'OBJECT'
        and ((j ->> 'wh_id') is null) = (wh_id is null)
        and ((j ->> 'dt_date') is null) = (dt_date is null)
        and ((j ->> 'total_qty_export') is null) = (total_qty_export is null)
    ) over (partition by doc_id)
)"""

_NUMBERED_COLUMNS = """
    row_number() over (order by wh_id, dt_date) - 1 as "index",
    wh_id, dt_date::timestamp as dt_date, total_qty_export
"""

REFRESHED_MART = f"""
    select wh_id, dt_date,
        coalesce(new.total_qty_export, old.total_qty_export) as total_qty_export,
        new.total_qty_export is not null as refreshed
    from {_NEW_LOAD} new full join {_CURRENT_MART} old using (wh_id, dt_date)
"""

NUMBERED_NEW_LOAD = f"select {_NUMBERED_COLUMNS} from {_NEW_LOAD}"

NUMBERED_MART = f"select {_NUMBERED_COLUMNS} from {_CURRENT_MART}"

IMPORTED_NEW_LOAD = f"""
    select null::bigint as "index", wh_id, dt_date::timestamp as dt_date, total_qty_export
    from {_NEW_LOAD} where try_cast(wh_id as int) is not null
"""

IMPORTED_ELEMENTS = f"""
    select doc_id, element_no, wh_id, dt_date::timestamp as dt_date, total_qty_export
    from {_ACCEPTED_ELEMENTS}
"""

INSERTED_KEYS = f"""
    select wh_id, dt_date, coalesce(total_qty_export, 0) as total_qty_export, doc_id
    from {_ACCEPTED_ELEMENTS} anti join export_mart using (wh_id, dt_date)
    where wh_id is not null and dt_date is not null
    qualify row_number() over (partition by wh_id, dt_date order by sent_at, doc_id, element_no) = 1
"""

MART_DOCUMENTS = """
    with numbered as (
        select *,
            row_number() over (partition by dt_load order by wh_id, dt_date, total_qty_export) as n,
            printf(
                '{"wh_id":%d,"dt_date":"%sT00:00:00","total_qty_export":%d}',
                wh_id, dt_date::varchar, total_qty_export
            ) as element
        from export_mart
    )
    select dt_load, (n - 1) // 1000 as doc_no, count(*)::int as n_elements,
        '[' || string_agg(element, ',' order by n) || ']' as doc_text
    from numbered
    group by all
"""

MERGED_VERSIONS = f"""
    select *, count(*) over (partition by wh_id, dt_date) as n_versions
    from export_mart qualify {_IS_CURRENT}
"""

NEWEST_LOAD_CHANGES = f"""
    select wh_id, dt_date, new.total_qty_export, old.total_qty_export as previous_total
    from export_mart new
    left join (
        select * from export_mart where dt_load < (select max(dt_load) from export_mart)
        qualify {_IS_CURRENT}
    ) old using (wh_id, dt_date)
    where new.dt_load = (select max(dt_load) from export_mart)
"""

REBUILT_MART = f"select * from {DAILY_TOTALS} where dt_date >= date '1970-01-01'"

REPAIRED_KEYS = f"""
    select wh_id, dt_date,
        mart.total_qty_export as old_total,
        coalesce(sum(qty_export), 0)::bigint as total_qty_export,
        count(*) filter (mart.dt_load is null or source.dt_load > mart.dt_load) as n_late_rows
    from center_daily source left join {_CURRENT_MART} mart using (wh_id, dt_date)
    where dt_date < (select max(dt_date) from export_mart)
    group by all
    having n_late_rows > 0
"""

MORNING_LOADS = """
    with runs as (
        select last_day - unnest(range(7))::int + time '06:15' as run_at
        from (select max(dt_load)::date as last_day from center_daily)
    ), marked as (
        select run_at, greatest(date '1970-01-01', (
            select max(dt_date) from center_daily
            where dt_load <= run_at - interval 1 day and run_at > (select min(run_at) from runs)
        )) as mark
        from runs
    )
    select run_at, wh_id, dt_date, mark,
        coalesce(sum(qty_export), 0)::bigint as total_qty_export,
        run_at = max(run_at) over (partition by wh_id, dt_date) as is_current
    from marked join center_daily on dt_load <= run_at and dt_date >= mark
    group by run_at, wh_id, dt_date, mark
"""

MART_DRIFT = f"""
    select wh_id, dt_date,
        source.total_qty_export as source_total,
        mart.total_qty_export as mart_total,
        coalesce(source_total, 0) - coalesce(mart_total, 0) as difference,
        case
            when mart_total is null then 'missing_in_mart'
            when source_total is null then 'missing_in_source'
            else 'different'
        end as finding
    from {DAILY_TOTALS} source full join {_CURRENT_MART} mart using (wh_id, dt_date)
    where source_total is distinct from mart_total
        and dt_date >= (select min(dt_date) from center_daily)
        and dt_date <= (select max(dt_date) from center_daily)
        and dt_date >= (select min(dt_date) from export_mart)
        and dt_date <= (select max(dt_date) from export_mart)
"""

LOAD_HISTORY = """
    select dt_load, count(*) as n_rows, count(distinct wh_id) as n_warehouses,
        min(dt_date) as first_day, max(dt_date) as last_day,
        coalesce(lead(dt_load::date) over w = dt_load::date, false) as ran_again,
        greatest(lead(dt_load::date) over w - dt_load::date - 1, 0)::int as n_days_skipped
    from export_mart
    group by dt_load
    window w as (order by dt_load)
"""

DAILY_RUN_LEDGER = f"""
    select *, 1 as times_completed from (
        select unnest(['mart_load', 'export']) as task, count(*) as n_rows from {_NEW_LOAD}
        union all
        select 'quality', count(distinct dt_date) from center_daily
        union all
        select 'retention', count(*) from stage_log
        where dt_load::date + interval 14 day <= (select max(dt_load) from stage_log)
    )
"""
