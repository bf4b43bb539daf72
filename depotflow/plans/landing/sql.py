"""DuckDB reference SQL for the landing queries."""

from depotflow.plans.topic.sql import TIMESTAMP_PATTERN

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'

VALIDATED_LINES = rf"""(
    with split as (
        select *,
            regexp_replace(line_text, '\r$', '') as line,
            regexp_extract(line, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', ['a', 'b', 'c', 'd']) as r
        from state_csv_lines
    ), unquoted as (
        select *,
            [if(f like '"%', replace(f[2:-2], '""', '"'), f) for f in [r.a, r.b, r.c, r.d]] as field
        from split
    )
    select *,
        try_cast(regexp_extract(field[1], '^[+-]?\d+$') as bigint) as shk_id,
        field[2] as state_id,
        try_cast(regexp_extract(field[3], '^[+-]?\d+$') as bigint) as wh_id,
        date_trunc('second', try_cast(regexp_extract(field[4], '^{TIMESTAMP_PATTERN}$') as timestamp))
            as dt,
        line_no != 1 and shk_id is not null and wh_id is not null and dt is not null as is_good
    from unquoted
)"""

VALID_LINES = (
    f"(select shk_id, state_id, wh_id, dt from {VALIDATED_LINES} where is_good)"
)

LAYERS_AFTER_LANDING = f"""
    select 'stage' as layer, shk_id, state_id, wh_id, dt from stage_log
    union all
    select unnest(['stage', 'current']), * from {VALID_LINES}
"""

UPLOAD_AUDIT = f"""
    with files as (
        select file_id,
            bool_or(line_no = 1 and line in (header, chr(65279) || header)) as header_ok,
            count(*) filter (is_good) as n_good,
            count(*) filter (line_no != 1 and line = '') as n_empty,
            count(*) filter (line_no != 1 and line != '' and not is_good) as n_bad,
            list((line_no, line_text) order by line_no) as content
        from (select *, 'shk_id,state_id,wh_id,dt' as header from {VALIDATED_LINES})
        group by file_id
    )
    select * exclude (content),
        nullif(min(file_id) over (partition by content), file_id) as same_as_file_id
    from files
"""

LANDED_AND_PENDING = f"""
    select wh_id, state_id,
        count(*) filter (is_landed) as n_landed,
        count(*) filter (not is_landed) as n_pending,
        count(distinct shk_id) as n_items,
        max(dt) as last_dt
    from (
        select shk_id, state_id, wh_id, dt, true as is_landed from stage_log
        union all
        select *, false from {VALID_LINES}
    )
    group by all
"""

RETAINED_STAGE = """
    select * from stage_log
    where dt_load::date + interval 14 day > (select max(dt_load) from stage_log)
"""

STAGE_BY_LOAD_DAY = """
    select dt_load::date as load_day, count(*) as n_rows, count(distinct dt_load) as n_loads,
        count(distinct shk_id) as n_items, min(shk_id) as min_shk_id, max(shk_id) as max_shk_id
    from stage_log
    group by all
"""

EXPORTED_STAGE = """
    select * replace (date_trunc('second', dt) as dt, date_trunc('second', dt_load) as dt_load)
    from stage_log
"""

ENRICHED_HISTORY = """
    select shk_id, dt, is_deleted, state_id, wh_id,
        coalesce(wh_name, '') as wh_name, 'shkOnPlace_kafka' as entry
    from state_log left join warehouse_names using (wh_id)
"""
