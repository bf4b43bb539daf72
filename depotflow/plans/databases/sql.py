"""DuckDB reference SQL for the database migration and replication jobs."""

from depotflow.plans.topic.sql import PARTNER_WAREHOUSE_IDS
from depotflow.schemas import QUANTITY_COLUMNS

REPLICATED_ROWS = f"""
    select if(dt_load <= (select max(dt_load) from state_log) - interval 1 day, 1, 2) as run_no,
        shk_id, date_trunc('millisecond', dt) as dt, is_deleted, state_id, wh_id::int as wh_id,
        coalesce(wh_name, '') as wh_name, 'shkOnPlace_kafka' as entry
    from state_log left join warehouse_names using (wh_id)
    where wh_id in {PARTNER_WAREHOUSE_IDS} and wh_id between 0 and 2147483647
        and shk_id >= 0 and is_deleted between 0 and 65535
"""

_MIGRATED_COLUMNS = {
    "center_daily": ["dt_date", "wh_id", "office_id", *QUANTITY_COLUMNS, "dt_load"],
    "warehouses": ["wh_id", "is_partner_sc"],
    "warehouse_names": ["wh_id", "wh_name"],
    "mart": ["wh_id", "dt_date", "total_qty_export"],
}

MIGRATION_SUMMARY = """
    with mart as (
        select wh_id, dt_date, coalesce(sum(qty_export), 0) as total_qty_export
        from center_daily group by wh_id, dt_date
    )
""" + "union all".join(
    f"""
    select '{table}' as table_name, '{column}' as column_name, count(*) as n_rows,
        count(*) - count({column}) as n_null, count(distinct {column}) as n_distinct,
        {f"coalesce(sum({column}), 0)" if "qty" in column else "null"}::bigint as total
    from {table}
    """ for table, columns in _MIGRATED_COLUMNS.items() for column in columns
)
