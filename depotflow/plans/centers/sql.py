"""DuckDB reference SQL for the center queries. For models, covers only deterministic columns."""

from depotflow.plans.mart.sql import DAILY_TOTALS

MONTHLY_REPORT = """
    select
        ['warehouse_month', 'warehouse', 'month', 'total'][1 + grouping(wh_id, month_start)]
            as grain,
        wh_id, month_start,
        coalesce(sum(qty_export), 0)::bigint as total_qty_export,
        coalesce(sum(qty_arrived), 0)::bigint as total_qty_arrived,
        count(distinct office_id) as n_offices,
        count(distinct dt_date) as n_days
    from (select *, date_trunc('month', dt_date)::date as month_start from center_daily)
    group by cube (wh_id, month_start)
    having count(*) > 0
"""

WEEKLY_LEADERS = """
    with totals as (
        select date_trunc('week', dt_date)::date as week_start, wh_id,
            coalesce(sum(qty_export), 0)::bigint as total
        from center_daily group by all
    ), places as (
        select *, row_number() over (partition by week_start order by total desc, wh_id) as place
        from totals
    )
    select this.week_start, this.place::int as place, this.wh_id,
        (select coalesce(min(wh_name), '') from warehouse_names where wh_id = this.wh_id)
            as wh_name,
        this.total as total_qty_export,
        before.total as previous_total,
        before.place::int as previous_place
    from places this
    left join places before on before.wh_id = this.wh_id and before.week_start = this.week_start - 7
    where this.place <= 10
"""

BACKLOG = """
    with recursive days as (
        select wh_id, dt_date,
            coalesce(sum(qty_arrived), 0)::bigint as arrived,
            coalesce(sum(qty_export), 0)::bigint as exported,
            row_number() over (partition by wh_id order by dt_date) as n
        from center_daily group by wh_id, dt_date
    ), balances as (
        select distinct wh_id, 0::bigint as n, 0::bigint as backlog from days
        union all
        select days.wh_id, days.n, greatest(backlog + arrived - exported, 0)
        from balances join days on days.wh_id = balances.wh_id and days.n = balances.n + 1
    )
    select wh_id, dt_date, arrived, exported, backlog,
        (sum(exported) over (partition by wh_id order by dt_date range interval 6 day preceding))
            ::bigint as exported_7d
    from days join balances using (wh_id, n)
"""

EXPORTS_PER_EMPLOYEE = """
    with centers as (
        select wh_id,
            (select count(distinct employee_id) from partner_staff where wh_id = w.wh_id)
                as n_employees,
            (select count(distinct dt_date) from center_daily where wh_id = w.wh_id) as n_days,
            (select coalesce(sum(qty_export), 0)::bigint from center_daily where wh_id = w.wh_id)
                as total_qty_export
        from warehouses w
        where is_partner_sc = 1
    )
    select *, total_qty_export / nullif(n_employees * n_days, 0) as export_per_employee_day
    from centers
"""

TEST_WEEK_AND_BASELINE = f"""
    with days as (
        select *, (select max(dt_date) from center_daily) - dt_date as age from {DAILY_TOTALS}
    )
    select wh_id, dt_date, total_qty_export as actual, baseline
    from days
    join (select wh_id, avg(total_qty_export) as baseline from days where age > 7 group by wh_id)
        using (wh_id)
    where age between 1 and 7
"""

WORK_SHARES = """
    with sums as (
        select wh_id,
            sum(greatest(qty_export, 0)) as exported,
            sum(greatest(qty_arrived, 0)) as arrived,
            sum(greatest(qty_sort, 0)) as sorted,
            sum(greatest(qty_third_party_shipment, 0)) as third_party,
            sum(greatest(received_shks_qty, 0)) as received,
            exported + arrived + sorted + third_party + received as total
        from center_daily group by wh_id
    )
    select wh_id, exported / total as export_share, arrived / total as arrived_share,
        sorted / total as sort_share, third_party / total as third_party_share,
        received / total as received_share
    from sums
    where total > 0
"""
