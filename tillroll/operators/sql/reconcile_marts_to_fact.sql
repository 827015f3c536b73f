with fact as ({fact_lines}),
totals as (
    select 'fct_invoices' as table_name, (select coalesce(sum(net_revenue), 0) from ({fct_invoices}) x) as table_total
    union all select 'mart_revenue_daily', (select coalesce(sum(net_revenue), 0) from ({mart_revenue_daily}) x)
    union all select 'mart_revenue_monthly', (select coalesce(sum(net_revenue), 0) from ({mart_revenue_monthly}) x)
    union all select 'mart_revenue_by_country', (select coalesce(sum(net_revenue), 0) from ({mart_revenue_by_country}) x)
    union all select 'mart_daily_transaction_detail', (select coalesce(sum(line_revenue), 0) from ({mart_daily_transaction_detail}) x)
)
select table_name, table_total, (select coalesce(sum(line_amount), 0) from fact) as fact_total,
       abs(table_total - (select coalesce(sum(line_amount), 0) from fact)) <= 0.01 as passed
from totals
