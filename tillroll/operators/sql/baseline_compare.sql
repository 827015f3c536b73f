with monthly as ({mart_revenue_monthly}),
j as (
    select coalesce(m.invoice_month, b.invoice_mth) as invoice_month,
           b.net_revenue as baseline_net_revenue, m.net_revenue as actual_net_revenue,
           m.invoice_month is null as no_data, b.invoice_mth is null as no_base
    from monthly m full outer join revenue_baseline b on m.invoice_month = b.invoice_mth
)
select invoice_month, baseline_net_revenue, actual_net_revenue,
       actual_net_revenue - baseline_net_revenue as difference,
       case when no_base then 'missing_in_baseline' when no_data then 'missing_in_data' else 'differs' end as status
from j
where no_base or no_data or abs(actual_net_revenue - baseline_net_revenue) > 0.01
