with fact as ({fact_lines}),
daily as ({mart_revenue_daily}),
days as (
    select cast(d as date) as date_day
    from range((select min(invoice_date) from fact), (select max(invoice_date) from fact) + interval 1 day, interval 1 day) t(d)
),
counts as (select invoice_date, count(*) as line_count from fact group by 1)
select days.date_day, dayname(days.date_day) as day_name, isodow(days.date_day) in (6, 7) as is_weekend,
       coalesce(c.line_count, 0) as line_count,
       coalesce(gross_revenue, 0) as gross_revenue, coalesce(cancelled_revenue, 0) as cancelled_revenue,
       coalesce(net_revenue, 0) as net_revenue, coalesce(merchandise_revenue, 0) as merchandise_revenue,
       coalesce(non_merchandise_revenue, 0) as non_merchandise_revenue,
       coalesce(total_invoice_count, 0) as total_invoice_count,
       coalesce(cancelled_invoice_count, 0) as cancelled_invoice_count,
       coalesce(adjustment_quantity, 0) as adjustment_quantity
from days left join daily on days.date_day = daily.invoice_date
left join counts c on days.date_day = c.invoice_date
