with fact as ({fact_lines}),
firsts as (
    select customer_id, cast(date_trunc('month', min(invoice_date)) as date) as first_month
    from raw_invoice where customer_id is not null group by customer_id
)
select f.first_month, count(distinct f.customer_id) as new_customers,
       coalesce(sum(x.line_amount), 0) as first_month_net_revenue
from firsts f
left join fact x on x.customer_id = f.customer_id
  and cast(date_trunc('month', x.invoice_date) as date) = f.first_month
group by f.first_month
