with fact as ({fact_lines})
select cast(date_trunc('month', invoice_date) as date) as invoice_month,
       count(*) as line_count,
       count(*) filter (where customer_id = -1) as guest_lines,
       cast(count(*) filter (where customer_id = -1) as double) / count(*) as guest_share,
       coalesce(sum(line_amount), 0) as net_revenue,
       coalesce(sum(line_amount) filter (where customer_id = -1), 0) as guest_net_revenue
from fact
group by 1
