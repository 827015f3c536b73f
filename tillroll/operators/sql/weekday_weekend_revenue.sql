with fact as ({fact_lines})
select cast(isodow(invoice_date) as integer) as day_of_week, dayname(invoice_date) as day_name,
       isodow(invoice_date) in (6, 7) as is_weekend,
       count(distinct invoice_date) as trading_days, count(*) as line_count,
       count(distinct invoice_id) as total_invoice_count, coalesce(sum(line_amount), 0) as net_revenue
from fact
group by 1, 2, 3
