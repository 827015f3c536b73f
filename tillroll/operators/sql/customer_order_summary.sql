with fact as ({fact_lines})
select customer_id,
       count(distinct invoice_id) filter (where transaction_type <> 'return') as invoice_count,
       count(distinct invoice_id) filter (where transaction_type = 'return') as return_invoice_count,
       count(*) as line_count,
       sum(quantity) as total_quantity,
       coalesce(sum(line_amount) filter (where transaction_type <> 'return'), 0) as gross_revenue,
       -coalesce(sum(line_amount) filter (where transaction_type = 'return'), 0) as cancelled_revenue,
       coalesce(sum(line_amount), 0) as net_revenue,
       coalesce(sum(line_amount) filter (where is_merchandise), 0) as merchandise_revenue,
       min(invoice_date) as first_invoice_date,
       max(invoice_date) as last_invoice_date
from fact
where customer_id <> -1
group by customer_id
