with fact as ({fact_lines})
select
    country as country,
    coalesce(sum(line_amount) filter (where transaction_type <> 'return'), 0) as gross_revenue,
    -coalesce(sum(line_amount) filter (where transaction_type = 'return'), 0) as cancelled_revenue,
    coalesce(sum(line_amount), 0) as net_revenue,
    coalesce(sum(line_amount) filter (where is_merchandise), 0) as merchandise_revenue,
    coalesce(sum(line_amount) filter (where not is_merchandise), 0) as non_merchandise_revenue,
    count(distinct invoice_id) as total_invoice_count,
    count(distinct invoice_id) filter (where transaction_type = 'return') as cancelled_invoice_count,
    coalesce(sum(quantity) filter (where transaction_type = 'adjustment'), 0) as adjustment_quantity
from fact
group by 1
