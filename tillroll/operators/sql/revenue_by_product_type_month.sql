with fact as ({fact_lines})
select cast(date_trunc('month', invoice_date) as date) as invoice_month,
       coalesce(l.product_type, 'merchandise') as product_type,
       count(*) as line_count, sum(quantity) as total_quantity,
       coalesce(sum(line_amount), 0) as net_revenue,
       -coalesce(sum(line_amount) filter (where transaction_type = 'return'), 0) as cancelled_revenue
from fact f left join stock_code_type l on f.stock_code = l.stock_code
group by 1, 2
