with fact as ({fact_lines})
select f.stock_code,
       coalesce(min(l.product_type), 'merchandise') as product_type,
       count(*) as line_count,
       coalesce(sum(quantity) filter (where transaction_type <> 'return'), 0) as sold_quantity,
       -coalesce(sum(quantity) filter (where transaction_type = 'return'), 0) as returned_quantity,
       coalesce(sum(line_amount), 0) as net_revenue,
       count(distinct invoice_id) as invoice_count,
       count(distinct customer_id) filter (where customer_id <> -1) as customer_count
from fact f left join stock_code_type l on f.stock_code = l.stock_code
group by f.stock_code
