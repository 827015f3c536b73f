with fact as ({fact_lines})
select stock_code, country, invoice_date as report_date,
       transaction_type = 'return' as is_cancelled, is_merchandise,
       sum(quantity) as total_quantity,
       coalesce(sum(quantity) filter (where transaction_type = 'adjustment'), 0) as adjustment_quantity,
       coalesce(sum(line_amount), 0) as line_revenue
from fact
group by 1, 2, 3, 4, 5
