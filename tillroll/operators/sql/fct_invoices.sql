with fact as ({fact_lines})
select
    invoice_id,
    arg_min(customer_id, line_number) as customer_id,
    arg_min(country, line_number) as country,
    min(invoice_date) as invoice_date,
    starts_with(invoice_id, 'C') as is_cancelled,
    count(*) as line_count,
    count(distinct stock_code) as distinct_product_count,
    sum(quantity) as total_quantity,
    coalesce(sum(line_amount) filter (where is_merchandise), 0) as merchandise_revenue,
    coalesce(sum(line_amount) filter (where not is_merchandise), 0) as non_merchandise_revenue,
    coalesce(sum(line_amount), 0) as net_revenue
from fact
group by invoice_id
