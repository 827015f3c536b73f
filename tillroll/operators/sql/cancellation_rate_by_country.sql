with fact as ({fact_lines})
select country,
       count(distinct invoice_id) as total_invoice_count,
       count(distinct invoice_id) filter (where transaction_type = 'return') as cancelled_invoice_count,
       cast(count(distinct invoice_id) filter (where transaction_type = 'return') as double)
           / count(distinct invoice_id) as cancellation_rate
from fact
group by country
