with fact as ({fact_lines}),
cal as ({dim_date}),
products as ({dim_products}),
customers as ({dim_customers})
select f.*, c.year, c.quarter, c.month, c.day_name, c.is_weekend,
       p.description as product_description, p.product_type,
       k.country as customer_country, k.first_invoice_date as customer_first_invoice_date
from fact f
left join cal c on f.invoice_date = c.date_day
left join products p on f.stock_code = p.stock_code
left join customers k on f.customer_id = k.customer_id
