select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       _loaded_at, count(*) as copies
from raw_invoice
group by all
having count(*) > 1
