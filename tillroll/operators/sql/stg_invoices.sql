select invoice_id, upper(trim(stock_code, ' ')) as stock_code, description, quantity,
       invoice_date as invoice_ts, unit_price, customer_id, country, _loaded_at
from raw_invoice
