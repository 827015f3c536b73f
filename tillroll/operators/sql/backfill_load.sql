select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       timestamp '2011-12-10 06:00:00' as _loaded_at
from ({workbook_ingest}) w
