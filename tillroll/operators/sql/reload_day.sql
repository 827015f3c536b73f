select * from raw_invoice where cast(invoice_date as date) <> date '2011-11-15'
union all
select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       timestamp '2011-12-10 06:00:00' as _loaded_at
from ({workbook_ingest}) w
where cast(invoice_date as date) = date '2011-11-15'
