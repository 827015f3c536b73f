-- Each distinct line as often as in the sheet that holds it most often.
with per_sheet as (select sheet, invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, count(*) as copies from ({workbook_ingest}) w group by all),
most as (select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, max(copies) as copies from per_sheet group by all)
select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, timestamp '2011-12-10 06:00:00' as _loaded_at
from (select *, unnest(range(copies)) from most) m
