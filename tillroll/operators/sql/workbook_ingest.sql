select sheet, sheet_row, invoice as invoice_id, stock_code, description, quantity, invoice_date,
       cast(cast(price as varchar) as decimal(10, 2)) as unit_price,
       cast(customer_id as bigint) as customer_id, country
from workbook_rows
where invoice is not null and stock_code is not null and quantity is not null
  and invoice_date is not null and price is not null and country is not null
  and (customer_id is null or customer_id = floor(customer_id))
