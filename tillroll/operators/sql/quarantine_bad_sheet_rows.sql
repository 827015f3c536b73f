select sheet, sheet_row,
       case
           when invoice is null then 'missing_invoice'
           when stock_code is null then 'missing_stock_code'
           when quantity is null then 'missing_quantity'
           when invoice_date is null then 'missing_invoice_date'
           when price is null then 'missing_price'
           when country is null then 'missing_country'
           else 'fractional_customer_id'
       end as reason
from workbook_rows
where invoice is null or stock_code is null or quantity is null or invoice_date is null
   or price is null or country is null
   or (customer_id is not null and customer_id <> floor(customer_id))
