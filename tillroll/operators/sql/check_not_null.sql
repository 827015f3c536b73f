select 'invoice_id' as column_name, count(*) filter (where invoice_id is null) as null_rows from raw_invoice
union all select 'stock_code', count(*) filter (where stock_code is null) from raw_invoice
union all select 'quantity', count(*) filter (where quantity is null) from raw_invoice
union all select 'invoice_date', count(*) filter (where invoice_date is null) from raw_invoice
union all select 'unit_price', count(*) filter (where unit_price is null) from raw_invoice
union all select 'country', count(*) filter (where country is null) from raw_invoice
