select * from raw_invoice where cast(invoice_date as date) <> date '2011-11-15'
