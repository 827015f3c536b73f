select * from raw_invoice
where cast(invoice_date as date) between date '2011-03-01' and date '2011-05-31'
