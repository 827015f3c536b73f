-- The fact over the landed lines and the sheet's lines of later days.
with raw_invoice as (
    select * from raw_invoice
    union all
    select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, timestamp '2011-12-10 06:00:00'
    from ({workbook_ingest}) w
    where cast(invoice_date as date) > (select coalesce(max(cast(invoice_date as date)), date '0001-01-01') from raw_invoice)
)
select * from ({fact_lines}) f
