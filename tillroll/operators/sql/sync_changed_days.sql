-- The fact over the landed lines, after every day that differs took the sheet's lines.
with sheet as (select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country from ({workbook_ingest}) w),
landed as (select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country from raw_invoice),
days as (
    select distinct cast(invoice_date as date) as day
    from ((select * from sheet except all select * from landed) union all (select * from landed except all select * from sheet)) d
),
raw_invoice as (
    select * from raw_invoice where cast(invoice_date as date) not in (select day from days)
    union all
    select *, timestamp '2011-12-10 06:00:00' from sheet where cast(invoice_date as date) in (select day from days)
)
select * from ({fact_lines}) f
