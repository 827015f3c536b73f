with landed as (
    select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
    from raw_invoice where cast(invoice_date as date) = date '2011-11-15'
),
source as (
    select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
    from ({workbook_ingest}) w where cast(invoice_date as date) = date '2011-11-15'
),
l as (select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, count(*) as n, sum(unit_price * quantity) as amt from landed group by all),
s as (select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, count(*) as n, sum(unit_price * quantity) as amt from source group by all),
j as (
    select coalesce(l.invoice_id, s.invoice_id) as invoice_id, l.n as ln, s.n as sn, l.amt as la, s.amt as sa
    from l full outer join s
      on l.invoice_id is not distinct from s.invoice_id and l.stock_code is not distinct from s.stock_code
     and l.description is not distinct from s.description and l.quantity is not distinct from s.quantity
     and l.invoice_date is not distinct from s.invoice_date and l.unit_price is not distinct from s.unit_price
     and l.customer_id is not distinct from s.customer_id and l.country is not distinct from s.country
),
p as (
    select invoice_id, coalesce(sum(ln), 0) as landed_lines, coalesce(sum(sn), 0) as source_lines,
           coalesce(sum(la), 0) as landed_amount, coalesce(sum(sa), 0) as source_amount,
           bool_or(coalesce(ln, 0) <> coalesce(sn, 0)) as differs
    from j group by invoice_id
)
select invoice_id,
       case when landed_lines = 0 then 'added' when source_lines = 0 then 'removed'
            when differs then 'changed' else 'same' end as status,
       landed_lines, source_lines, landed_amount, source_amount
from p
