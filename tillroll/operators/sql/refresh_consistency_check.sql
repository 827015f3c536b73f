with refreshed as ({line_key_refresh}),
rebuilt as ({fact_lines}),
a as (
    select invoice_id, stock_code, country, invoice_date, transaction_type, is_merchandise, quantity,
           unit_price, line_amount, customer_id, invoice_ts, count(*) as n
    from refreshed group by all
),
b as (
    select invoice_id, stock_code, country, invoice_date, transaction_type, is_merchandise, quantity,
           unit_price, line_amount, customer_id, invoice_ts, count(*) as n
    from rebuilt group by all
),
differs as (
    select distinct coalesce(a.invoice_id, b.invoice_id) as invoice_id
    from a full outer join b
      on a.invoice_id is not distinct from b.invoice_id and a.stock_code is not distinct from b.stock_code
     and a.country is not distinct from b.country and a.invoice_date is not distinct from b.invoice_date
     and a.transaction_type is not distinct from b.transaction_type
     and a.is_merchandise is not distinct from b.is_merchandise and a.quantity is not distinct from b.quantity
     and a.unit_price is not distinct from b.unit_price and a.line_amount is not distinct from b.line_amount
     and a.customer_id is not distinct from b.customer_id and a.invoice_ts is not distinct from b.invoice_ts
    where coalesce(a.n, 0) <> coalesce(b.n, 0)
)
select d.invoice_id,
       (select count(*) from refreshed r where r.invoice_id = d.invoice_id) as refreshed_lines,
       (select count(*) from rebuilt r where r.invoice_id = d.invoice_id) as rebuilt_lines,
       (select coalesce(sum(line_amount), 0) from refreshed r where r.invoice_id = d.invoice_id) as refreshed_amount,
       (select coalesce(sum(line_amount), 0) from rebuilt r where r.invoice_id = d.invoice_id) as rebuilt_amount
from differs d
