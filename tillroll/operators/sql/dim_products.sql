with stg as (
    select upper(trim(stock_code, ' ')) as stock_code, description, invoice_date as invoice_ts
    from raw_invoice
),
p as (
    select stock_code,
           arg_max(description, row(description is not null, invoice_ts, description)) as description,
           min(invoice_ts) as first_invoice_ts,
           max(invoice_ts) as last_invoice_ts
    from stg
    group by stock_code
)
select p.stock_code, p.description, coalesce(l.product_type, 'merchandise') as product_type,
       l.stock_code is null as is_merchandise, p.first_invoice_ts, p.last_invoice_ts
from p left join stock_code_type l on p.stock_code = l.stock_code
