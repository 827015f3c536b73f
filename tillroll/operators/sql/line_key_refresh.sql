-- Line-keyed refresh from a start built on lines loaded up to 2011-06-01: only the newer
-- lines are numbered (restarting at 1 per invoice) and they replace start rows by key.
with stg as (
    select invoice_id, upper(trim(stock_code, ' ')) as stock_code, quantity, invoice_date as invoice_ts,
           unit_price, customer_id, country, _loaded_at
    from raw_invoice
),
cls as (
    select s.invoice_id, s.stock_code, s.country, cast(s.invoice_ts as date) as invoice_date,
           case when starts_with(s.invoice_id, 'C') then 'return'
                when l.stock_code is not null then l.product_type
                when s.unit_price = 0 then 'adjustment' else 'sale' end as transaction_type,
           l.stock_code is null as is_merchandise, s.quantity, s.unit_price,
           cast(s.quantity * s.unit_price as decimal(18, 2)) as line_amount,
           coalesce(s.customer_id, -1) as customer_id, s.invoice_ts, s._loaded_at
    from stg s left join stock_code_type l on s.stock_code = l.stock_code
),
start_rows as (select * from cls where _loaded_at <= timestamp '2011-06-01 00:00:00'),
mark as (select max(_loaded_at) as m from start_rows),
batch_rows as (select * from cls where (select m from mark) is null or _loaded_at > (select m from mark)),
numbered_start as (
    select *, cast(row_number() over (partition by invoice_id order by invoice_ts nulls first,
        stock_code nulls first, quantity nulls first, unit_price nulls first, customer_id,
        country nulls first, _loaded_at nulls first) as integer) as line_number
    from start_rows
),
numbered_batch as (
    select *, cast(row_number() over (partition by invoice_id order by invoice_ts nulls first,
        stock_code nulls first, quantity nulls first, unit_price nulls first, customer_id,
        country nulls first, _loaded_at nulls first) as integer) as line_number
    from batch_rows
),
merged as (
    select s.* from numbered_start s
    where not exists (select 1 from numbered_batch b where b.invoice_id = s.invoice_id and b.line_number = s.line_number)
    union all
    select * from numbered_batch
)
select invoice_id, stock_code, country, invoice_date, transaction_type, is_merchandise, quantity, unit_price,
       line_amount, customer_id, line_number, invoice_ts, _loaded_at
from merged
