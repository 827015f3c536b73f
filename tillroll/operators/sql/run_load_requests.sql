with req as (
    select *,
           (mode = 'backfill' and load_date is null)
           or (mode = 'date' and load_date is not null
               and regexp_full_match(load_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               and try_strptime(load_date, '%Y-%m-%d') is not null
               and strftime(try_strptime(load_date, '%Y-%m-%d'), '%Y-%m-%d') = load_date) as ok
    from load_requests
),
valid as (select * from req where ok),
last_backfill as (
    select requested_at, request_id from valid where mode = 'backfill'
    order by requested_at desc, request_id desc limit 1
),
later as (
    select v.* from valid v
    where v.mode = 'date'
      and not exists (
          select 1 from last_backfill b
          where (v.requested_at, v.request_id) <= (b.requested_at, b.request_id)
      )
),
days as (
    select cast(load_date as date) as d, arg_max(requested_at, row(requested_at, request_id)) as stamp
    from later group by 1
),
wb as ({workbook_ingest}),
base as (
    select invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
           (select requested_at from last_backfill) as _loaded_at
    from wb where exists (select 1 from last_backfill)
    union all
    select * from raw_invoice where not exists (select 1 from last_backfill)
)
select * from base where cast(invoice_date as date) not in (select d from days)
union all
select w.invoice_id, w.stock_code, w.description, w.quantity, w.invoice_date, w.unit_price, w.customer_id,
       w.country, days.stamp as _loaded_at
from wb w join days on cast(w.invoice_date as date) = days.d
