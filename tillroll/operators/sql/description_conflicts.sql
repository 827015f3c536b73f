with d as (
    select upper(trim(stock_code, ' ')) as stock_code, description, max(invoice_date) as ts
    from raw_invoice where description is not null group by 1, 2
)
select stock_code, count(*) as description_count,
       arg_max(description, row(ts, description)) as current_description
from d group by stock_code having count(*) >= 2
