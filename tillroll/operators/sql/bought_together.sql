with baskets as materialized (
    select distinct invoice_id, stock_code from ({fact_lines}) where transaction_type = 'sale'
),
reach as (select stock_code, count(*) as n from baskets group by stock_code),
pairs as (
    select a.stock_code, b.stock_code as other, count(*) as n
    from baskets a join baskets b on a.invoice_id = b.invoice_id and a.stock_code <> b.stock_code
    group by 1, 2
),
ranked as (select *, row_number() over (partition by stock_code order by n desc, other) as position from pairs)
select r.stock_code, cast(r.position as integer), r.other, r.n, r.n / a.n,
       (r.n / a.n) / (b.n / (select count(distinct invoice_id) from baskets))
from ranked r join reach a on a.stock_code = r.stock_code join reach b on b.stock_code = r.other
where r.position <= 5
