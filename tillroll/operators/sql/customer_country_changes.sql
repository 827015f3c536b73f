with c as (
    select customer_id, country, count(*) as line_count,
           min(invoice_date) as first_seen_ts, max(invoice_date) as last_seen_ts
    from raw_invoice where customer_id is not null group by 1, 2
),
k as (
    select customer_id, count(*) as n, arg_max(country, row(last_seen_ts, country)) as current_country
    from c group by customer_id
)
select c.customer_id, c.country, c.line_count, c.first_seen_ts, c.last_seen_ts,
       c.country = k.current_country as is_current
from c join k on c.customer_id = k.customer_id
where k.n >= 2
