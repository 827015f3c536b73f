with pairs as (
    select cast(date_trunc('month', invoice_date) as date) as event_month,
           cast(date_trunc('month', _loaded_at) as date) as load_month,
           count(*) as line_count, sum(line_amount) as added
    from ({fact_lines}) group by 1, 2
)
select p.event_month, p.load_month, p.line_count, p.added,
       (select sum(e.added) from pairs e where e.event_month = p.event_month and e.load_month <= p.load_month)
from pairs p
