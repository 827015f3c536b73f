select cast(date_trunc('month', invoice_date) as date) as event_month,
       count(*) as line_count,
       count(distinct invoice_id) as invoice_count,
       min(cast(invoice_date as date)) as oldest_event_date,
       cast(max(date_diff('day', cast(invoice_date as date), cast(_loaded_at as date))) as integer) as max_delay_days
from raw_invoice
where _loaded_at > timestamp '2011-06-01 00:00:00'
group by 1
