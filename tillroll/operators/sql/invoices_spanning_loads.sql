select invoice_id, count(distinct _loaded_at) as load_count, count(*) as line_count,
       min(_loaded_at) as first_loaded_at, max(_loaded_at) as last_loaded_at,
       cast(min(invoice_date) as date) as event_date
from raw_invoice
group by invoice_id
having count(distinct _loaded_at) >= 2
