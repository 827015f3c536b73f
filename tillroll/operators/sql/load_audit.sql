select _loaded_at,
       count(*) as line_count,
       count(distinct invoice_id) as invoice_count,
       cast(min(invoice_date) as date) as first_event_date,
       cast(max(invoice_date) as date) as last_event_date,
       count(*) filter (where _loaded_at > invoice_date + interval 36 hour) as late_lines,
       count(*) filter (where customer_id is null) as guest_lines
from raw_invoice
group by _loaded_at
