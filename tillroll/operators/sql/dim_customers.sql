select customer_id,
       arg_max(country, row(invoice_date, country)) as country,
       min(invoice_date) as first_invoice_ts,
       max(invoice_date) as last_invoice_ts,
       cast(min(invoice_date) as date) as first_invoice_date
from raw_invoice
where customer_id is not null
group by customer_id
union all
select -1, 'UNKNOWN', null, null, null
