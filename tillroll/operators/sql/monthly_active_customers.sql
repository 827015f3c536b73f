with fact as ({fact_lines}),
firsts as (
    select customer_id, cast(min(invoice_date) as date) as first_invoice_date
    from raw_invoice where customer_id is not null group by customer_id
),
m as (select distinct cast(date_trunc('month', invoice_date) as date) as invoice_month from fact),
act as (
    select distinct cast(date_trunc('month', invoice_date) as date) as invoice_month, customer_id
    from fact where customer_id <> -1 and transaction_type <> 'return'
),
a as (
    select act.invoice_month, count(*) as active_customers,
           count(*) filter (where f.first_invoice_date < act.invoice_month) as returning_customers
    from act left join firsts f on act.customer_id = f.customer_id group by 1
),
g as (
    select cast(date_trunc('month', invoice_date) as date) as invoice_month,
           count(distinct invoice_id) as guest_invoices
    from fact where customer_id = -1 group by 1
)
select m.invoice_month, coalesce(a.active_customers, 0) as active_customers,
       coalesce(a.returning_customers, 0) as returning_customers,
       coalesce(g.guest_invoices, 0) as guest_invoices
from m left join a on m.invoice_month = a.invoice_month left join g on m.invoice_month = g.invoice_month
