with fact as materialized ({fact_lines}),
firsts as (
    select customer_id, cast(date_trunc('month', min(invoice_date)) as date) as cohort_month
    from raw_invoice where customer_id is not null group by customer_id
),
months as (
    select cast(unnest(generate_series(
        (select min(cohort_month) from firsts)::timestamp,
        (select date_trunc('month', max(invoice_date)) from fact)::timestamp, interval 1 month)) as date) as month
)
select f.cohort_month,
       cast(datediff('month', f.cohort_month, m.month) as integer),
       count(distinct f.customer_id),
       count(distinct x.customer_id) filter (where x.transaction_type <> 'return'),
       count(distinct x.customer_id) filter (where x.transaction_type <> 'return') / count(distinct f.customer_id),
       coalesce(sum(x.line_amount), 0)
from firsts f
join months m on m.month >= f.cohort_month
left join fact x on x.customer_id = f.customer_id and date_trunc('month', x.invoice_date) = m.month
group by f.cohort_month, m.month
