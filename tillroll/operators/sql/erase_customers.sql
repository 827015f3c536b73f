-- The fact over the landed lines, with the customer of most lines turned into a guest.
with most as (
    select customer_id from raw_invoice where customer_id is not null
    group by customer_id order by count(*) desc, customer_id limit 1
),
raw_invoice as (
    select * replace (case when customer_id in (select customer_id from most) then null else customer_id end as customer_id)
    from raw_invoice
)
select * from ({fact_lines}) f
