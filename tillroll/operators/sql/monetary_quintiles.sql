with fact as ({fact_lines}),
v as (
    select customer_id, coalesce(sum(line_amount) filter (where is_merchandise), 0) as monetary
    from fact where customer_id <> -1 group by customer_id
)
select customer_id, monetary, cast(ntile(5) over (order by monetary, customer_id) as integer) as bucket
from v
