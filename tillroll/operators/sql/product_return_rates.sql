with fact as ({fact_lines}),
p as (
    select stock_code,
           coalesce(sum(quantity) filter (where transaction_type = 'sale'), 0) as sold_quantity,
           -coalesce(sum(quantity) filter (where transaction_type = 'return'), 0) as returned_quantity
    from fact
    where is_merchandise
    group by stock_code
    having count(*) filter (where transaction_type = 'sale') > 0
)
select stock_code, sold_quantity, returned_quantity,
       case when sold_quantity > 0 then cast(returned_quantity as double) / sold_quantity end as return_rate
from p
