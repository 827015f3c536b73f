with v as (
    select upper(trim(stock_code, ' ')) as norm, stock_code as spelling, count(*) as n
    from raw_invoice group by 1, 2
)
select norm as stock_code, count(*) as variant_count, list_sort(list(spelling)) as variants,
       sum(n) as line_count
from v group by norm having count(*) >= 2
