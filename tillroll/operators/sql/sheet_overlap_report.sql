with w as (
    select sheet, invoice as invoice_id, cast(invoice_date as date) as event_date
    from workbook_rows
    where invoice is not null and stock_code is not null and quantity is not null
      and invoice_date is not null and price is not null and country is not null
      and (customer_id is null or customer_id = floor(customer_id))
),
i as (
    select event_date, invoice_id,
           count(*) filter (where sheet = 'Y2009-2010') as l1,
           count(*) filter (where sheet = 'Y2010-2011') as l2
    from w group by 1, 2
)
select event_date, sum(l1) as lines_first_sheet, sum(l2) as lines_second_sheet,
       count(*) filter (where l1 > 0 and l2 > 0) as invoice_count
from i group by event_date
having sum(l1) > 0 and sum(l2) > 0
