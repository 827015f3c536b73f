with fact as ({fact_lines}),
products as ({dim_products}),
customers as ({dim_customers})
select 'invoice_date' as child_column,
       count(*) filter (where invoice_date is not null
                        and not (invoice_date between date '2009-01-01' and date '2012-12-31')) as orphan_rows
from fact
union all
select 'stock_code', count(*) filter (where stock_code is not null
                                      and stock_code not in (select stock_code from products where stock_code is not null))
from fact
union all
select 'customer_id', count(*) filter (where customer_id is not null
                                       and customer_id not in (select customer_id from customers where customer_id is not null))
from fact
