with fact as materialized ({fact_lines}),
matched as (
    select r.*, s.invoice_id as sale_id, s.line_number as sale_line, s.invoice_date as sale_date,
           row_number() over (partition by r.invoice_id, r.line_number
                              order by s.invoice_ts desc, s.invoice_id desc, s.line_number desc) as choice
    from fact r
    left join fact s on s.customer_id = r.customer_id and s.stock_code = r.stock_code
        and s.invoice_ts <= r.invoice_ts and s.transaction_type <> 'return' and s.quantity > 0
        and r.customer_id <> -1
    where r.transaction_type = 'return'
)
select invoice_id, line_number, customer_id, stock_code, invoice_date, quantity, line_amount,
       sale_id, sale_line, sale_date, cast(invoice_date - sale_date as integer)
from matched where choice = 1
