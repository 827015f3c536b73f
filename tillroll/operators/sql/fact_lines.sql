-- Classified and numbered line fact over raw_invoice and stock_code_type.
select
    s.invoice_id,
    s.stock_code,
    s.country,
    cast(s.invoice_ts as date) as invoice_date,
    case
        when starts_with(s.invoice_id, 'C') then 'return'
        when l.stock_code is not null then l.product_type
        when s.unit_price = 0 then 'adjustment'
        else 'sale'
    end as transaction_type,
    l.stock_code is null as is_merchandise,
    s.quantity,
    s.unit_price,
    cast(s.quantity * s.unit_price as decimal(18, 2)) as line_amount,
    coalesce(s.customer_id, -1) as customer_id,
    cast(row_number() over (
        partition by s.invoice_id
        order by s.invoice_ts nulls first, s.stock_code nulls first, s.quantity nulls first,
                 s.unit_price nulls first, coalesce(s.customer_id, -1), s.country nulls first,
                 s._loaded_at nulls first
    ) as integer) as line_number,
    s.invoice_ts,
    s._loaded_at
from (
    select invoice_id, upper(trim(stock_code, ' ')) as stock_code, description, quantity,
           invoice_date as invoice_ts, unit_price, customer_id, country, _loaded_at
    from raw_invoice
) s
left join stock_code_type l on s.stock_code = l.stock_code
