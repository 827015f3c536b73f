with fact as ({fact_lines}),
f as (
    select fact.*, l.stock_code is not null as in_lookup
    from fact left join (select distinct stock_code from stock_code_type) l on fact.stock_code = l.stock_code
)
select 'type_outside_list' as rule,
       count(*) filter (where transaction_type is null or transaction_type not in
           ('return', 'sale', 'adjustment', 'postage', 'fee', 'charity', 'voucher', 'test', 'other')) as violations
from f
union all select 'return_mismatch', count(*) filter (where coalesce(transaction_type = 'return', false) <> coalesce(starts_with(invoice_id, 'C'), false)) from f
union all select 'merchandise_flag', count(*) filter (where is_merchandise is distinct from (not in_lookup)) from f
union all select 'amount', count(*) filter (where line_amount is distinct from quantity * unit_price) from f
union all select 'null_customer', count(*) filter (where customer_id is null) from f
