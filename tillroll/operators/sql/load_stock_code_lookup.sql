select stock_code, product_type
from stock_code_type
where (select count(*) filter (where stock_code is null or product_type is null
                                  or product_type not in ('postage', 'fee', 'adjustment', 'charity', 'voucher', 'test', 'other'))
       from stock_code_type) = 0
  and (select count(*) - count(distinct stock_code) from stock_code_type) = 0
