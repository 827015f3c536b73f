with fact as ({fact_lines}),
detail as ({mart_daily_transaction_detail})
select 'fct_invoice_lines' as table_name, 'invoice_id,line_number' as key_columns,
       (select count(*) from (select 1 from fact group by invoice_id, line_number having count(*) > 1)) as repeated_keys
union all
select 'mart_daily_transaction_detail', 'stock_code,country,report_date,is_cancelled,is_merchandise',
       (select count(*) from (select stock_code, country, report_date, is_cancelled, is_merchandise from detail group by all having count(*) > 1)) as repeated_keys
