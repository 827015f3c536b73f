select 'stg_invoices' as table_name, (select count(*) from raw_invoice) as row_count
union all select 'dim_date', 1461
union all select 'dim_customers', (select count(*) from ({dim_customers}) x)
union all select 'dim_products', (select count(*) from ({dim_products}) x)
union all select 'fct_invoice_lines', (select count(*) from raw_invoice)
union all select 'fct_invoices', (select count(distinct invoice_id) from raw_invoice)
union all select 'mart_revenue_daily', (select count(*) from ({mart_revenue_daily}) x)
union all select 'mart_revenue_monthly', (select count(*) from ({mart_revenue_monthly}) x)
union all select 'mart_revenue_by_country', (select count(*) from ({mart_revenue_by_country}) x)
union all select 'mart_daily_transaction_detail', (select count(*) from ({mart_daily_transaction_detail}) x)
union all select 'mart_customer_rfm', (select count(distinct customer_id) from raw_invoice)
