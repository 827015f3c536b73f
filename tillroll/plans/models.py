"""Jobs that build the star schema, the marts and the analyses on top of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import demand, marts, purchases, rfm, star

from tillroll.session import new_workspace
from tillroll.sources.tables import read_by_month, read_lookup, read_raw, write_by_month


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.stg_invoices(read_raw(spark, tables_dir))


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified lines without line numbers: what every rollup reads."""
    return star.classify_lines(staged(spark, tables_dir), read_lookup(spark, tables_dir))


def line_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fct_invoice_lines(staged(spark, tables_dir), read_lookup(spark, tables_dir))


FACT_CLUSTER = ["invoice_date", "invoice_id", "line_number"]


def write_line_fact(lines: DataFrame, path: str) -> DataFrame:
    """Store the line fact partitioned by event month, clustered by day, invoice and line."""
    write_by_month(lines, path, "invoice_date", FACT_CLUSTER)
    return read_by_month(lines.sparkSession, path).select(*star.FACT_COLUMNS)


def stg_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of the landed lines."""
    return staged(spark, tables_dir)


def fct_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the line fact, store it by event month and return the stored table."""
    return write_line_fact(line_fact(spark, tables_dir), new_workspace(spark, "fct_invoice_lines"))


def fct_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the invoice fact, store it by event month clustered by invoice, return it."""
    path = new_workspace(spark, "fct_invoices")
    write_by_month(star.fct_invoices(line_fact(spark, tables_dir)), path, "invoice_date", ["invoice_id"])
    return read_by_month(spark, path).select(
        "invoice_id", "customer_id", "country", "invoice_date", "is_cancelled", "line_count",
        "distinct_product_count", "total_quantity", "merchandise_revenue",
        "non_merchandise_revenue", "net_revenue",
    )


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension over the default span."""
    return star.dim_date(spark)


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_customers(staged(spark, tables_dir))


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_products(staged(spark, tables_dir), read_lookup(spark, tables_dir))


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staged(spark, tables_dir)
    lookup = read_lookup(spark, tables_dir)
    return star.star_join(
        star.fct_invoice_lines(stg, lookup),
        star.dim_date(spark),
        star.dim_products(stg, lookup),
        star.dim_customers(stg),
    )


def mart_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_revenue_daily(classified(spark, tables_dir))


def mart_revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_revenue_monthly(classified(spark, tables_dir))


def mart_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_revenue_by_country(classified(spark, tables_dir))


def mart_daily_transaction_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.mart_daily_transaction_detail(classified(spark, tables_dir))


def revenue_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.revenue_quarterly(classified(spark, tables_dir))


def revenue_iso_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.revenue_iso_week(classified(spark, tables_dir))


def revenue_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.revenue_by_country_month(classified(spark, tables_dir))


def revenue_by_customer_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staged(spark, tables_dir)
    lines = star.classify_lines(stg, read_lookup(spark, tables_dir))
    return marts.revenue_by_customer_country(lines, star.dim_customers(stg))


def revenue_daily_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.revenue_daily_calendar(classified(spark, tables_dir), star.dim_date(spark))


def weekday_weekend_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.weekday_weekend_revenue(classified(spark, tables_dir), star.dim_date(spark))


def revenue_by_product_type_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staged(spark, tables_dir)
    lookup = read_lookup(spark, tables_dir)
    return marts.revenue_by_product_type_month(
        star.classify_lines(stg, lookup), star.dim_products(stg, lookup)
    )


def guest_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.guest_share_monthly(classified(spark, tables_dir))


def cancellation_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.cancellation_rate_by_country(classified(spark, tables_dir))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.customer_order_summary(classified(spark, tables_dir))


def product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.product_sales_summary(classified(spark, tables_dir), read_lookup(spark, tables_dir))


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.product_return_rates(classified(spark, tables_dir))


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staged(spark, tables_dir)
    lines = star.classify_lines(stg, read_lookup(spark, tables_dir))
    return marts.monthly_active_customers(lines, star.dim_customers(stg))


def new_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staged(spark, tables_dir)
    lines = star.classify_lines(stg, read_lookup(spark, tables_dir))
    return marts.new_customers_monthly(lines, star.dim_customers(stg))


def mart_customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.mart_customer_rfm(classified(spark, tables_dir))


def mart_customer_rfm_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.mart_customer_rfm_as_of(classified(spark, tables_dir), "2011-06-30")


def monetary_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.monetary_quintiles(classified(spark, tables_dir))


def rfm_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segment_summary(rfm.mart_customer_rfm(classified(spark, tables_dir)))


def check_rfm_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.check_rfm_consistency(rfm.mart_customer_rfm(classified(spark, tables_dir)))




def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.approx_daily_distinct_customers(classified(spark, tables_dir))


def approx_product_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.approx_product_reach(classified(spark, tables_dir))


def invoice_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per net-revenue band and month."""
    return marts.invoice_value_bands(star.fct_invoices(line_fact(spark, tables_dir)))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's net revenue grew as late lines were loaded."""
    return purchases.revenue_restatements(classified(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts of new customers and what they buy in each later month."""
    return purchases.customer_cohort_retention(classified(spark, tables_dir), dim_customers(spark, tables_dir))


def returns_matched_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned lines traced to the purchases they undo."""
    return purchases.returns_matched_to_sales(line_fact(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products most often bought with each product."""
    return purchases.bought_together(classified(spark, tables_dir))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quantity each product is expected to sell in each of the next four weeks."""
    return demand.demand_forecast(classified(spark, tables_dir))
