"""What customers come back for, buy together and return, and how late lines restate revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import count_where, month_start, sum_or_zero
from tillroll.schemas import MONEY_SUM, RETURN, SALE, UNKNOWN_CUSTOMER_ID


def revenue_restatements(lines: DataFrame) -> DataFrame:
    """Net revenue of each event month as known after each month of loads that added to it."""
    loaded = lines.groupBy(
        month_start("invoice_date").alias("event_month"),
        month_start(F.to_date("_loaded_at")).alias("load_month"),
    ).agg(F.count(F.lit(1)).alias("line_count"), sum_or_zero(F.col("line_amount")).alias("net_revenue_added"))
    so_far = Window.partitionBy("event_month").orderBy("load_month")
    return loaded.withColumn("net_revenue_known", F.sum("net_revenue_added").over(so_far).cast(MONEY_SUM))


def customer_cohort_retention(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """For every month since a cohort's first purchases: who still buys, and the cohort's net revenue."""
    firsts = customers.where(F.col("customer_id") != UNKNOWN_CUSTOMER_ID).select(
        "customer_id", month_start("first_invoice_date").alias("cohort_month")
    )
    monthly = (
        lines.where(F.col("customer_id") != UNKNOWN_CUSTOMER_ID)
        .groupBy("customer_id", month_start("invoice_date").alias("month"))
        .agg(F.max(F.col("transaction_type") != RETURN).alias("bought"), F.sum("line_amount").alias("net"))
    )
    activity = (
        monthly.join(firsts, "customer_id")
        .groupBy("cohort_month", "month")
        .agg(count_where(F.col("bought")).alias("active_customers"), F.sum("net").alias("net"))
    )
    last_month = lines.agg(month_start(F.max("invoice_date"))).scalar()
    months = F.explode(F.sequence("cohort_month", last_month, F.expr("interval 1 month")))
    cohorts = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = F.coalesce("active_customers", F.lit(0)).cast("long")
    return (
        cohorts.withColumn("month", months)
        .join(activity, ["cohort_month", "month"], "left")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "cohort_size",
            active.alias("active_customers"),
            (active / F.col("cohort_size")).alias("retention_rate"),
            F.coalesce("net", F.lit(0)).cast(MONEY_SUM).alias("net_revenue"),
        )
    )


def returns_matched_to_sales(lines: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest purchase of the product up to then, if any.

    One pass in time order finds the purchases, so returns and sales are never joined.  Guests
    match nothing; they are kept apart by invoice, so that no task holds all of them.
    """
    returned = F.col("transaction_type") == RETURN
    guest = F.col("customer_id") == UNKNOWN_CUSTOMER_ID
    purchase = ~returned & (F.col("quantity") > 0) & ~guest
    until_now = (
        Window.partitionBy("customer_id", "stock_code", F.when(guest, F.col("invoice_id")))
        .orderBy("invoice_ts", returned, "invoice_id", "line_number")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = F.last(F.when(purchase, F.struct("invoice_id", "line_number", "invoice_date")), ignorenulls=True)
    return (
        lines.where(returned | purchase)
        .withColumn("sale", latest.over(until_now))
        .where(returned)
        .select(
            "invoice_id", "line_number", "customer_id", "stock_code", "invoice_date", "quantity", "line_amount",
            F.col("sale.invoice_id").alias("sale_invoice_id"),
            F.col("sale.line_number").alias("sale_line_number"),
            F.col("sale.invoice_date").alias("sale_date"),
            F.datediff("invoice_date", "sale.invoice_date").alias("days_since_sale"),
        )
    )


def bought_together(lines: DataFrame, partners: int = 5) -> DataFrame:
    """The products most often on the same invoice as each product, with confidence and lift.

    Pairs are counted once, in one order, and mirrored after counting.  They arise within
    single invoices, whose size does not grow with the table.
    """
    baskets = lines.where(F.col("transaction_type") == SALE).select("invoice_id", "stock_code").distinct()
    reach = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("invoices"))
    others = baskets.withColumnRenamed("stock_code", "other_stock_code")
    pairs = (
        baskets.join(others, "invoice_id")
        .where(F.col("stock_code") < F.col("other_stock_code"))
        .groupBy("stock_code", "other_stock_code")
        .agg(F.count(F.lit(1)).alias("invoices_together"))
    )
    each_way = F.array(
        F.struct(F.col("stock_code").alias("code"), F.col("other_stock_code").alias("other")),
        F.struct(F.col("other_stock_code").alias("code"), F.col("stock_code").alias("other")),
    )
    both = pairs.select(F.explode(each_way).alias("way"), "invoices_together").select(
        F.col("way.code").alias("stock_code"), F.col("way.other").alias("other_stock_code"), "invoices_together"
    )
    ranking = Window.partitionBy("stock_code").orderBy(F.desc("invoices_together"), "other_stock_code")
    top = both.withColumn("position", F.row_number().over(ranking)).where(F.col("position") <= partners)
    all_invoices = baskets.agg(F.count_distinct("invoice_id")).scalar()
    together = F.col("invoices_together").cast("double")
    return (
        top.join(reach, "stock_code")
        .join(reach.toDF("other_stock_code", "other_invoices"), "other_stock_code")
        .select(
            "stock_code", "position", "other_stock_code", "invoices_together",
            (together / F.col("invoices")).alias("confidence"),
            (together * all_invoices / (F.col("invoices") * F.col("other_invoices"))).alias("lift"),
        )
    )
