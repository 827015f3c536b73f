"""Revenue rollups and the marts built on the line fact.

Every rollup of the eight revenue measures runs in two aggregation phases:
first per (keys, invoice), then per keys.  Exact distinct-invoice counts then
become plain counts, so Spark plans no ``Expand`` that multiplies rows, and
both phases pre-aggregate inside each task before shuffling, which keeps a hot
key (one huge day, country or customer) from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    count_where,
    day_name,
    day_of_week,
    is_weekend,
    iso_week,
    iso_year,
    month_start,
    sum_or_zero,
    week_start,
)
from tillroll.schemas import ADJUSTMENT, MONEY_SUM, RETURN, SALE, UNKNOWN_CUSTOMER_ID

MEASURES = [
    "gross_revenue",
    "cancelled_revenue",
    "net_revenue",
    "merchandise_revenue",
    "non_merchandise_revenue",
    "total_invoice_count",
    "cancelled_invoice_count",
    "adjustment_quantity",
]

def _returned() -> Column:
    return F.col("transaction_type") == F.lit(RETURN)


def revenue_by_invoice(lines: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Partial sums of the revenue measures for each group of ``keys`` and invoice.

    Partial sums of separate lots of lines can be put together by :func:`merge_by_invoice`.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    amount = F.col("line_amount")
    return lines.groupBy(*key_cols, F.col("invoice_id")).agg(
        F.sum(F.when(~_returned(), amount)).alias("_gross"),
        F.sum(F.when(_returned(), amount)).alias("_ret"),
        F.sum(amount).alias("_net"),
        F.sum(F.when(F.col("is_merchandise"), amount)).alias("_merch"),
        F.sum(F.when(~F.col("is_merchandise"), amount)).alias("_nonmerch"),
        F.max(_returned()).alias("_has_return"),
        F.sum(F.when(F.col("transaction_type") == F.lit(ADJUSTMENT), F.col("quantity"))).alias("_adj"),
    )


def merge_by_invoice(partials: DataFrame) -> DataFrame:
    """One row per group and invoice from partial sums that may hold it several times."""
    values = [c for c in partials.columns if c.startswith("_")]
    return partials.groupBy(*[c for c in partials.columns if c not in values]).agg(
        *[(F.max if c == "_has_return" else F.sum)(c).alias(c) for c in values]
    )


def revenue_of_invoices(per_invoice: DataFrame) -> DataFrame:
    """The eight measures per group, from one row of partial sums per group and invoice."""
    names = [c for c in per_invoice.columns if not c.startswith("_") and c != "invoice_id"]
    return per_invoice.groupBy(*names).agg(
        sum_or_zero(F.col("_gross")).alias("gross_revenue"),
        (-sum_or_zero(F.col("_ret"))).cast(MONEY_SUM).alias("cancelled_revenue"),
        sum_or_zero(F.col("_net")).alias("net_revenue"),
        sum_or_zero(F.col("_merch")).alias("merchandise_revenue"),
        sum_or_zero(F.col("_nonmerch")).alias("non_merchandise_revenue"),
        F.count(F.lit(1)).alias("total_invoice_count"),
        count_where(F.col("_has_return")).alias("cancelled_invoice_count"),
        sum_or_zero(F.col("_adj"), dtype="long").alias("adjustment_quantity"),
    )


def revenue_rollup(lines: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """The eight revenue and invoice measures for each group of ``keys`` that has lines.

    gross: amounts of non-return lines; cancelled: minus the amounts of return lines;
    net: all amounts; merchandise / non-merchandise: amounts split by the flag, returns
    included; invoice counts are exact distinct counts; adjustment_quantity sums the
    quantity of lines typed adjustment.  Sums are 0, never null.
    """
    return revenue_of_invoices(revenue_by_invoice(lines, keys))


def mart_revenue_daily(lines: DataFrame) -> DataFrame:
    """Eight measures per invoice_date with lines."""
    return revenue_rollup(lines, ["invoice_date"]).select("invoice_date", *MEASURES)


def mart_revenue_monthly(lines: DataFrame) -> DataFrame:
    """Eight measures per calendar month (first day of month), straight from the fact."""
    return revenue_rollup(lines, [month_start("invoice_date").alias("invoice_month")]).select(
        "invoice_month", *MEASURES
    )


def mart_revenue_by_country(lines: DataFrame) -> DataFrame:
    """Eight measures per country written on the line."""
    return revenue_rollup(lines, ["country"]).select("country", *MEASURES)


def revenue_by_country_month(lines: DataFrame) -> DataFrame:
    """Eight measures per (month, line country)."""
    return revenue_rollup(
        lines, [month_start("invoice_date").alias("invoice_month"), F.col("country")]
    ).select("invoice_month", "country", *MEASURES)


def revenue_quarterly(lines: DataFrame) -> DataFrame:
    """Eight measures per calendar (year, quarter); distinct counts within the quarter."""
    return revenue_rollup(
        lines,
        [
            F.year("invoice_date").cast("int").alias("year"),
            F.quarter("invoice_date").cast("int").alias("quarter"),
        ],
    ).select("year", "quarter", *MEASURES)


def revenue_iso_week(lines: DataFrame) -> DataFrame:
    """Eight measures per ISO-8601 week, with the week's Monday."""
    return revenue_rollup(
        lines,
        [
            iso_year("invoice_date").alias("iso_year"),
            iso_week("invoice_date").alias("iso_week"),
            week_start("invoice_date").alias("week_start_date"),
        ],
    ).select("iso_year", "iso_week", "week_start_date", *MEASURES)


def revenue_by_customer_country(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Eight measures per customer's current country from the customer dimension.

    Guests match the unknown member.  The dimension side is left to adaptive execution
    (broadcast when measured small, skew-split otherwise).
    """
    cust = customers.select(F.col("customer_id").alias("_c"), F.col("country").alias("customer_country"))
    joined = lines.join(cust, lines["customer_id"] == F.col("_c"), "left")
    return revenue_rollup(joined, ["customer_country"]).select("customer_country", *MEASURES)


def mart_daily_transaction_detail(lines: DataFrame) -> DataFrame:
    """Quantity, adjustment quantity and revenue per code, country, day, return and merchandise flag."""
    return lines.groupBy(
        "stock_code",
        "country",
        F.col("invoice_date").alias("report_date"),
        _returned().alias("is_cancelled"),
        "is_merchandise",
    ).agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        sum_or_zero(F.col("quantity"), F.col("transaction_type") == F.lit(ADJUSTMENT), "long").alias(
            "adjustment_quantity"
        ),
        sum_or_zero(F.col("line_amount")).alias("line_revenue"),
    )


def revenue_daily_calendar(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Gap-free daily series from the first to the last trading day, zeros on idle days."""
    daily = revenue_rollup(lines, ["invoice_date"]).withColumnRenamed("invoice_date", "date_day")
    counts = lines.groupBy(F.col("invoice_date").alias("date_day")).agg(
        F.count(F.lit(1)).alias("line_count")
    )
    # One row per calendar day between the fact's first and last day (bounded by the calendar).
    span = lines.agg(F.min("invoice_date").alias("_lo"), F.max("invoice_date").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("date_day"))
    cal = dates.select("date_day", "day_name", "is_weekend")
    filled = days.join(cal, "date_day", "left").join(daily, "date_day", "left").join(counts, "date_day", "left")
    return filled.select(
        "date_day",
        F.coalesce(F.col("day_name"), day_name("date_day")).alias("day_name"),
        F.coalesce(F.col("is_weekend"), is_weekend("date_day")).alias("is_weekend"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        *[F.coalesce(F.col(m), F.lit(0)).cast(daily.schema[m].dataType).alias(m) for m in MEASURES],
    )


def weekday_weekend_revenue(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Trading days, lines, invoices and net revenue per day of week, through the calendar."""
    cal = F.broadcast(
        dates.select("date_day", F.col("day_of_week").alias("_dow"), F.col("day_name").alias("_name"),
                     F.col("is_weekend").alias("_weekend"))
    )
    # A line dated outside the calendar still gets its weekday, computed from the date.
    joined = lines.join(cal, lines["invoice_date"] == F.col("date_day"), "left").select(
        "invoice_date",
        "invoice_id",
        "line_amount",
        F.coalesce(F.col("_dow"), day_of_week("invoice_date")).alias("day_of_week"),
        F.coalesce(F.col("_name"), day_name("invoice_date")).alias("day_name"),
        F.coalesce(F.col("_weekend"), is_weekend("invoice_date")).alias("is_weekend"),
    )
    per_day_invoice = joined.groupBy("day_of_week", "day_name", "is_weekend", "invoice_date", "invoice_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("line_amount").alias("_net")
    )
    per_dow = per_day_invoice.groupBy("day_of_week", "day_name", "is_weekend").agg(
        F.sum("_lines").cast("long").alias("line_count"),
        sum_or_zero(F.col("_net")).alias("net_revenue"),
    )
    trading_days = (
        per_day_invoice.select("day_of_week", "invoice_date").distinct()
        .groupBy("day_of_week").agg(F.count(F.lit(1)).alias("trading_days"))
    )
    invoices = (
        per_day_invoice.select("day_of_week", "invoice_id").distinct()
        .groupBy("day_of_week").agg(F.count(F.lit(1)).alias("total_invoice_count"))
    )
    return per_dow.join(trading_days, "day_of_week").join(invoices, "day_of_week").select(
        F.col("day_of_week").cast("int").alias("day_of_week"),
        "day_name",
        "is_weekend",
        "trading_days",
        "line_count",
        "total_invoice_count",
        "net_revenue",
    )


def revenue_by_product_type_month(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, quantity, net and cancelled revenue per month and product type."""
    prod = products.select(F.col("stock_code").alias("_p"), "product_type")
    joined = lines.join(prod, lines["stock_code"] == F.col("_p"), "left")
    return joined.groupBy(
        month_start("invoice_date").alias("invoice_month"), "product_type"
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        sum_or_zero(F.col("line_amount")).alias("net_revenue"),
        (-sum_or_zero(F.col("line_amount"), _returned())).cast(MONEY_SUM).alias("cancelled_revenue"),
    )


def guest_share_monthly(lines: DataFrame) -> DataFrame:
    """Monthly share of lines and revenue from guest checkouts."""
    guest = F.col("customer_id") == F.lit(UNKNOWN_CUSTOMER_ID)
    return lines.groupBy(month_start("invoice_date").alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        count_where(guest).alias("guest_lines"),
        sum_or_zero(F.col("line_amount")).alias("net_revenue"),
        sum_or_zero(F.col("line_amount"), guest).alias("guest_net_revenue"),
    ).select(
        "invoice_month",
        "line_count",
        "guest_lines",
        (F.col("guest_lines") / F.col("line_count")).cast("double").alias("guest_share"),
        "net_revenue",
        "guest_net_revenue",
    )


def cancellation_rate_by_country(lines: DataFrame) -> DataFrame:
    """Share of invoices with a return line, per line country."""
    per_invoice = lines.groupBy("country", "invoice_id").agg(F.max(_returned()).alias("_ret"))
    return per_invoice.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_invoice_count"),
        count_where(F.col("_ret")).alias("cancelled_invoice_count"),
    ).withColumn(
        "cancellation_rate",
        (F.col("cancelled_invoice_count") / F.col("total_invoice_count")).cast("double"),
    )


def customer_order_summary(lines: DataFrame) -> DataFrame:
    """Per known customer: invoices, returns, lines, quantity, revenue split and date span."""
    known = lines.where(F.col("customer_id") != F.lit(UNKNOWN_CUSTOMER_ID))
    amount = F.col("line_amount")
    per_invoice = known.groupBy("customer_id", "invoice_id").agg(
        F.max(~_returned()).alias("_sale"),
        F.max(_returned()).alias("_ret"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_qty"),
        F.sum(F.when(~_returned(), amount)).alias("_gross"),
        F.sum(F.when(_returned(), amount)).alias("_cancel"),
        F.sum(amount).alias("_net"),
        F.sum(F.when(F.col("is_merchandise"), amount)).alias("_merch"),
        F.min("invoice_date").alias("_first"),
        F.max("invoice_date").alias("_last"),
    )
    return per_invoice.groupBy("customer_id").agg(
        count_where(F.col("_sale")).alias("invoice_count"),
        count_where(F.col("_ret")).alias("return_invoice_count"),
        F.sum("_lines").cast("long").alias("line_count"),
        F.sum("_qty").cast("long").alias("total_quantity"),
        sum_or_zero(F.col("_gross")).alias("gross_revenue"),
        (-sum_or_zero(F.col("_cancel"))).cast(MONEY_SUM).alias("cancelled_revenue"),
        sum_or_zero(F.col("_net")).alias("net_revenue"),
        sum_or_zero(F.col("_merch")).alias("merchandise_revenue"),
        F.min("_first").alias("first_invoice_date"),
        F.max("_last").alias("last_invoice_date"),
    )


def product_sales_summary(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per code: lines, sold and returned quantity, net revenue, invoices and known customers."""
    per_code = lines.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("line_count"),
        sum_or_zero(F.col("quantity"), ~_returned(), "long").alias("sold_quantity"),
        (-sum_or_zero(F.col("quantity"), _returned(), "long")).alias("returned_quantity"),
        sum_or_zero(F.col("line_amount")).alias("net_revenue"),
    )
    invoices = lines.select("stock_code", "invoice_id").distinct().groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("invoice_count")
    )
    customers = (
        lines.where(F.col("customer_id") != F.lit(UNKNOWN_CUSTOMER_ID))
        .select("stock_code", "customer_id")
        .distinct()
        .groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    lk = lookup.select(F.col("stock_code").alias("_lk_code"), F.col("product_type").alias("_lk_type"))
    return (
        per_code.join(invoices, "stock_code")
        .join(customers, "stock_code", "left")
        .join(lk, F.col("stock_code") == F.col("_lk_code"), "left")
        .select(
            "stock_code",
            F.coalesce(F.col("_lk_type"), F.lit("merchandise")).alias("product_type"),
            "line_count",
            "sold_quantity",
            "returned_quantity",
            "net_revenue",
            "invoice_count",
            F.coalesce(F.col("customer_count"), F.lit(0)).cast("long").alias("customer_count"),
        )
    )


def product_return_rates(lines: DataFrame) -> DataFrame:
    """Return rate of merchandise codes with sale lines: returned over sold quantity."""
    is_sale = F.col("transaction_type") == F.lit(SALE)
    rates = (
        lines.where(F.col("is_merchandise"))
        .groupBy("stock_code")
        .agg(
            F.max(is_sale).alias("_has_sale"),
            sum_or_zero(F.col("quantity"), is_sale, "long").alias("sold_quantity"),
            (-sum_or_zero(F.col("quantity"), _returned(), "long")).alias("returned_quantity"),
        )
        .where(F.col("_has_sale"))
    )
    return rates.select(
        "stock_code",
        "sold_quantity",
        "returned_quantity",
        F.when(F.col("sold_quantity") > 0, F.col("returned_quantity") / F.col("sold_quantity"))
        .cast("double")
        .alias("return_rate"),
    )


def monthly_active_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month: active known customers, those seen before the month, and guest invoices."""
    month = month_start("invoice_date").alias("invoice_month")
    months = lines.select(month).distinct()
    active = (
        lines.where((F.col("customer_id") != F.lit(UNKNOWN_CUSTOMER_ID)) & ~_returned())
        .select(month, "customer_id")
        .distinct()
    )
    firsts = customers.select(F.col("customer_id").alias("_c"), "first_invoice_date")
    flagged = active.join(firsts, active["customer_id"] == F.col("_c"), "left")
    act = flagged.groupBy("invoice_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        count_where(F.col("first_invoice_date") < F.col("invoice_month")).alias("returning_customers"),
    )
    guests = (
        lines.where(F.col("customer_id") == F.lit(UNKNOWN_CUSTOMER_ID))
        .select(month, "invoice_id")
        .distinct()
        .groupBy("invoice_month")
        .agg(F.count(F.lit(1)).alias("guest_invoices"))
    )
    out = months.join(act, "invoice_month", "left").join(guests, "invoice_month", "left")
    return out.select(
        "invoice_month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("active_customers", "returning_customers", "guest_invoices")],
    )


def new_customers_monthly(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """New known customers per month of their first invoice, with that month's net revenue."""
    firsts = customers.where(F.col("customer_id") != F.lit(UNKNOWN_CUSTOMER_ID)).select(
        "customer_id", month_start("first_invoice_date").alias("first_month")
    )
    per_customer_month = (
        lines.where(F.col("customer_id") != F.lit(UNKNOWN_CUSTOMER_ID))
        .groupBy("customer_id", month_start("invoice_date").alias("_m"))
        .agg(F.sum("line_amount").alias("_net"))
    )
    joined = firsts.join(
        per_customer_month,
        (firsts["customer_id"] == per_customer_month["customer_id"])
        & (F.col("first_month") == F.col("_m")),
        "left",
    )
    return joined.groupBy("first_month").agg(
        F.count(F.lit(1)).alias("new_customers"),
        sum_or_zero(F.col("_net")).alias("first_month_net_revenue"),
    )


SKETCH_BITS = 14


def distinct_estimate(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Per ``key``: the number of distinct non-null ``value``, from one sketch per group and task.

    Small groups come out exact and large ones within about 1%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_BITS)))
    return df.groupBy(key).agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("approx_customers"))


def approx_daily_distinct_customers(lines: DataFrame) -> DataFrame:
    """Estimated distinct known customers per trading day, returns included."""
    known = F.when(F.col("customer_id") != F.lit(UNKNOWN_CUSTOMER_ID), F.col("customer_id"))
    return distinct_estimate(lines, "invoice_date", known)


def approx_product_reach(lines: DataFrame) -> DataFrame:
    """Estimated distinct known customers buying each code on non-return lines (0 when none)."""
    buyer = F.when(
        (F.col("customer_id") != F.lit(UNKNOWN_CUSTOMER_ID)) & ~_returned(), F.col("customer_id")
    )
    return distinct_estimate(lines, "stock_code", buyer)


def invoice_value_bands(invoices: DataFrame, edges: Sequence[float] = (0, 100, 250, 500, 1000, 5000)) -> DataFrame:
    """Invoices per month and band of net revenue, to see how basket size drifts.

    A band is the number of ``edges`` at or below an invoice's net revenue.
    """
    band = sum(F.when(F.col("net_revenue") >= F.lit(edge), 1).otherwise(0) for edge in edges)
    counted = invoices.groupBy(month_start("invoice_date").alias("invoice_month"), band.cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("net_revenue").cast("decimal(28,2)").alias("net_revenue")
    )
    month = F.sum("invoice_count").over(Window.partitionBy("invoice_month"))
    return counted.select(
        "invoice_month", "band", "invoice_count", (F.col("invoice_count") / month).alias("invoice_share"), "net_revenue"
    )
