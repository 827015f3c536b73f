"""Staging, line and invoice facts, and the date, customer and product dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    day_name,
    day_of_week,
    is_weekend,
    month_name,
    month_start,
    normalise_code,
    sum_or_zero,
)
from tillroll.schemas import (
    ADJUSTMENT,
    MERCHANDISE,
    MONEY,
    RETURN,
    SALE,
    UNKNOWN_COUNTRY,
    UNKNOWN_CUSTOMER_ID,
)

STG_COLUMNS = [
    "invoice_id",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "_loaded_at",
]

FACT_COLUMNS = [
    "invoice_id",
    "stock_code",
    "country",
    "invoice_date",
    "transaction_type",
    "is_merchandise",
    "quantity",
    "unit_price",
    "line_amount",
    "customer_id",
    "line_number",
    "invoice_ts",
    "_loaded_at",
]
CLASSIFIED_COLUMNS = [c for c in FACT_COLUMNS if c != "line_number"]

# Lines that one task orders at a time.
LINES_PER_TASK = 250_000
# Ordering of lines inside an invoice; rows still tied on all of it are identical fact rows.
LINE_ORDER = ["invoice_ts", "stock_code", "quantity", "unit_price", "customer_id", "country", "_loaded_at"]


def stg_invoices(raw: DataFrame) -> DataFrame:
    """Staging view: normalise the stock code and rename the event time; nothing else changes."""
    return raw.select(
        "invoice_id",
        normalise_code("stock_code").alias("stock_code"),
        "description",
        "quantity",
        F.col("invoice_date").alias("invoice_ts"),
        "unit_price",
        "customer_id",
        "country",
        "_loaded_at",
    )


def _lookup_side(lookup: DataFrame) -> DataFrame:
    """The lookup under names that no line column has.  Spark broadcasts it if its size allows."""
    return lookup.select(F.col("stock_code").alias("_lk_code"), F.col("product_type").alias("_lk_type"))


def classify_lines(stg: DataFrame, lookup: DataFrame, *carried: str) -> DataFrame:
    """Every fact column except ``line_number``: type, merchandise flag, amount, guest default.

    Rollups that never look at line numbers read this form, so no invoice window runs for them.
    Columns named in ``carried`` come along unchanged.
    """
    joined = stg.join(_lookup_side(lookup), F.col("stock_code") == F.col("_lk_code"), "left")
    in_lookup = F.col("_lk_code").isNotNull()
    ttype = (
        F.when(F.col("invoice_id").startswith("C"), F.lit(RETURN))
        .when(in_lookup, F.col("_lk_type"))
        .when(F.col("unit_price") == 0, F.lit(ADJUSTMENT))
        .otherwise(F.lit(SALE))
    )
    return joined.select(
        "invoice_id",
        "stock_code",
        "country",
        F.to_date("invoice_ts").alias("invoice_date"),
        ttype.alias("transaction_type"),
        (~in_lookup).alias("is_merchandise"),
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("line_amount"),
        F.coalesce(F.col("customer_id"), F.lit(UNKNOWN_CUSTOMER_ID).cast("long")).alias("customer_id"),
        "invoice_ts",
        "_loaded_at",
        *carried,
    )


def deal_by_invoice(lines: DataFrame, rows: int) -> DataFrame:
    """``lines`` dealt out by invoice over a number of tasks that grows with ``rows``.

    Left to the session's settings, the number of tasks stays about the same, and each one has
    to order more and more lines in memory.
    """
    tasks = max(rows // LINES_PER_TASK + 1, lines.sparkSession.sparkContext.defaultParallelism)
    return lines.repartition(tasks, "invoice_id")


def number_lines(classified: DataFrame, *versions: str) -> DataFrame:
    """Add ``line_number`` 1..n inside each invoice in ``LINE_ORDER``.

    An invoice's size does not grow with the table, so a plain window is enough.  Columns
    named in ``versions`` tell apart versions of an invoice, each numbered on its own.
    """
    inside = Window.partitionBy("invoice_id", *versions).orderBy(*LINE_ORDER)
    return classified.withColumn("line_number", F.row_number().over(inside)).select(*FACT_COLUMNS, *versions)


def fct_invoice_lines(stg: DataFrame, lookup: DataFrame) -> DataFrame:
    """Atomic line fact: classify every staged line and number the lines of each invoice."""
    return number_lines(deal_by_invoice(classify_lines(stg, lookup), stg.count()))


def fct_invoices(lines: DataFrame) -> DataFrame:
    """One row per invoice: customer and country of its first line, counts and revenue split.

    Takes the numbered line fact.  Counts and sums run as two numeric hash aggregations
    (per invoice and code, then per invoice), so the distinct-code count needs no extra
    pass and each phase pre-aggregates inside its task.  The first line's customer and
    country come from ``line_number = 1`` and are joined on ``invoice_id``; both sides
    are already partitioned by invoice.
    """
    per_code = lines.groupBy("invoice_id", "stock_code").agg(
        F.min("invoice_date").alias("_date"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_qty"),
        F.sum(F.when(F.col("is_merchandise"), F.col("line_amount"))).alias("_merch"),
        F.sum(F.when(~F.col("is_merchandise"), F.col("line_amount"))).alias("_other"),
        F.sum("line_amount").alias("_net"),
    )
    totals = per_code.groupBy("invoice_id").agg(
        F.min("_date").alias("invoice_date"),
        F.sum("_lines").cast("long").alias("line_count"),
        F.count(F.col("stock_code")).alias("distinct_product_count"),
        F.sum("_qty").cast("long").alias("total_quantity"),
        sum_or_zero(F.col("_merch")).alias("merchandise_revenue"),
        sum_or_zero(F.col("_other")).alias("non_merchandise_revenue"),
        sum_or_zero(F.col("_net")).alias("net_revenue"),
    )
    first = lines.where(F.col("line_number") == 1).select("invoice_id", "customer_id", "country")
    return totals.join(first, "invoice_id", "left").select(
        "invoice_id",
        "customer_id",
        "country",
        "invoice_date",
        F.col("invoice_id").startswith("C").alias("is_cancelled"),
        "line_count",
        "distinct_product_count",
        "total_quantity",
        "merchandise_revenue",
        "non_merchandise_revenue",
        "net_revenue",
    )


DIM_DATE_START = "2009-01-01"
DIM_DATE_END = "2012-12-31"


def dim_date(spark: SparkSession, start: str = DIM_DATE_START, end: str = DIM_DATE_END) -> DataFrame:
    """Calendar of every day from ``start`` to ``end`` inclusive, with its parts and names."""
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    d = F.col("date_day")
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_day")
    ).select(
        "date_day",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_start(d).alias("month_start_date"),
        month_name(d).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofyear(d).alias("day_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )


def dim_customers(stg: DataFrame) -> DataFrame:
    """Known customers with latest country and first/last activity, plus the unknown member."""
    known = (
        stg.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max_by("country", F.struct("invoice_ts", "country")).alias("country"),
            F.min("invoice_ts").alias("first_invoice_ts"),
            F.max("invoice_ts").alias("last_invoice_ts"),
        )
        .withColumn("first_invoice_date", F.to_date("first_invoice_ts"))
    )
    spark = stg.sparkSession
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_CUSTOMER_ID).cast("long").alias("customer_id"),
        F.lit(UNKNOWN_COUNTRY).alias("country"),
        F.lit(None).cast("timestamp_ntz").alias("first_invoice_ts"),
        F.lit(None).cast("timestamp_ntz").alias("last_invoice_ts"),
        F.lit(None).cast("date").alias("first_invoice_date"),
    )
    return known.unionByName(unknown)


def dim_products(stg: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every normalised code seen, with latest non-null description, activity span and type."""
    products = stg.groupBy("stock_code").agg(
        F.max_by(
            "description",
            F.struct(F.col("description").isNotNull(), F.col("invoice_ts"), F.col("description")),
        ).alias("description"),
        F.min("invoice_ts").alias("first_invoice_ts"),
        F.max("invoice_ts").alias("last_invoice_ts"),
    )
    joined = products.join(_lookup_side(lookup), F.col("stock_code") == F.col("_lk_code"), "left")
    return joined.select(
        "stock_code",
        "description",
        F.coalesce(F.col("_lk_type"), F.lit(MERCHANDISE)).alias("product_type"),
        F.col("_lk_code").isNull().alias("is_merchandise"),
        "first_invoice_ts",
        "last_invoice_ts",
    )


def star_join(
    lines: DataFrame, dates: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Widen each fact row with calendar, product and customer attributes; no row lost or added.

    Left joins on natural keys.  The calendar is bounded (one row per day) and broadcast;
    product and customer sides are left to adaptive execution, which broadcasts them when
    their measured size is small and otherwise splits skewed keys (guests, big accounts).
    """
    cal = F.broadcast(
        dates.select(
            F.col("date_day").alias("_d"),
            "year",
            "quarter",
            "month",
            "day_name",
            "is_weekend",
        )
    )
    prod = products.select(
        F.col("stock_code").alias("_p"),
        F.col("description").alias("product_description"),
        "product_type",
    )
    cust = customers.select(
        F.col("customer_id").alias("_c"),
        F.col("country").alias("customer_country"),
        F.col("first_invoice_date").alias("customer_first_invoice_date"),
    )
    out = (
        lines.join(cal, lines["invoice_date"] == F.col("_d"), "left")
        .join(prod, lines["stock_code"] == F.col("_p"), "left")
        .join(cust, lines["customer_id"] == F.col("_c"), "left")
    )
    return out.select(
        *FACT_COLUMNS,
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("month").cast("int").alias("month"),
        "day_name",
        "is_weekend",
        "product_description",
        "product_type",
        "customer_country",
        "customer_first_invoice_date",
    )
