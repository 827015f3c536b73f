"""Revenue marts and RFM scoring against hand-worked values."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import make_lookup, make_raw, rows_of
from tillroll.operators import marts, rfm, star


def _lines(spark):
    return star.classify_lines(star.stg_invoices(make_raw(spark)), make_lookup(spark))


def _measures(df, key):
    return {r[0]: tuple(r[1:]) for r in df.select(key, *marts.MEASURES).collect()}


def test_daily_mart(spark):
    got = _measures(marts.mart_revenue_daily(_lines(spark)), "invoice_date")
    assert got == {
        dt.date(2010, 1, 4): (D("54.00"), D("0.00"), D("54.00"), D("49.00"), D("5.00"), 2, 0, 0),
        dt.date(2010, 1, 5): (D("0.00"), D("8.00"), D("-8.00"), D("-3.00"), D("-5.00"), 1, 1, 0),
        dt.date(2010, 2, 1): (D("-20.00"), D("0.00"), D("-20.00"), D("0.00"), D("-20.00"), 2, 0, -6),
        dt.date(2010, 2, 2): (D("15.00"), D("0.00"), D("15.00"), D("0.00"), D("15.00"), 1, 0, 0),
        dt.date(2010, 2, 3): (D("0.00"), D("9.00"), D("-9.00"), D("-9.00"), D("0.00"), 2, 1, 0),
    }


def test_monthly_and_country_marts(spark):
    lines = _lines(spark)
    monthly = _measures(marts.mart_revenue_monthly(lines), "invoice_month")
    assert monthly[dt.date(2010, 1, 1)] == (D("54.00"), D("8.00"), D("46.00"), D("46.00"), D("0.00"), 3, 1, 0)
    assert monthly[dt.date(2010, 2, 1)] == (D("-5.00"), D("9.00"), D("-14.00"), D("-9.00"), D("-5.00"), 5, 1, -6)
    country = _measures(marts.mart_revenue_by_country(lines), "country")
    assert country["France"] == (D("40.00"), D("8.00"), D("32.00"), D("37.00"), D("-5.00"), 2, 1, 0)
    assert country["Germany"] == (D("15.00"), D("9.00"), D("6.00"), D("-9.00"), D("15.00"), 3, 1, 0)
    assert country["United Kingdom"] == (D("-6.00"), D("0.00"), D("-6.00"), D("9.00"), D("-15.00"), 3, 0, -6)


def test_mart_schema_has_no_nulls(spark):
    daily = marts.mart_revenue_daily(_lines(spark))
    assert dict(daily.dtypes)["gross_revenue"] == "decimal(28,2)"
    nulls = daily.select([F.sum(F.col(c).isNull().cast("int")) for c in marts.MEASURES]).first()
    assert all(v == 0 for v in nulls)


def test_detail_mart(spark):
    detail = marts.mart_daily_transaction_detail(_lines(spark))
    assert detail.count() == 10
    assert sum(r[0] for r in detail.select("line_revenue").collect()) == D("32.00")


def test_rfm_values_on_base_fixture(spark):
    got = rows_of(rfm.mart_customer_rfm(_lines(spark)), "customer_id", "recency", "frequency", "monetary")
    assert got == [(11, 29, 1, D("6.00")), (12, 0, 2, D("0.00")), (13, 0, 0, D("-9.00"))]


def test_rfm_scores_and_segments(spark):
    # Seven customers with hand-set values: buckets of sizes 2, 2, 1, 1, 1 and every segment.
    values = spark.createDataFrame(
        [
            (1, 0, 9, D("900")),
            (2, 1, 1, D("10")),
            (3, 5, 2, D("50")),
            (4, 20, 2, D("60")),
            (5, 40, 2, D("70")),
            (6, 90, 1, D("800")),
            (7, 200, 8, D("-5")),
        ],
        T.StructType(
            [
                T.StructField("customer_id", T.LongType()),
                T.StructField("recency", T.IntegerType()),
                T.StructField("frequency", T.LongType()),
                T.StructField("monetary", T.DecimalType(28, 2)),
            ]
        ),
    ).withColumn("last_purchase_date", F.lit(dt.date(2011, 1, 1)))
    got = rows_of(rfm.score_customers(values), "customer_id", "r_score", "f_score", "m_score", "rfm_segment")
    assert got == [
        (1, 5, 5, 5, "Champions"),
        (2, 4, 1, 1, "Recent/New"),
        (3, 3, 2, 2, "Others"),
        (4, 2, 2, 2, "Others"),
        (5, 2, 3, 3, "Others"),
        (6, 1, 1, 4, "At Risk"),
        (7, 1, 4, 1, "At Risk"),
    ]


def test_distinct_estimate_is_exact_when_small_and_close_when_large(spark):
    big = spark.range(0, 20000).select(F.lit("big").alias("k"), (F.col("id") % 5000).alias("c"))
    small = spark.range(0, 60).select(F.lit("small").alias("k"), (F.col("id") % 17).alias("c"))
    nulls = spark.range(0, 5).select(F.lit("none").alias("k"), F.lit(None).cast("long").alias("c"))
    got = {r.k: r.approx_customers for r in marts.distinct_estimate(big.unionByName(small).unionByName(nulls), "k", F.col("c")).collect()}
    assert got["small"] == 17.0 and got["none"] == 0.0
    assert abs(got["big"] - 5000) <= 0.05 * 5000


def test_approx_reach_on_fixture(spark):
    lines = _lines(spark)
    got = {r.stock_code: r.approx_customers for r in marts.approx_product_reach(lines).collect()}
    assert got["85A"] == 1.0 and got["20"] == 0.0 and got["30"] == 0.0
    days = {r.invoice_date: r.approx_customers for r in marts.approx_daily_distinct_customers(lines).collect()}
    assert days[dt.date(2010, 1, 4)] == 1.0 and days[dt.date(2010, 2, 1)] == 0.0
