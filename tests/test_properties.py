"""Laws that hold for any landed lines: rollups agree, and results ignore partitioning."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import make_lookup
from tillroll.operators import marts, rfm, star
from tillroll.schemas import RAW_SCHEMA

CODES = ["85A", "85a", " post ", "POST", "DOT", "20", "B", "BANK CHARGES", "x\\t"]
COUNTRIES = ["United Kingdom", "France", "", "Éire"]

line = st.tuples(
    st.sampled_from(["1001", "1002", "C1003", "A1004", "1005", "C1006"]),
    st.sampled_from(CODES),
    st.one_of(st.none(), st.sampled_from(["MUG", "LAMP", "?"])),
    st.integers(min_value=-20, max_value=20),
    st.integers(min_value=0, max_value=90),
    st.sampled_from([Decimal("0.00"), Decimal("1.25"), Decimal("3.00"), Decimal("-20.00")]),
    st.one_of(st.none(), st.integers(min_value=1, max_value=6)),
    st.sampled_from(COUNTRIES),
    st.integers(min_value=0, max_value=3),
)


def _raw(spark, lines):
    base = dt.datetime(2010, 12, 1, 8)
    rows = [
        (inv, code, desc, qty, base + dt.timedelta(hours=h), price, cust, country, base + dt.timedelta(days=100 + load))
        for inv, code, desc, qty, h, price, cust, country, load in lines
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _total(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_rollups_agree_and_ignore_partitioning(spark, lines):
    raw = _raw(spark, lines)
    lookup = make_lookup(spark)
    classified = star.classify_lines(star.stg_invoices(raw), lookup)
    fact_total = _total(classified, "line_amount")
    daily = marts.mart_revenue_daily(classified)
    for mart in (daily, marts.mart_revenue_monthly(classified), marts.mart_revenue_by_country(classified)):
        assert _total(mart, "net_revenue") == fact_total
        bad = mart.where(F.col("net_revenue") != F.col("gross_revenue") - F.col("cancelled_revenue")).count()
        assert bad == 0
    assert _total(marts.mart_daily_transaction_detail(classified), "line_revenue") == fact_total
    assert _total(star.fct_invoices(star.number_lines(classified)), "net_revenue") == fact_total

    one = star.fct_invoice_lines(star.stg_invoices(raw.repartition(1)), lookup)
    many = star.fct_invoice_lines(star.stg_invoices(raw.repartition(7)), lookup)
    assert sorted(one.collect()) == sorted(many.collect())
    a = rfm.mart_customer_rfm(star.classify_lines(star.stg_invoices(raw.repartition(1)), lookup))
    b = rfm.mart_customer_rfm(star.classify_lines(star.stg_invoices(raw.repartition(5)), lookup))
    assert sorted(a.collect()) == sorted(b.collect())
