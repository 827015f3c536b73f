"""The purchase analyses on a few rows worked out by hand."""

import datetime as dt

from conftest import make_lookup, make_raw, raw_rows
from tillroll.operators import purchases, star
from tillroll.schemas import RAW_SCHEMA

LINES = [
    ("1", "A", None, 2, "2010-01-04 09:00:00", "10.00", 1, "France"),
    ("1", "K", None, 1, "2010-01-04 09:00:00", "5.00", 1, "France"),
    ("2", "A", None, 1, "2010-01-20 09:00:00", "10.00", 2, "France"),
    ("3", "A", None, 1, "2010-02-10 09:00:00", "10.00", 1, "France"),
    ("3", "K", None, 1, "2010-02-10 09:00:00", "5.00", 1, "France"),
    ("C4", "A", None, -1, "2010-03-01 09:00:00", "10.00", 1, "France"),
    ("C5", "K", None, -1, "2010-03-02 09:00:00", "5.00", 2, "France"),
    ("C6", "A", None, -1, "2010-03-03 09:00:00", "10.00", None, "France"),
]


def _staged(spark, lines=LINES):
    return star.stg_invoices(make_raw(spark, lines))


def test_returns_find_the_latest_purchase(spark):
    lines = star.fct_invoice_lines(_staged(spark), make_lookup(spark))
    rows = {r.invoice_id: (r.sale_invoice_id, r.days_since_sale) for r in purchases.returns_matched_to_sales(lines).collect()}
    assert rows == {"C4": ("3", 19), "C5": (None, None), "C6": (None, None)}


def test_products_bought_together(spark):
    """A is on invoices 1, 2 and 3, K on 1 and 3."""
    rows = purchases.bought_together(star.classify_lines(_staged(spark), make_lookup(spark))).collect()
    found = {(r.stock_code, r.other_stock_code): (r.position, r.invoices_together, round(r.confidence, 3), round(r.lift, 3)) for r in rows}
    assert found == {("A", "K"): (1, 2, 0.667, 1.0), ("K", "A"): (1, 2, 1.0, 1.0)}


def test_cohorts_keep_their_months_without_buyers(spark):
    staged = _staged(spark)
    rows = purchases.customer_cohort_retention(star.classify_lines(staged, make_lookup(spark)), star.dim_customers(staged)).collect()
    found = {r.months_since: (r.cohort_size, r.active_customers, r.retention_rate, str(r.net_revenue)) for r in rows}
    assert found == {0: (2, 2, 1.0, "35.00"), 1: (2, 1, 0.5, "15.00"), 2: (2, 0, 0.0, "-15.00")}


def test_late_lines_restate_a_month(spark):
    loads = raw_rows(LINES[:2], dt.datetime(2010, 1, 5)) + raw_rows(LINES[2:3], dt.datetime(2010, 3, 1))
    lines = star.classify_lines(star.stg_invoices(spark.createDataFrame(loads, RAW_SCHEMA)), make_lookup(spark))
    rows = {str(r.load_month): (r.line_count, str(r.net_revenue_added), str(r.net_revenue_known)) for r in purchases.revenue_restatements(lines).collect()}
    assert rows == {"2010-01-01": (2, "25.00", "25.00"), "2010-03-01": (1, "10.00", "35.00")}
