"""Line classification, facts and dimensions on the eleven-line base fixture."""

from decimal import Decimal as D

from conftest import make_lookup, make_raw, rows_of
from tillroll.operators import star


def _fact(spark):
    raw = make_raw(spark)
    return star.fct_invoice_lines(star.stg_invoices(raw), make_lookup(spark))


def test_staging_normalises_codes_only(spark):
    stg = star.stg_invoices(make_raw(spark))
    assert stg.count() == 11
    codes = {r[0] for r in stg.select("stock_code").collect()}
    assert "POST" in codes and "85A" in codes and " post " not in codes
    assert stg.columns == star.STG_COLUMNS


def test_line_fact_classification(spark):
    fact = _fact(spark)
    got = rows_of(fact, "invoice_id", "line_number", "stock_code", "transaction_type", "is_merchandise",
                  "line_amount", "customer_id")
    expected = sorted(
        [
            ("1001", 1, "85A", "sale", True, D("3.00"), 11),
            ("1001", 2, "85A", "sale", True, D("6.00"), 11),
            ("1001", 3, "POST", "postage", False, D("5.00"), 11),
            ("1002", 1, "20", "sale", True, D("40.00"), -1),
            ("C1003", 1, "85A", "return", True, D("-3.00"), 11),
            ("C1003", 2, "POST", "return", False, D("-5.00"), 11),
            ("1004", 1, "20", "adjustment", True, D("0.00"), -1),
            ("A1005", 1, "B", "adjustment", False, D("-20.00"), -1),
            ("1006", 1, "BANK CHARGES", "fee", False, D("15.00"), 12),
            ("C1007", 1, "30", "return", True, D("-9.00"), 13),
            ("1008", 1, "DOT", "postage", False, D("0.00"), 12),
        ],
        key=lambda t: tuple(str(v) for v in t),
    )
    assert got == expected
    assert fact.columns == star.FACT_COLUMNS
    assert sum(r[0] for r in fact.select("line_amount").collect()) == D("32.00")


def test_line_fact_schema(spark):
    types = dict(_fact(spark).dtypes)
    assert types["line_amount"] == "decimal(18,2)"
    assert types["line_number"] == "int"
    assert types["invoice_date"] == "date"
    assert types["invoice_ts"] == "timestamp_ntz"


def test_invoice_fact(spark):
    inv = star.fct_invoices(_fact(spark))
    assert inv.count() == 8
    row = inv.where("invoice_id = '1001'").first()
    assert (row.line_count, row.distinct_product_count, row.total_quantity) == (3, 2, 4)
    assert (row.merchandise_revenue, row.non_merchandise_revenue, row.net_revenue) == (D("9.00"), D("5.00"), D("14.00"))
    assert row.customer_id == 11 and row.country == "United Kingdom"
    assert inv.where("invoice_id = 'C1003'").first().is_cancelled


def test_customer_dimension(spark):
    dim = star.dim_customers(star.stg_invoices(make_raw(spark)))
    got = rows_of(dim, "customer_id", "country")
    assert got == [(-1, "UNKNOWN"), (11, "France"), (12, "Germany"), (13, "Germany")]
    unknown = dim.where("customer_id = -1").first()
    assert unknown.first_invoice_ts is None and unknown.first_invoice_date is None


def test_product_dimension(spark):
    dim = star.dim_products(star.stg_invoices(make_raw(spark)), make_lookup(spark))
    assert dim.count() == 7
    desc = {r.stock_code: r.description for r in dim.collect()}
    assert desc["85A"] == "MUG RED"
    assert desc["20"] == "LAMP"
    assert desc["30"] is None
    types = {r.stock_code: (r.product_type, r.is_merchandise) for r in dim.collect()}
    assert types["POST"] == ("postage", False) and types["85A"] == ("merchandise", True)


def test_calendar(spark):
    cal = star.dim_date(spark)
    assert cal.count() == 1461
    row = cal.where("date_day = date'2010-01-03'").first()
    assert row.week_of_year == 53 and row.day_of_week == 7 and row.day_name == "Sunday"
    assert row.is_weekend and row.month_name == "January"


def test_star_join_keeps_every_row(spark):
    raw = make_raw(spark)
    stg = star.stg_invoices(raw)
    lookup = make_lookup(spark)
    fact = star.fct_invoice_lines(stg, lookup)
    wide = star.star_join(fact, star.dim_date(spark), star.dim_products(stg, lookup), star.dim_customers(stg))
    assert wide.count() == 11
    guest = wide.where("invoice_id = '1002'").first()
    assert guest.customer_country == "UNKNOWN" and guest.product_type == "merchandise"
    assert guest.year == 2010 and guest.day_name == "Monday"
