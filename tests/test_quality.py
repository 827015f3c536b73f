"""Every check catches the fault seeded for it, and passes on clean data."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from conftest import BASE_LOOKUP, LOADED, make_lookup, make_raw
from tillroll.operators import quality
from tillroll.plans import checks
from tillroll.plans.build import lazy_models
from tillroll.schemas import LOOKUP_SCHEMA


def _models(spark, raw=None, lookup=None):
    return lazy_models(raw if raw is not None else make_raw(spark), lookup if lookup is not None else make_lookup(spark))


def test_clean_fixture_passes_every_check(spark):
    m = _models(spark)
    report = quality.quality_report(m, LOADED + dt.timedelta(hours=1)).collect()
    assert [r for r in report if r.status != "pass"] == []
    kinds = {r.check_kind for r in report}
    assert {"not_null", "unique", "accepted_values", "relationships", "unique_combination",
            "reconcile_lines_to_raw", "source_freshness"} <= kinds


def test_report_over_stored_models(spark, tables_root):
    report = checks.quality_report(spark, f"{tables_root}/sf0.001").collect()
    assert len(report) == 29
    assert not quality.failed_checks(report)


def test_report_names_every_broken_check(spark):
    raw = make_raw(spark).withColumn("country", F.when(F.col("invoice_id") != "1006", F.col("country")))
    m = _models(spark, raw, make_lookup(spark, BASE_LOOKUP + [("ODD", "misc")]))
    m.mart_revenue_daily = m.mart_revenue_daily.withColumn("net_revenue", F.col("net_revenue") + F.lit(D("0.02")))
    m.fct_invoices = m.fct_invoices.where("invoice_id <> '1001'")
    report = quality.quality_report(m, LOADED + dt.timedelta(hours=37)).collect()
    assert {(r.check_kind, r.table_name, r.column_name, r.failures, r.status) for r in report if r.status != "pass"} == {
        ("not_null", "raw_invoice", "country", 1, "fail"),
        ("accepted_values", "stock_code_type", "product_type", 1, "fail"),
        ("reconcile_daily_split", "mart_revenue_daily", None, m.mart_revenue_daily.count(), "fail"),
        ("reconcile_invoices_to_lines", "fct_invoices", None, 1, "fail"),
        ("source_freshness", "raw_invoice", None, 1, "warn"),
    }
    assert len(report) == 6 + 9 + 3 + 3 + 2 + 6


def test_not_null_counts_a_null_country(spark):
    raw = make_raw(spark).withColumn(
        "country", F.when(F.col("invoice_id") == "1006", F.lit(None)).otherwise(F.col("country"))
    )
    got = {r.column_name: r.null_rows for r in quality.check_not_null(raw).collect()}
    assert got["country"] == 1 and got["invoice_id"] == 0 and len(got) == 6


def test_unique_counts_a_repeated_lookup_code(spark):
    lookup = make_lookup(spark, BASE_LOOKUP + [("POST", "postage")])
    got = {(r.table_name, r.column_name): r.repeated_values for r in quality.check_unique(_models(spark, lookup=lookup)).collect()}
    assert got[("stock_code_type", "stock_code")] == 1
    assert len(got) == 9


def test_accepted_values_ignores_nulls(spark):
    rows = [(c, "misc" if c == "CRUK" else (None if c == "GIFT" else t)) for c, t in BASE_LOOKUP]
    lookup = spark.createDataFrame(rows, LOOKUP_SCHEMA)
    got = quality.accepted_values(lookup, "product_type", ["postage", "fee", "adjustment", "charity", "voucher", "test", "other"]).collect()
    assert [(r.value, r.row_count) for r in got] == [("misc", 1)]


def test_relationships_count_orphan_guests(spark):
    m = _models(spark)
    m.dim_customers = m.dim_customers.where("customer_id <> -1")
    got = {r.child_column: r.orphan_rows for r in quality.check_relationships(m).collect()}
    assert got == {"invoice_date": 0, "stock_code": 0, "customer_id": 3}


def test_unique_combination_counts_a_repeated_fact_key(spark):
    m = _models(spark)
    m.fct_invoice_lines = m.fct_invoice_lines.unionByName(m.fct_invoice_lines.where("invoice_id = '1001' and line_number = 1"))
    got = {r.table_name: r.repeated_keys for r in quality.check_unique_combination(m).collect()}
    assert got == {"fct_invoice_lines": 1, "mart_daily_transaction_detail": 0}


def test_reconciliation_tolerates_one_penny_only(spark):
    m = _models(spark)
    for shift, passed in ((D("0.01"), True), (D("0.02"), False)):
        shifted = m.fct_invoice_lines.withColumn(
            "line_amount",
            F.when((F.col("invoice_id") == "1002"), F.col("line_amount") + F.lit(shift)).otherwise(F.col("line_amount")).cast("decimal(18,2)"),
        )
        assert quality.reconcile_lines_to_raw(m.raw, shifted).first().passed is passed
        assert quality.reconcile_invoices_to_lines(m.fct_invoices, shifted).first().passed is passed
    empty = m.fct_invoice_lines.limit(0)
    row = quality.reconcile_lines_to_raw(m.raw, empty).first()
    assert row.passed is False and row.fact_total == D("0.00")


def test_split_checks_flag_a_broken_day(spark):
    m = _models(spark)
    assert quality.reconcile_daily_split(m.mart_revenue_daily).count() == 0
    broken = m.mart_revenue_daily.withColumn(
        "net_revenue", (F.col("net_revenue") + F.lit(D("0.02"))).cast("decimal(28,2)")
    ).where("invoice_date = date'2010-01-04'")
    assert quality.reconcile_daily_split(broken).count() == 1
    assert quality.reconcile_monthly_split(m.mart_revenue_monthly).count() == 0


def test_detail_grain_catches_a_flipped_merchandise_flag(spark):
    m = _models(spark)
    detail = m.mart_daily_transaction_detail
    flipped = detail.unionByName(detail.where("stock_code = '85A' and not is_cancelled").withColumn("is_merchandise", F.lit(False)))
    assert quality.check_detail_grain(flipped).count() == 1
    keys = ["stock_code", "country", "report_date", "is_cancelled", "is_merchandise"]
    assert quality.repeated_keys(flipped, keys).first().repeated_keys == 0


def test_freshness_warns_after_36_hours(spark):
    raw = make_raw(spark)
    assert quality.source_freshness(raw, LOADED + dt.timedelta(hours=35)).first().status == "pass"
    late = quality.source_freshness(raw, LOADED + dt.timedelta(hours=37)).first()
    assert late.status == "warn" and abs(late.age_hours - 37.0) < 1e-9
    assert quality.source_freshness(raw.limit(0), LOADED).first().status == "warn"


def test_baseline_compare_lists_missing_and_different_months(spark):
    m = _models(spark)
    baseline = spark.createDataFrame(
        [(dt.date(2010, 2, 1), D("-13.00"))], "invoice_mth date, net_revenue decimal(18,2)"
    )
    got = sorted((r.invoice_month, r.status) for r in quality.baseline_compare(m.mart_revenue_monthly, baseline).collect())
    assert got == [(dt.date(2010, 1, 1), "missing_in_baseline"), (dt.date(2010, 2, 1), "differs")]


def test_fact_rules_and_marts_tie_back(spark):
    m = _models(spark)
    assert {r.rule: r.violations for r in quality.check_fact_rules(m.fct_invoice_lines, m.lookup).collect()} == {
        r: 0 for r in quality.FACT_RULES
    }
    assert all(r.passed for r in quality.reconcile_marts_to_fact(m).collect())


def test_duplicate_and_spelling_reports(spark):
    raw = make_raw(spark)
    doubled = raw.unionByName(raw.where("invoice_id = '1006'"))
    dup = quality.duplicate_line_report(doubled).collect()
    assert [(r.invoice_id, r.copies) for r in dup] == [("1006", 2)]
    variants = {r.stock_code: (r.variant_count, list(r.variants), r.line_count) for r in quality.code_spelling_variants(raw).collect()}
    assert variants == {"85A": (2, ["85A", "85a"], 3), "POST": (2, [" post ", "POST"], 2)}
