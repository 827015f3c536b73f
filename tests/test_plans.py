"""The physical plans are the ones the design intends at scale."""

from conftest import make_lookup, make_raw
from tillroll.operators import marts, star
from tillroll.sources.landing import land
from tillroll.sources.tables import read_date_range


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_lookup_is_broadcast_and_no_python_runs(spark, scratch):
    """Adaptive execution measures the stored lookup and sends it to every task."""
    make_raw(spark).write.parquet(f"{scratch}/lines")
    make_lookup(spark).write.parquet(f"{scratch}/lookup")
    lines = star.stg_invoices(spark.read.parquet(f"{scratch}/lines"))
    mart = marts.mart_revenue_daily(star.classify_lines(lines, spark.read.parquet(f"{scratch}/lookup")))
    mart.collect()
    plan = _plan(mart)
    assert "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_rollups_plan_no_expand(spark):
    lines = star.classify_lines(star.stg_invoices(make_raw(spark)), make_lookup(spark))
    for mart in (marts.mart_revenue_daily, marts.mart_revenue_monthly, marts.mart_revenue_by_country):
        assert "Expand" not in _plan(mart(lines))


def test_rollups_skip_the_invoice_window(spark):
    lines = star.classify_lines(star.stg_invoices(make_raw(spark)), make_lookup(spark))
    assert "Window" not in _plan(marts.mart_revenue_monthly(lines))


def test_date_range_reads_only_matching_months(spark, scratch):
    land(make_raw(spark), f"{scratch}/raw")
    df = read_date_range(spark, f"{scratch}/raw", "invoice_date", "2010-02-01", "2010-02-28")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(invoice_yyyymm" in plan
    assert df.count() == 5


def test_tasks_that_number_lines_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(star, "LINES_PER_TASK", 1)
    raw = make_raw(spark)
    fact = star.fct_invoice_lines(star.stg_invoices(raw), make_lookup(spark))
    assert fact.rdd.getNumPartitions() == raw.count() + 1


def test_invoice_totals_shuffle_the_stored_lines_once(spark, scratch):
    star.fct_invoice_lines(star.stg_invoices(make_raw(spark)), make_lookup(spark)).write.parquet(f"{scratch}/fact")
    lines = spark.read.parquet(f"{scratch}/fact")
    plan = _plan(star.fct_invoices(star.deal_by_invoice(lines, lines.count())))
    assert plan.count("Exchange hashpartitioning") == 2  # all lines, and the first line of each invoice
