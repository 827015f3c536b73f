"""Jobs that run the data-quality checks and reconciliations over freshly built models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality, star
from tillroll.plans.build import lazy_models, store_models
from tillroll.session import new_workspace
from tillroll.sources.tables import read_lookup, read_raw, read_table

FRESHNESS_NOW = "2011-12-02 12:00:00"


def _models(spark: SparkSession, tables_dir: str) -> quality.Models:
    return lazy_models(read_raw(spark, tables_dir), read_lookup(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(read_raw(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_models(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(_models(spark, tables_dir))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_relationships(_models(spark, tables_dir))


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique_combination(_models(spark, tables_dir))


def reconcile_lines_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _models(spark, tables_dir)
    return quality.reconcile_lines_to_raw(m.raw, m.fct_invoice_lines)


def reconcile_invoices_to_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _models(spark, tables_dir)
    return quality.reconcile_invoices_to_lines(m.fct_invoices, m.fct_invoice_lines)


def reconcile_daily_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_daily_split(_models(spark, tables_dir).mart_revenue_daily)


def reconcile_monthly_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_monthly_split(_models(spark, tables_dir).mart_revenue_monthly)


def check_detail_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_detail_grain(_models(spark, tables_dir).mart_daily_transaction_detail)


def reconcile_marts_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_marts_to_fact(_models(spark, tables_dir))


def check_fact_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookup = read_lookup(spark, tables_dir)
    lines = star.classify_lines(star.stg_invoices(read_raw(spark, tables_dir)), lookup)
    return quality.check_fact_rules(lines, lookup)


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.source_freshness(read_raw(spark, tables_dir), FRESHNESS_NOW)


def baseline_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _models(spark, tables_dir)
    return quality.baseline_compare(m.mart_revenue_monthly, read_table(spark, tables_dir, "revenue_baseline"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every model once, then run the whole suite over the stored tables."""
    models = store_models(
        read_raw(spark, tables_dir), read_lookup(spark, tables_dir), new_workspace(spark, "quality_report")
    )
    return quality.quality_report(models, FRESHNESS_NOW)


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_line_report(read_raw(spark, tables_dir))


def code_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.code_spelling_variants(read_raw(spark, tables_dir))


def description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.description_conflicts(star.stg_invoices(read_raw(spark, tables_dir)))


def customer_country_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_country_changes(star.stg_invoices(read_raw(spark, tables_dir)))
