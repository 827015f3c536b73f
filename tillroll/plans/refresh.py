"""Jobs for incremental refresh of the line fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import timestamp
from tillroll.operators import incremental, star
from tillroll.session import materialize, new_workspace
from tillroll.sources.fact_table import FactTable, upsert_by_line_key
from tillroll.sources.tables import read_lookup, read_raw

START_MARK = dt.datetime(2011, 6, 1)


def watermark_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines loaded strictly after 2011-06-01 00:00:00."""
    return incremental.watermark_filter(star.stg_invoices(read_raw(spark, tables_dir)), START_MARK)


def started_fact(spark: SparkSession, tables_dir: str, name: str) -> tuple[FactTable, DataFrame, DataFrame]:
    """A stored fact built from the lines landed up to 2011-06-01, plus all raw lines and the lookup."""
    raw = read_raw(spark, tables_dir)
    lookup = read_lookup(spark, tables_dir)
    table = FactTable(spark, new_workspace(spark, name))
    table.build(raw.where(F.col("_loaded_at") <= timestamp(START_MARK)), lookup)
    return table, raw, lookup


def incremental_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a fact built up to 2011-06-01 with every later load, invoice by invoice."""
    table, raw, lookup = started_fact(spark, tables_dir, "incremental_fact")
    return table.refresh(raw, lookup)


def incremental_fact_line_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line-keyed refresh over the same start: number only later rows and upsert them."""
    table, raw, lookup = started_fact(spark, tables_dir, "incremental_fact_line_key")
    mark = table.mark()
    batch = star.fct_invoice_lines(
        star.stg_invoices(incremental.watermark_filter(raw, mark)), lookup
    )
    return upsert_by_line_key(table, batch)


def refresh_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices where the line-keyed refresh differs from a full rebuild."""
    raw = read_raw(spark, tables_dir)
    lookup = read_lookup(spark, tables_dir)
    stg = star.stg_invoices(raw)
    start_raw = raw.where(F.col("_loaded_at") <= timestamp(START_MARK))
    start = star.fct_invoice_lines(star.stg_invoices(start_raw), lookup)
    mark = start_raw.agg(F.max("_loaded_at")).first()[0]
    refreshed = incremental.line_key_refresh(raw, lookup, start, mark)
    return incremental.refresh_consistency_check(refreshed, star.fct_invoice_lines(stg, lookup))


def replay_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh from empty once per load stamp; ends equal to a full rebuild."""
    versions = incremental.invoice_versions(read_raw(spark, tables_dir), read_lookup(spark, tables_dir))
    return incremental.fact_after(materialize(versions, "replay"))
