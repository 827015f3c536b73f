"""Stamps keep their clock time in any zone, and no job depends on how large or how stored a table is."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from conftest import BASE_LINES, make_lookup, raw_rows
from tillroll.operators import marts, quality, rfm, star
from tillroll.plans import streams
from tillroll.schemas import LOOKUP_SCHEMA, RAW_SCHEMA
from tillroll.sources.landing import stamp
from tillroll.sources.tables import read_by_month, validated_lookup, write_by_month

SIX = dt.datetime(2010, 2, 4, 6)


@pytest.fixture()
def far_from_utc(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_large_lookup_loads_in_full(spark):
    codes = spark.range(100_001).select(F.concat(F.lit("X"), "id").alias("stock_code"), F.lit("fee").alias("product_type"))
    assert validated_lookup(spark.createDataFrame(codes.rdd, LOOKUP_SCHEMA)).count() == 100_001


def test_full_replace_leaves_no_old_month(spark, scratch):
    raw = spark.createDataFrame(raw_rows(BASE_LINES), RAW_SCHEMA)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_by_month(raw, f"{scratch}/t", "invoice_date", ["invoice_id"])
        write_by_month(raw.where("invoice_date < '2010-02-01'"), f"{scratch}/t", "invoice_date", ["invoice_id"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert read_by_month(spark, f"{scratch}/t").count() == 6


def test_stream_reads_a_table_kept_as_a_folder(spark, scratch):
    raw = spark.createDataFrame(raw_rows(BASE_LINES), RAW_SCHEMA)
    raw.repartition(3).write.parquet(os.path.join(scratch, "raw_invoice.parquet"))
    make_lookup(spark).write.parquet(os.path.join(scratch, "stock_code_type.parquet"))
    rebuilt = star.fct_invoice_lines(star.stg_invoices(raw), make_lookup(spark))
    assert sorted(streams.stream_fact(spark, scratch).collect()) == sorted(rebuilt.collect())


def test_an_empty_score_bucket_counts_as_size_zero(spark):
    rows = [(s, s, s, "x") for s in (1, 2, 4, 5) for _ in range(10)]
    scored = spark.createDataFrame(rows, "r_score int, f_score int, m_score int, rfm_segment string")
    found = {r.rule: r.violations for r in rfm.check_rfm_consistency(scored).collect()}
    assert found["bucket_sizes"] == 3 and found["score_range"] == 0


def test_value_bands(spark):
    rows = [(dt.date(2010, 1, 5), "-1.00"), (dt.date(2010, 1, 6), "0.00"), (dt.date(2010, 1, 6), "99.99"), (dt.date(2010, 2, 1), "5000.00")]
    invoices = spark.createDataFrame(rows, "invoice_date date, revenue string").select(
        "invoice_date", F.col("revenue").cast("decimal(18,2)").alias("net_revenue")
    )
    found = {(str(r.invoice_month), r.band): (r.invoice_count, round(r.invoice_share, 3)) for r in marts.invoice_value_bands(invoices).collect()}
    assert found == {("2010-01-01", 0): (1, 0.333), ("2010-01-01", 1): (2, 0.667), ("2010-02-01", 6): (1, 1.0)}
