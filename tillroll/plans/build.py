"""Build every model from landed lines and the lookup, store them, and run the check suite."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import marts, quality, rfm, star
from tillroll.operators.quality import Models
from tillroll.schemas import MONTH_PARTITION, RAW_COLUMNS
from tillroll.session import new_workspace
from tillroll.sources.tables import read_by_month, read_lookup, read_raw, write_by_month

MODEL_NAMES = [
    "stg_invoices",
    "dim_date",
    "dim_customers",
    "dim_products",
    "fct_invoice_lines",
    "fct_invoices",
    "mart_revenue_daily",
    "mart_revenue_monthly",
    "mart_revenue_by_country",
    "mart_daily_transaction_detail",
    "mart_customer_rfm",
]


class ChecksFailed(RuntimeError):
    """A check of the suite failed after the build."""


def lazy_models(raw: DataFrame, lookup: DataFrame) -> Models:
    """Every model as an unevaluated plan over ``raw`` and ``lookup``."""
    spark = raw.sparkSession
    stg = star.stg_invoices(raw)
    classified = star.classify_lines(stg, lookup)
    models: Models

    def numbered() -> DataFrame:
        return star.number_lines(star.deal_by_invoice(classified, raw.count()))

    models = Models(
        raw=raw,
        lookup=lookup,
        dim_date=lambda: star.dim_date(spark),
        dim_customers=lambda: star.dim_customers(stg),
        dim_products=lambda: star.dim_products(stg, lookup),
        fct_invoice_lines=numbered,
        fct_invoices=lambda: star.fct_invoices(models.fct_invoice_lines),
        mart_revenue_daily=lambda: marts.mart_revenue_daily(classified),
        mart_revenue_monthly=lambda: marts.mart_revenue_monthly(classified),
        mart_revenue_by_country=lambda: marts.mart_revenue_by_country(classified),
        mart_daily_transaction_detail=lambda: marts.mart_daily_transaction_detail(classified),
        mart_customer_rfm=lambda: rfm.mart_customer_rfm(classified),
    )
    return models


def store_models(raw: DataFrame, lookup: DataFrame, folder: str) -> Models:
    """Write every model as its own table below ``folder`` and return them read back.

    The line fact is written first and every other model is built from the stored fact, so
    the invoice window and the classification run once.  Both facts are partitioned by event
    month.
    """
    spark = raw.sparkSession
    star.stg_invoices(raw).write.mode("overwrite").parquet(f"{folder}/stg_invoices")
    stg = spark.read.parquet(f"{folder}/stg_invoices")
    write_by_month(star.fct_invoice_lines(stg, lookup), f"{folder}/fct_invoice_lines", "invoice_date",
                   ["invoice_date", "invoice_id", "line_number"])
    lines = read_by_month(spark, f"{folder}/fct_invoice_lines").select(*star.FACT_COLUMNS)
    return store_dependents(raw, stg, lookup, lines, folder)


def store_dependents(
    raw: DataFrame, stg: DataFrame, lookup: DataFrame, lines: DataFrame, folder: str, max_parallel_writes: int = 4
) -> Models:
    """Write the dimensions, the invoice fact and the marts from the stored line fact ``lines``."""
    spark = raw.sparkSession
    # Dealt out once, the lines serve every total of an invoice where they lie.
    by_invoice = star.deal_by_invoice(lines, lines.count())
    plain = {
        "dim_date": star.dim_date(spark),
        "dim_customers": star.dim_customers(stg),
        "dim_products": star.dim_products(stg, lookup),
        "mart_revenue_daily": marts.mart_revenue_daily(lines),
        "mart_revenue_monthly": marts.mart_revenue_monthly(lines),
        "mart_revenue_by_country": marts.mart_revenue_by_country(lines),
        "mart_daily_transaction_detail": marts.mart_daily_transaction_detail(lines),
        "mart_customer_rfm": rfm.mart_customer_rfm(lines),
    }
    writes = [
        lambda: write_by_month(star.fct_invoices(by_invoice), f"{folder}/fct_invoices", "invoice_date", ["invoice_id"])
    ] + [
        (lambda df=df, name=name: df.write.mode("overwrite").parquet(f"{folder}/{name}")) for name, df in plain.items()
    ]
    # These models only read the stored fact and the landed lines, so their jobs run at once.
    with ThreadPoolExecutor(max_workers=max_parallel_writes) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    stored = {name: spark.read.parquet(f"{folder}/{name}") for name in plain}
    return Models(
        raw=raw,
        lookup=lookup,
        fct_invoice_lines=lines,
        fct_invoices=read_by_month(spark, f"{folder}/fct_invoices"),
        **stored,
    )


def checked(models: Models, folder: str, now: str | dt.datetime, fail_on_check: bool = True) -> DataFrame:
    """Run the check suite over stored models, and store and return its report.

    Raises :class:`ChecksFailed` when a check fails and ``fail_on_check`` is set; a stale
    source only warns.
    """
    quality.quality_report(models, now).write.mode("overwrite").parquet(f"{folder}/_quality_report")
    report = models.raw.sparkSession.read.parquet(f"{folder}/_quality_report")
    failed = quality.failed_checks(report.collect())
    if failed and fail_on_check:
        raise ChecksFailed("checks failed: " + ", ".join(failed))
    return report


def rebuild_dependents(
    landed: DataFrame, lookup: DataFrame, lines: DataFrame, folder: str, now: str | dt.datetime
) -> DataFrame:
    """After the line fact changed: rebuild every other model below ``folder`` and run the check suite."""
    return checked(store_dependents(landed, star.stg_invoices(landed), lookup, lines, folder), folder, now)


def build_all(
    raw: DataFrame,
    lookup: DataFrame,
    folder: str,
    now: str | dt.datetime = "2011-12-02 12:00:00",
    fail_on_check: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Build and store every model, run the suite, and return (row counts, check report)."""
    spark = raw.sparkSession
    models = store_models(raw, lookup, folder)
    counts = None
    for name in MODEL_NAMES:
        # Each stored model is also published as a view of the session, for SQL users.
        table = spark.read.parquet(f"{folder}/{name}").drop(MONTH_PARTITION)
        table.createOrReplaceTempView(name)
        part = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts, checked(models, folder, now, fail_on_check)


def full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, store and check every model; one row count per model."""
    raw = read_raw(spark, tables_dir).select(*RAW_COLUMNS)
    counts, _ = build_all(raw, read_lookup(spark, tables_dir), new_workspace(spark, "full_build"))
    return counts
