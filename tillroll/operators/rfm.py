"""Recency-frequency-monetary scoring of known customers.

Scores are exact quintiles over the whole customer population.  The customers at
which a new quintile begins are found by counting ranges of the values, so no task
ever holds or sorts all customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import sum_or_zero
from tillroll.operators.ranking import exact_ntiles
from tillroll.session import materialize
from tillroll.schemas import RETURN, UNKNOWN_CUSTOMER_ID

RFM_COLUMNS = [
    "customer_id",
    "last_purchase_date",
    "recency",
    "r_score",
    "frequency",
    "f_score",
    "monetary",
    "m_score",
    "rfm_segment",
]


def customer_values(lines: DataFrame, reference_date: Column) -> DataFrame:
    """Per known customer: last purchase date, recency, frequency and monetary value.

    frequency counts distinct invoices holding a non-return line (0 is possible); monetary
    sums merchandise amounts with returns netted in; recency counts days from the last line
    of any type to ``reference_date``.
    """
    known = lines.where(F.col("customer_id") != F.lit(UNKNOWN_CUSTOMER_ID))
    is_return = F.col("transaction_type") == F.lit(RETURN)
    per_invoice = known.groupBy("customer_id", "invoice_id").agg(
        F.max("invoice_date").alias("_last"),
        F.max(~is_return).alias("_sale"),
        F.sum(F.when(F.col("is_merchandise"), F.col("line_amount"))).alias("_merch"),
    )
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.max("_last").alias("last_purchase_date"),
        F.count(F.when(F.col("_sale"), F.lit(1))).alias("frequency"),
        sum_or_zero(F.col("_merch")).alias("monetary"),
    )
    return per_customer.withColumn(
        "recency", F.datediff(reference_date, F.col("last_purchase_date")).cast("int")
    )


def segment(r: Column, f: Column, m: Column) -> Column:
    """Four-way segment from the three scores (5 is best on each)."""
    valuable = (f >= 4) | (m >= 4)
    return (
        F.when((r >= 4) & valuable, F.lit("Champions"))
        .when(r >= 4, F.lit("Recent/New"))
        .when((r <= 2) & valuable, F.lit("At Risk"))
        .otherwise(F.lit("Others"))
    )


def score_customers(values: DataFrame, k: int = 5) -> DataFrame:
    """Exact k-quantile scores: recency descending, frequency and monetary ascending, ties by id.

    The one-row-per-customer values are first stored, because the scores read them a few times.
    """
    by = {"r_score": -F.col("recency"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    scored = exact_ntiles(materialize(values, "rfm-values"), by, "customer_id", k)
    return scored.withColumn(
        "rfm_segment", segment(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    ).select(*RFM_COLUMNS)


def mart_customer_rfm(lines: DataFrame) -> DataFrame:
    """RFM values, quintile scores and segment; the reference date is the fact's latest day."""
    reference = lines.select(F.max("invoice_date")).scalar()
    return score_customers(customer_values(lines, reference))


def mart_customer_rfm_as_of(lines: DataFrame, as_of: str | dt.date = "2011-06-30") -> DataFrame:
    """RFM as it stood on ``as_of``: lines on or before it, reference date ``as_of`` itself."""
    day = F.lit(dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)
    return score_customers(customer_values(lines.where(F.col("invoice_date") <= day), day))


def monetary_quintiles(lines: DataFrame, k: int = 5) -> DataFrame:
    """Exact global k-quantile bucket of each known customer's monetary value."""
    values = materialize(customer_values(lines, F.current_date()).select("customer_id", "monetary"), "monetary")
    return exact_ntiles(values, {"bucket": F.col("monetary")}, "customer_id", k)


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Customers, monetary and invoice totals and recency range per segment."""
    return rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        sum_or_zero(F.col("monetary")).alias("total_monetary"),
        F.sum("frequency").cast("long").alias("total_frequency"),
        F.min("recency").alias("min_recency"),
        F.max("recency").alias("max_recency"),
    )


def check_rfm_consistency(rfm: DataFrame, k: int = 5) -> DataFrame:
    """Three rule rows: scores outside 1..k, wrong segment, and unbalanced bucket sizes."""
    scores = ["r_score", "f_score", "m_score"]
    bad_range = F.lit(False)
    for s in scores:
        bad_range = bad_range | F.col(s).isNull() | (F.col(s) < 1) | (F.col(s) > k)
    expected = segment(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    row_rules = rfm.agg(
        F.count(F.when(bad_range, F.lit(1))).alias("score_range"),
        F.count(F.when(~expected.eqNullSafe(F.col("rfm_segment")), F.lit(1))).alias("segment"),
    )
    # Bucket sizes per score: they may differ by at most one and never grow with the bucket.
    sizes = rfm.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("score"), F.col(s).alias("bucket")) for s in scores])
        ).alias("_s")
    ).groupBy("_s.score", "_s.bucket").agg(F.count(F.lit(1)).alias("_n"))
    per_score = sizes.where("bucket is not null").groupBy("score").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "_n"))).alias("_held")
    )
    every = F.transform(
        F.sequence(F.lit(1), F.lit(k)), lambda b: F.coalesce(F.try_element_at("_held", b), F.lit(0).cast("long"))
    )
    counted = per_score.select(every.alias("_sizes"))
    uneven = (F.array_max("_sizes") - F.array_min("_sizes") > 1) | (
        F.col("_sizes") != F.sort_array("_sizes", asc=False)
    )
    bucket_rule = counted.agg(F.count(F.when(uneven, F.lit(1))).alias("bucket_sizes"))
    row_rules_long = row_rules.select(
        F.explode(
            F.array(
                F.struct(F.lit("score_range").alias("rule"), F.col("score_range").cast("long").alias("violations")),
                F.struct(F.lit("segment").alias("rule"), F.col("segment").cast("long").alias("violations")),
            )
        ).alias("_r")
    ).select("_r.*")
    bucket_long = bucket_rule.select(
        F.lit("bucket_sizes").alias("rule"), F.col("bucket_sizes").cast("long").alias("violations")
    )
    return row_rules_long.unionByName(bucket_long)
