"""Load audits: what each load landed, which lines arrived late, and what a reload would change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start, sum_or_zero, timestamp
from tillroll.schemas import SOURCE_COLUMNS

LATE_AFTER_HOURS = 36


def load_audit(raw: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per load stamp: lines, invoices, event-date span, late lines and guest lines."""
    late = F.col("_loaded_at") > F.col("invoice_date") + F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    per_invoice = raw.groupBy("_loaded_at", "invoice_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min("invoice_date").alias("_first"),
        F.max("invoice_date").alias("_last"),
        F.count(F.when(late, F.lit(1))).alias("_late"),
        F.count(F.when(F.col("customer_id").isNull(), F.lit(1))).alias("_guest"),
    )
    return per_invoice.groupBy("_loaded_at").agg(
        F.sum("_lines").cast("long").alias("line_count"),
        F.count(F.col("invoice_id")).alias("invoice_count"),
        F.to_date(F.min("_first")).alias("first_event_date"),
        F.to_date(F.max("_last")).alias("last_event_date"),
        F.sum("_late").cast("long").alias("late_lines"),
        F.sum("_guest").cast("long").alias("guest_lines"),
    )


def late_arrivals(raw: DataFrame, mark: str | dt.datetime = "2011-06-01 00:00:00") -> DataFrame:
    """Lines loaded after ``mark`` grouped by the event month they belong to, with delays."""
    after = raw.where(F.col("_loaded_at") > timestamp(mark))
    delay = F.datediff(F.to_date("_loaded_at"), F.to_date("invoice_date"))
    per_invoice = after.groupBy(month_start(F.to_date("invoice_date")).alias("event_month"), "invoice_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min(F.to_date("invoice_date")).alias("_oldest"),
        F.max(delay).alias("_delay"),
    )
    return per_invoice.groupBy("event_month").agg(
        F.sum("_lines").cast("long").alias("line_count"),
        F.count(F.col("invoice_id")).alias("invoice_count"),
        F.min("_oldest").alias("oldest_event_date"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def invoices_spanning_loads(raw: DataFrame) -> DataFrame:
    """Invoices whose landed lines arrived in two or more loads."""
    per_load = raw.groupBy("invoice_id", "_loaded_at").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("invoice_date").alias("_first")
    )
    return (
        per_load.groupBy("invoice_id")
        .agg(
            F.count(F.col("_loaded_at")).alias("load_count"),
            F.sum("_lines").cast("long").alias("line_count"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
            F.to_date(F.min("_first")).alias("event_date"),
        )
        .where(F.col("load_count") >= 2)
    )


def reload_diff(landed_day: DataFrame, source_day: DataFrame) -> DataFrame:
    """Per invoice of one day: landed lines against current source lines, and a status.

    Lines are compared as multisets over the source columns (nulls equal): both sides are
    counted per distinct line, then matched with a null-safe full outer join.
    """
    line_cols = [c for c in SOURCE_COLUMNS if c != "invoice_id"]
    amount = F.col("unit_price") * F.col("quantity")

    cols = ["invoice_id", *line_cols]

    def per_line(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*cols).agg(
            F.count(F.lit(1)).alias(f"_{side}_n"), F.sum(amount).alias(f"_{side}_amt")
        ).select(*[F.col(c).alias(f"{side}_{c}") for c in cols], f"_{side}_n", f"_{side}_amt")

    a = per_line(landed_day, "l")
    b = per_line(source_day, "s")
    cond = None
    for c in cols:
        eq = F.col(f"l_{c}").eqNullSafe(F.col(f"s_{c}"))
        cond = eq if cond is None else cond & eq
    matched = a.join(b, cond, "full_outer").select(
        F.coalesce(F.col("l_invoice_id"), F.col("s_invoice_id")).alias("invoice_id"),
        "_l_n", "_s_n", "_l_amt", "_s_amt",
    )
    per_invoice = matched.groupBy("invoice_id").agg(
        F.coalesce(F.sum("_l_n"), F.lit(0)).cast("long").alias("landed_lines"),
        F.coalesce(F.sum("_s_n"), F.lit(0)).cast("long").alias("source_lines"),
        sum_or_zero(F.col("_l_amt")).alias("landed_amount"),
        sum_or_zero(F.col("_s_amt")).alias("source_amount"),
        F.max(~F.coalesce(F.col("_l_n"), F.lit(0)).eqNullSafe(F.coalesce(F.col("_s_n"), F.lit(0)))).alias("_differs"),
    )
    status = (
        F.when(F.col("landed_lines") == 0, F.lit("added"))
        .when(F.col("source_lines") == 0, F.lit("removed"))
        .when(F.col("_differs"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return per_invoice.select(
        "invoice_id", status.alias("status"), "landed_lines", "source_lines", "landed_amount", "source_amount"
    )


def changed_days(landed: DataFrame, source: DataFrame) -> DataFrame:
    """Event days on which the landed lines and the source's are not the same lines equally often.

    Days whose lines add up to different hashes have changed.  Only the lines of the other days
    are compared one by one, in one aggregation, so a day with many lines is never in one place.
    """
    sides = landed.select(*SOURCE_COLUMNS, F.lit(1).alias("_n")).unionByName(
        source.select(*SOURCE_COLUMNS, F.lit(-1).alias("_n"))
    ).withColumn("event_date", F.to_date("invoice_date"))
    sums = sides.groupBy("event_date").agg(
        F.sum("_n").alias("_lines"), F.sum(F.col("_n").cast("long") * F.hash(*SOURCE_COLUMNS)).alias("_hashes")
    )
    alike = (F.col("_lines") == 0) & (F.col("_hashes") == 0)
    # One row per day: bounded by the calendar.
    left = sides.join(F.broadcast(sums.where(alike).select("event_date")), "event_date", "left_semi")
    uneven = left.groupBy("event_date", *SOURCE_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return sums.where(~alike).select("event_date").unionByName(uneven.select("event_date").distinct())
