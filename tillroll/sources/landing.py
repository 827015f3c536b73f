"""The landed-line table: backfill, one-day reload, day delete and loader-run replay.

The table is Parquet partitioned by event month (``invoice_yyyymm``) and
clustered by event day, invoice and stock code.  Every change rewrites whole
months with a dynamic partition overwrite, which swaps them in once all their
new contents are written.  A month that ends up with no rows is overwritten on
its own with an empty frame.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import timestamp, yyyymm
from tillroll.schemas import MONTH_PARTITION, RAW_COLUMNS, RAW_SCHEMA
from tillroll.sources.tables import clear_month, in_months, read_by_month, with_month, write_by_month
from tillroll.sources.workbook import conform_rows, quarantined_rows

# Landed rows are clustered by event time, invoice and stock code.
RAW_CLUSTER = ["invoice_date", "invoice_id", "stock_code"]


def _day(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


_RAW_WITH_MONTH = T.StructType(RAW_SCHEMA.fields + [T.StructField(MONTH_PARTITION, T.IntegerType())])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path``."""
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
    except AnalysisException:
        return False
    return True


def landed_months(spark: SparkSession, path: str) -> DataFrame:
    """The landed table with its month partition column, for month-pruned reads."""
    return spark.read.schema(_RAW_WITH_MONTH).parquet(path)


def create_raw_table_if_missing(spark: SparkSession, path: str) -> None:
    """Create an empty landed-line table with the declared schema when none exists."""
    if not table_exists(spark, path):
        empty = spark.createDataFrame([], RAW_SCHEMA)
        write_by_month(empty, path, "invoice_date", RAW_CLUSTER, mode="overwrite")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return read_by_month(spark, path, RAW_SCHEMA).select(*RAW_COLUMNS)


def land(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole landed table at ``path`` with ``df`` (raw line schema)."""
    write_by_month(df.select(*RAW_COLUMNS), path, "invoice_date", RAW_CLUSTER, mode="overwrite")
    return read_landed(df.sparkSession, path)


def stamp(rows: DataFrame, stamp_at: str | dt.datetime) -> DataFrame:
    """Landed-line rows of conformed sheet rows, all stamped with one load time."""
    return rows.select(
        *[c for c in RAW_COLUMNS if c != "_loaded_at"],
        timestamp(stamp_at).alias("_loaded_at"),
    )


def backfill(
    workbook_rows: DataFrame,
    raw_path: str,
    quarantine_path: str,
    stamp_at: str | dt.datetime,
) -> DataFrame:
    """Replace the landed table with every conformed sheet line, stamped once.

    Malformed sheet rows go to the quarantine table beside it.
    """
    spark = workbook_rows.sparkSession
    create_raw_table_if_missing(spark, raw_path)
    quarantined_rows(workbook_rows).write.mode("overwrite").parquet(quarantine_path)
    return land(stamp(conform_rows(workbook_rows), stamp_at), raw_path)


def replace_months(
    spark: SparkSession, path: str, new_contents: DataFrame, months: Iterable[int], arranged: bool = False
) -> None:
    """Swap in the new contents of ``months``; months left with no rows end up empty.

    The new contents may come from the table itself: a dynamic overwrite leaves the old files
    in place until every task has written.  ``arranged`` says that they lie as the table's own
    files do, in their months and in order, so they are not dealt out and sorted again.
    """
    months = sorted(set(months))
    if not months:
        return
    rows = new_contents.select(*RAW_COLUMNS)
    # Found before the old files go.  Only the dates are read for it.
    present = {r[0] for r in rows.select(yyyymm(F.to_date("invoice_date"))).distinct().collect()}
    if arranged:
        placed = with_month(rows, "invoice_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        placed.partitionBy(MONTH_PARTITION).parquet(path)
    else:
        write_by_month(rows, path, "invoice_date", RAW_CLUSTER, only_present_months=True)
    for month in months:
        if month not in present:
            clear_month(spark, path, month, RAW_SCHEMA)


def reload_day(
    workbook_rows: DataFrame,
    raw_path: str,
    day: str | dt.date,
    stamp_at: str | dt.datetime,
    staging_root: str,
) -> DataFrame:
    """Clear one event day in the landed table and insert its current sheet lines, stamped.

    Only the month holding the day is rewritten; running it twice gives the same rows.
    Nothing is staged any more, so ``staging_root`` is only kept for callers that name one.
    """
    spark = workbook_rows.sparkSession
    d = _day(day)
    month = d.year * 100 + d.month
    create_raw_table_if_missing(spark, raw_path)
    landed = landed_months(spark, raw_path).where(F.col(MONTH_PARTITION) == F.lit(month))
    keep = landed.drop(MONTH_PARTITION).where(F.to_date("invoice_date") != F.lit(d))
    fresh = stamp(conform_rows(workbook_rows).where(F.to_date("invoice_date") == F.lit(d)), stamp_at)
    replace_months(spark, raw_path, keep.select(*RAW_COLUMNS).unionByName(fresh), [month])
    return read_landed(spark, raw_path)


def delete_where(
    spark: SparkSession, raw_path: str, condition: Column, months: Iterable[int], staging_root: str
) -> DataFrame:
    """Delete the landed lines of ``months`` for which ``condition`` holds.

    Parquet tables have no row deletes, so each named month is rewritten without those
    rows; the condition must only match rows of the named months.  ``staging_root`` is not used.
    """
    months = sorted(set(months))
    landed = landed_months(spark, raw_path).where(F.col(MONTH_PARTITION).isin(*months))
    keep = landed.drop(MONTH_PARTITION).where(~F.coalesce(condition, F.lit(False)))
    replace_months(spark, raw_path, keep.select(*RAW_COLUMNS), months)
    return read_landed(spark, raw_path)


def delete_event_day(spark: SparkSession, raw_path: str, day: str | dt.date, staging_root: str) -> DataFrame:
    """Delete every landed line of one event day; only that day's month is rewritten."""
    d = _day(day)
    return delete_where(
        spark, raw_path, F.to_date("invoice_date") == F.lit(d), [d.year * 100 + d.month], staging_root
    )


def request_problems(requests: DataFrame) -> DataFrame:
    """Each loader request with ``reason`` null when valid, else why it is rejected."""
    mode, load_date = F.col("mode"), F.col("load_date")
    well_formed = load_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    parsed = F.try_to_date(load_date, "yyyy-MM-dd")
    real_day = parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == load_date)
    reason = (
        F.when(mode.isNull() | ~mode.isin("backfill", "date"), F.lit("unknown_mode"))
        .when((mode == "backfill") & load_date.isNotNull(), F.lit("backfill_with_date"))
        .when((mode == "date") & load_date.isNull(), F.lit("missing_date"))
        .when((mode == "date") & ~well_formed, F.lit("bad_date_format"))
        .when((mode == "date") & ~real_day, F.lit("impossible_date"))
    )
    return requests.withColumn("reason", reason)


def valid_runs(requests: DataFrame) -> list:
    """Valid loader runs in (requested_at, request_id) order.

    The request log is small control data (one row per loader run), so it is listed on
    the driver.
    """
    return (
        request_problems(requests)
        .where(F.col("reason").isNull())
        .select("request_id", "mode", "load_date", "requested_at")
        .orderBy("requested_at", "request_id")
        .collect()
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    return request_problems(requests).where(F.col("reason").isNotNull()).select(
        "request_id", "mode", "load_date", "requested_at", "reason"
    )


def run_load_requests(
    requests: DataFrame,
    workbook_rows: DataFrame,
    raw_path: str,
    quarantine_path: str,
    staging_root: str,
) -> tuple[DataFrame, DataFrame]:
    """Apply the valid loader runs in time order in one pass over the landed table.

    Applying runs in order means: the last valid backfill replaces everything, and after
    it each event day holds the sheet lines of the last run that reloaded it, stamped
    with that run's start time.  That final state is computed directly and written once:
    a backfill rewrites the whole table, otherwise only the months of reloaded days are
    rewritten.  Returns (landed table, rejected requests with reasons).
    """
    spark = requests.sparkSession
    runs = valid_runs(requests)
    backfills = [r for r in runs if r["mode"] == "backfill"]
    last_backfill = backfills[-1] if backfills else None
    after = runs[runs.index(last_backfill) + 1:] if last_backfill else runs
    day_stamp: dict[dt.date, dt.datetime] = {}
    for r in after:
        day_stamp[_day(r["load_date"])] = r["requested_at"]

    conformed = conform_rows(workbook_rows)
    create_raw_table_if_missing(spark, raw_path)
    if last_backfill is not None:
        quarantined_rows(workbook_rows).write.mode("overwrite").parquet(quarantine_path)
        base = stamp(conformed, last_backfill["requested_at"])
    else:
        # Only the months of reloaded days change, so only those are read.
        months = {d.year * 100 + d.month for d in day_stamp}
        base = in_months(landed_months(spark, raw_path), months)
    if day_stamp:
        # One row per reloaded day: bounded by the number of loader runs.
        days = F.broadcast(
            spark.createDataFrame(
                [(d, s) for d, s in sorted(day_stamp.items())], "_day date, _stamp timestamp_ntz"
            )
        )
        on_day = F.to_date("invoice_date") == F.col("_day")
        kept = base.join(days, on_day, "left_anti")
        fresh = conformed.join(days, on_day).withColumn("_loaded_at", F.col("_stamp"))
        final = kept.select(*RAW_COLUMNS).unionByName(fresh.select(*RAW_COLUMNS))
    else:
        final = base.select(*RAW_COLUMNS)

    if last_backfill is not None:
        staged_path = f"{staging_root}/stage-{uuid.uuid4().hex[:12]}"
        final.write.mode("overwrite").parquet(staged_path)
        land(spark.read.schema(RAW_SCHEMA).parquet(staged_path), raw_path)
    elif day_stamp:
        replace_months(spark, raw_path, final, months)
    return read_landed(spark, raw_path), rejected_requests(requests)


def run_load_requests_one_by_one(
    requests: DataFrame,
    workbook_rows: DataFrame,
    raw_path: str,
    quarantine_path: str,
    staging_root: str,
) -> DataFrame:
    """Replay each valid loader run as its own load, in time order (the loader's own way)."""
    for run in valid_runs(requests):
        if run["mode"] == "backfill":
            backfill(workbook_rows, raw_path, quarantine_path, run["requested_at"])
        else:
            reload_day(workbook_rows, raw_path, run["load_date"], run["requested_at"], staging_root)
    return read_landed(requests.sparkSession, raw_path)
