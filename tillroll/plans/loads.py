"""Jobs for landing lines: workbook conforming, lookup loading, backfill, reloads and audits.

Jobs that change the landed table first copy the given ``raw_invoice`` into a
month-partitioned working table below ``spark.checkpoint.dir`` and then apply
the load to that copy, so the given tables are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import audit
from tillroll.schemas import LOOKUP_SCHEMA, RAW_COLUMNS, WORKBOOK_SCHEMA
from tillroll.session import materialize, new_workspace
from tillroll.sources import landing, workbook, xlsx
from tillroll.sources.tables import InvalidLookup, read_raw, read_table, read_date_range, validated_lookup

BACKFILL_STAMP = "2011-12-10 06:00:00"
RELOAD_DAY = "2011-11-15"


def _workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workbook_rows", WORKBOOK_SCHEMA)


def _working_copy(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """A month-partitioned working copy of the landed lines, and a staging folder beside it."""
    folder = new_workspace(spark, name)
    landing.land(read_raw(spark, tables_dir), f"{folder}/raw_invoice")
    return f"{folder}/raw_invoice", f"{folder}/_staging"


def workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed sheet rows of both sheets, keyed by sheet and sheet_row.

    The sheet-row table already holds both sheets stacked by column name; malformed rows
    are written to a quarantine table beside the result.
    """
    rows = _workbook(spark, tables_dir)
    folder = new_workspace(spark, "workbook_ingest")
    workbook.quarantined_rows(rows).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return workbook.conform_rows(rows)


def quarantine_bad_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed sheet rows with their reasons, written beside the loaded table."""
    folder = new_workspace(spark, "quarantine")
    workbook.quarantined_rows(_workbook(spark, tables_dir)).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def sheet_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbook.sheet_overlap_report(workbook.conform_rows(_workbook(spark, tables_dir)))


def load_stock_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated lookup, or no rows when it breaks a rule."""
    lookup = read_table(spark, tables_dir, "stock_code_type", LOOKUP_SCHEMA)
    try:
        return validated_lookup(lookup)
    except InvalidLookup:
        return spark.createDataFrame([], LOOKUP_SCHEMA)


def backfill_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the landed table with every conformed sheet line stamped at one load time."""
    folder = new_workspace(spark, "backfill")
    return landing.backfill(
        _workbook(spark, tables_dir), f"{folder}/raw_invoice", f"{folder}/quarantine", BACKFILL_STAMP
    )


def load_workbooks(spark: SparkSession, workbooks: str, stamp_at: str = BACKFILL_STAMP) -> DataFrame:
    """Replace the landed table with the lines of every sheet in a folder of workbooks.

    Files and sheets may have any name.  Sheets that cannot be loaded are listed with the
    reason in the table ``rejected_sheets`` beside the landed one, malformed rows in ``quarantine``.
    """
    folder = new_workspace(spark, "load_workbooks")
    sheets = xlsx.find_sheets(spark, workbooks)
    sheets.where("problem is not null").write.parquet(f"{folder}/rejected_sheets")
    rows = materialize(xlsx.read_sheets(spark, workbooks, sheets), "sheet-rows")
    return landing.backfill(rows, f"{folder}/raw_invoice", f"{folder}/quarantine", stamp_at)


def merge_overlapping_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the landed table with the sheets' lines, counting those in both sheets once."""
    folder = new_workspace(spark, "merged_sheets")
    rows = _workbook(spark, tables_dir)
    workbook.quarantined_rows(rows).write.mode("overwrite").parquet(f"{folder}/quarantine")
    merged = workbook.merged_sheets(workbook.conform_rows(rows))
    return landing.land(landing.stamp(merged, BACKFILL_STAMP), f"{folder}/raw_invoice")


def reload_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload one event day from the workbook into a copy of the landed table."""
    raw_path, staging = _working_copy(spark, tables_dir, "reload_day")
    return landing.reload_day(_workbook(spark, tables_dir), raw_path, RELOAD_DAY, BACKFILL_STAMP, staging)


def delete_event_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete one event day from a copy of the landed table."""
    raw_path, staging = _working_copy(spark, tables_dir, "delete_event_day")
    return landing.delete_event_day(spark, raw_path, RELOAD_DAY, staging)


def run_load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the logged loader runs against a copy of the landed table."""
    raw_path, staging = _working_copy(spark, tables_dir, "run_load_requests")
    landed, rejected = landing.run_load_requests(
        read_table(spark, tables_dir, "load_requests"),
        _workbook(spark, tables_dir),
        raw_path,
        raw_path + "_quarantine",
        staging,
    )
    # Invalid requests are reported beside the landed table, each with its reason.
    rejected.write.mode("overwrite").parquet(raw_path + "_rejected_requests")
    return landed


def lines_in_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines of 2011-03-01 to 2011-05-31, reading only the months that can hold them."""
    raw_path, _ = _working_copy(spark, tables_dir, "lines_in_date_range")
    return read_date_range(spark, raw_path, "invoice_date", "2011-03-01", "2011-05-31").select(*RAW_COLUMNS)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.load_audit(read_raw(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.late_arrivals(read_raw(spark, tables_dir), "2011-06-01 00:00:00")


def invoices_spanning_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.invoices_spanning_loads(read_raw(spark, tables_dir))


def reload_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What reloading 2011-11-15 would change, per invoice."""
    day = F.lit(RELOAD_DAY).cast("date")
    landed = read_raw(spark, tables_dir).where(F.to_date("invoice_date") == day)
    source = workbook.conform_rows(_workbook(spark, tables_dir)).where(F.to_date("invoice_date") == day)
    return audit.reload_diff(landed, source)
