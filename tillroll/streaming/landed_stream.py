"""Keep the line fact, the daily mart and the load audit current from a stream of landed lines.

Each job reads landed lines with ``readStream`` and does its work in
``foreachBatch``: exact distinct counts and the invoice line numbering cannot
run on a streaming DataFrame, but they run on each micro-batch.  Every batch is
first written to folders of its own, partitioned by event month (or load month
for the audit), so a replayed batch overwrites them instead of doubling.  The
fact and the audit store the landed lines; the daily mart stores partial sums.
The batch then names what it touches (invoices, days or load stamps) and only
those are recomputed from all that was stored so far, reading only the months
that can hold them, so an invoice or day spread over several batches comes out
whole.  Progress is kept in the stream checkpoint; a stopped job restarted on the same checkpoint
resumes where it stopped, and ``trigger(availableNow=True)`` processes all
available input and then stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.audit import load_audit
from tillroll.operators.marts import MEASURES, merge_by_invoice, revenue_by_invoice, revenue_of_invoices
from tillroll.operators.star import classify_lines, stg_invoices
from tillroll.functions.columns import yyyymm
from tillroll.schemas import MONTH_PARTITION, RAW_SCHEMA
from tillroll.sources.fact_table import FactTable


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class LandedBatches:
    """Micro-batches of landed lines, one folder per batch id, partitioned inside by a key.

    ``partition`` names a derived column and its expression (for example the event month).
    Reading with a list of key values prunes the store to those partitions, so a batch only
    reads the part of the landed history it can touch.
    """

    def __init__(self, spark: SparkSession, path: str, partition: tuple[str, Column], schema: T.StructType = RAW_SCHEMA):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key, self.key_expr = partition
        self._stored = T.StructType(
            schema.fields
            + [T.StructField("batch_id", T.LongType()), T.StructField(self.key, T.IntegerType())]
        )

    def write(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store one batch (replacing an earlier attempt of the same batch) and read it back."""
        folder = f"{self.path}/batch_id={batch_id}"
        batch.select(*self.schema.names).withColumn(self.key, self.key_expr).write.mode(
            "overwrite"
        ).partitionBy(self.key).parquet(folder)
        return self.spark.read.schema(
            T.StructType(self.schema.fields + [T.StructField(self.key, T.IntegerType())])
        ).parquet(folder)

    def read(self, keys: list[int] | None = None) -> DataFrame:
        """Lines landed so far with their partition key, only from partitions ``keys`` when given."""
        try:
            stored = self.spark.read.schema(self._stored).parquet(self.path)
        except AnalysisException:
            stored = self.spark.createDataFrame([], self._stored)
        if keys is not None:
            stored = stored.where(F.col(self.key).isin(*keys))
        return stored.drop("batch_id")


def _keys(df: DataFrame, key: str) -> list[int]:
    """Distinct partition keys of a batch: one per month or day, so a short list."""
    return [r[0] for r in df.select(key).distinct().collect()]


def _event_month() -> tuple[str, Column]:
    return (MONTH_PARTITION, yyyymm(F.to_date("invoice_date")))


def _load_month() -> tuple[str, Column]:
    return ("load_month", yyyymm(F.to_date("_loaded_at")))


def run_until_caught_up(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process all available input in micro-batches, then stop; progress lives in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_fact(stream: DataFrame, lookup: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Maintain the month-partitioned line fact at ``target`` from a stream of landed lines."""
    spark = stream.sparkSession
    landed = LandedBatches(spark, f"{target}/landed", _event_month())
    table = FactTable(spark, f"{target}/fact")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = landed.write(batch, batch_id)
        table.resume()
        newest = rows.agg(F.max("_loaded_at").alias("m")).first()["m"]
        stamps = [m for m in (table.mark(), newest) if m is not None]
        staged = table.stage_touched(landed.read(), lookup, rows, max(stamps) if stamps else None)
        table.apply(staged)
        table.commit(staged)

    run_until_caught_up(stream, process, checkpoint)
    return table.read()


class DailyPartials:
    """Partial revenue sums per (day, invoice), kept by event month and the batch that added them.

    A batch that is processed again replaces its own sums, so it counts once.  Only the
    folders of the months asked for are listed and read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, lines: DataFrame, batch_id: int) -> None:
        """Store the sums of one batch of classified lines."""
        (
            revenue_by_invoice(lines, ["invoice_date"])
            .withColumn(MONTH_PARTITION, F.coalesce(yyyymm("invoice_date"), F.lit(0)))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH_PARTITION, "batch_id")
            .parquet(self.path)
        )

    def read(self, months: list[int]) -> DataFrame:
        """The sums of all batches so far in ``months``."""
        folders = [f"{self.path}/{MONTH_PARTITION}={m}" for m in months]
        stored = self.spark.read.option("basePath", self.path).parquet(*folders)
        return stored.drop(MONTH_PARTITION, "batch_id")


def stream_revenue_daily(stream: DataFrame, lookup: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Maintain the daily revenue mart at ``target``; each batch replaces the days it touches.

    A batch reads its own lines and the partial sums of its days, never the lines landed
    before.  Lines keep the classification of the lookup they arrived under.
    """
    spark = stream.sparkSession
    partials = DailyPartials(spark, f"{target}/partials")
    mart_path = f"{target}/mart"

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        partials.write(classify_lines(stg_invoices(batch), lookup), batch_id)
        days = batch.select(F.to_date("invoice_date").alias("day")).distinct()
        months = _keys(days.select(F.coalesce(yyyymm("day"), F.lit(0)).alias("month")), "month")
        touched = partials.read(months).join(days, F.col("invoice_date").eqNullSafe(F.col("day")), "left_semi")
        (
            revenue_of_invoices(merge_by_invoice(touched))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("invoice_date")
            .parquet(mart_path)
        )

    run_until_caught_up(stream, process, checkpoint)
    return spark.read.parquet(mart_path).select("invoice_date", *MEASURES)


AUDIT_KEY = "load_month"
AUDIT_COLUMNS = ["_loaded_at", "line_count", "invoice_count", "first_event_date", "last_event_date",
                 "late_lines", "guest_lines"]


def stream_load_audit(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Maintain the per-load audit at ``target``, stored by load month.

    Each batch recomputes the audit rows of every stamp in the load months it touches, from
    the landed rows of those months only, and replaces those months of the audit.
    """
    spark = stream.sparkSession
    key, key_expr = _load_month()
    landed = LandedBatches(spark, f"{target}/landed", (key, key_expr))
    audit_path = f"{target}/audit"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = landed.write(batch, batch_id)
        affected = landed.read(_keys(rows, key))
        (
            load_audit(affected)
            .withColumn(AUDIT_KEY, key_expr)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(AUDIT_KEY)
            .parquet(audit_path)
        )

    run_until_caught_up(stream, process, checkpoint)
    return spark.read.parquet(audit_path).select(*AUDIT_COLUMNS)


