"""Land workbook sheet rows arriving as a stream, one load stamp per micro-batch.

Each micro-batch is conformed, its malformed rows are quarantined with a
reason, and its good rows are written, partitioned by event month, to the
batch's own folder of the landed table.  The batch's stamp is recorded before
its rows are written, so a replayed batch reuses its stamp and overwrites its
own folder: a restart neither loses nor doubles a sheet row.  Stamps are the
wall-clock time in whole seconds, pushed forward where needed so that they
rise strictly from batch to batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import timestamp, yyyymm
from tillroll.schemas import MONTH_PARTITION, RAW_COLUMNS, RAW_SCHEMA
from tillroll.sources.workbook import conform_rows, quarantined_rows
from tillroll.streaming.landed_stream import run_until_caught_up

LANDED_COLUMNS = ["sheet", "sheet_row"] + RAW_COLUMNS
_STAMP_LOG = "batch_id long, stamp timestamp_ntz"


class BatchStamps:
    """The load stamp given to each micro-batch, kept beside the landed table."""

    def __init__(self, spark: SparkSession, path: str, clock=None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.clock = clock or (lambda: dt.datetime.now().replace(microsecond=0))

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_STAMP_LOG).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], _STAMP_LOG)

    def stamp_for(self, batch_id: int) -> dt.datetime:
        row = self._log().agg(
            F.max(F.when(F.col("batch_id") == batch_id, F.col("stamp"))).alias("mine"),
            F.max(F.when(F.col("batch_id") < batch_id, F.col("stamp"))).alias("before"),
        ).first()
        if row["mine"] is not None:
            return row["mine"]
        stamp = self.clock()
        if row["before"] is not None and stamp <= row["before"]:
            stamp = row["before"] + dt.timedelta(seconds=1)
        self.spark.createDataFrame([(batch_id, stamp)], _STAMP_LOG).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.path}/batch={batch_id}")
        return stamp


def stream_raw_ingest(stream: DataFrame, target: str, checkpoint: str, clock=None) -> DataFrame:
    """Land a stream of workbook rows at ``target``; returns the landed rows with their keys."""
    spark = stream.sparkSession
    stamps = BatchStamps(spark, f"{target}/_stamps", clock)

    def process(batch: DataFrame, batch_id: int) -> None:
        stamp = stamps.stamp_for(batch_id)
        batch = batch.persist()
        quarantined_rows(batch).write.mode("overwrite").parquet(f"{target}/quarantine/batch={batch_id}")
        (
            conform_rows(batch)
            .withColumn("_loaded_at", timestamp(stamp))
            .withColumn(MONTH_PARTITION, yyyymm(F.to_date("invoice_date")))
            .write.mode("overwrite")
            .partitionBy(MONTH_PARTITION)
            .parquet(f"{target}/landed/batch={batch_id}")
        )
        batch.unpersist()

    run_until_caught_up(stream, process, checkpoint)
    schema = T.StructType(
        [T.StructField("sheet", T.StringType()), T.StructField("sheet_row", T.LongType())]
        + RAW_SCHEMA.fields
        + [T.StructField(MONTH_PARTITION, T.IntegerType())]
    )
    try:
        return spark.read.schema(schema).parquet(f"{target}/landed").select(*LANDED_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], schema).select(*LANDED_COLUMNS)
