"""Jobs that run the streaming maintainers over the given tables read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import RAW_SCHEMA, WORKBOOK_SCHEMA
from tillroll.session import new_workspace
from tillroll.sources.tables import read_lookup, table_path
from tillroll.streaming import landed_stream, workbook_stream


def _pattern(tables_dir: str, name: str) -> str:
    """A pattern that only this table matches.  Streams take a table kept as one file only by a pattern."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines as a stream."""
    return landed_stream.read_stream(spark, _pattern(tables_dir, "raw_invoice"), RAW_SCHEMA)


def stream_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_workspace(spark, "stream_fact")
    return landed_stream.stream_fact(
        _raw_stream(spark, tables_dir), read_lookup(spark, tables_dir), folder, f"{folder}/_checkpoint"
    )


def stream_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_workspace(spark, "stream_revenue_daily")
    return landed_stream.stream_revenue_daily(
        _raw_stream(spark, tables_dir), read_lookup(spark, tables_dir), folder, f"{folder}/_checkpoint"
    )


def stream_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_workspace(spark, "stream_load_audit")
    return landed_stream.stream_load_audit(_raw_stream(spark, tables_dir), folder, f"{folder}/_checkpoint")


def stream_raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_workspace(spark, "stream_raw_ingest")
    stream = landed_stream.read_stream(spark, _pattern(tables_dir, "workbook_rows"), WORKBOOK_SCHEMA)
    return workbook_stream.stream_raw_ingest(stream, folder, f"{folder}/_checkpoint")
