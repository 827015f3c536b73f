"""Table I/O: declared-schema reads, month-partitioned writes and month-pruned reads.

Landed lines and both facts are stored as Parquet partitioned by the event month
(``invoice_yyyymm``) and clustered by event day inside each month, so date-range
reads prune whole months and skip row groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import yyyymm
from tillroll.schemas import LOOKUP_PRODUCT_TYPES, LOOKUP_SCHEMA, MONTH_PARTITION, RAW_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of a tables folder, with a declared schema when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed invoice lines, read with the declared raw schema."""
    return read_table(spark, tables_dir, "raw_invoice", RAW_SCHEMA)


class InvalidLookup(ValueError):
    """The classification lookup broke one of its rules."""


def lookup_problems(lookup: DataFrame) -> dict[str, int]:
    """Counts of rule breaks in a lookup, found in one pass over it."""
    code, ptype = F.col("stock_code"), F.col("product_type")
    row = lookup.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(code.isNull(), F.lit(1))).alias("null_code"),
        F.count(F.when(ptype.isNull(), F.lit(1))).alias("null_type"),
        F.count(F.when(ptype.isNotNull() & ~ptype.isin(*LOOKUP_PRODUCT_TYPES), F.lit(1))).alias("bad_type"),
        F.countDistinct(code).alias("distinct_codes"),
    ).first()
    return {
        "rows": row["rows"],
        "null_stock_code": row["null_code"],
        "null_product_type": row["null_type"],
        "unknown_product_type": row["bad_type"],
        "repeated_stock_code": row["rows"] - row["null_code"] - row["distinct_codes"],
    }


def validated_lookup(lookup: DataFrame) -> DataFrame:
    """The lookup with its declared schema, after checking not-null, uniqueness and types."""
    typed = lookup.select(
        F.col("stock_code").cast("string").alias("stock_code"),
        F.col("product_type").cast("string").alias("product_type"),
    )
    problems = lookup_problems(typed)
    bad = {k: v for k, v in problems.items() if k != "rows" and v}
    if bad:
        raise InvalidLookup(f"stock code lookup rejected: {bad}")
    return typed


def read_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and validate the classification lookup."""
    return validated_lookup(read_table(spark, tables_dir, "stock_code_type", LOOKUP_SCHEMA))


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load and validate a lookup kept as CSV with a ``stock_code,product_type`` header."""
    return validated_lookup(spark.read.schema(LOOKUP_SCHEMA).option("header", True).csv(path))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by an old-to-new map; names not in ``df`` are ignored."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the given types; nulls stay null, and ANSI mode rejects bad values."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn(MONTH_PARTITION, yyyymm(F.to_date(F.col(date_col))))


def write_by_month(
    df: DataFrame,
    path: str,
    date_col: str,
    cluster_by: Sequence[str | Column],
    mode: str = "overwrite",
    only_present_months: bool = False,
) -> None:
    """Write ``df`` partitioned by the event month of ``date_col``, clustered by ``cluster_by``.

    Rows are rebalanced on the month column: adaptive execution sends each month to few
    tasks (so each month gets few, large files), splits a month that holds a third of all
    rows over many tasks, and needs no sampling pass over the input.  Each task sorts its
    rows by month and ``cluster_by`` so files are clustered for row-group skipping.  With
    ``only_present_months`` only the months that occur in ``df`` are replaced and all
    other months of the table stay as they are.
    """
    cluster = [F.col(MONTH_PARTITION)] + [F.col(c) if isinstance(c, str) else c for c in cluster_by]
    out = with_month(df, date_col).hint("rebalance", MONTH_PARTITION).sortWithinPartitions(*cluster)
    replaced = "dynamic" if only_present_months else "static"
    out.write.mode(mode).partitionBy(MONTH_PARTITION).option("partitionOverwriteMode", replaced).parquet(path)


def clear_month(spark: SparkSession, path: str, month: int, schema: T.StructType) -> None:
    """Leave the month partition ``month`` of a table with no rows.

    A dynamic overwrite never touches a month that receives no rows, so a month that
    must end up empty is overwritten on its own with an empty frame.
    """
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{MONTH_PARTITION}={month}")


def read_by_month(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a month-partitioned table; the partition column stays hidden from the result."""
    reader = spark.read if schema is None else spark.read.schema(
        T.StructType(schema.fields + [T.StructField(MONTH_PARTITION, T.IntegerType())])
    )
    return reader.parquet(path).drop(MONTH_PARTITION)


def in_months(lines: DataFrame, months: Iterable[int]) -> DataFrame:
    """Landed or conformed lines of the given event months; a month-partitioned table opens only those."""
    key = F.col(MONTH_PARTITION) if MONTH_PARTITION in lines.columns else yyyymm(F.to_date("invoice_date"))
    return lines.where(key.isin(*months))


def month_keys_between(lo: dt.date, hi: dt.date) -> Column:
    """Predicate on the month partition column covering the dates ``lo`` to ``hi``."""
    return F.col(MONTH_PARTITION).between(lo.year * 100 + lo.month, hi.year * 100 + hi.month)


def read_date_range(
    spark: SparkSession,
    path: str,
    date_col: str,
    lo: str | dt.date,
    hi: str | dt.date,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Rows whose ``date_col`` falls on a calendar date in [lo, hi]; only those months are read."""
    lo_d = dt.date.fromisoformat(lo) if isinstance(lo, str) else lo
    hi_d = dt.date.fromisoformat(hi) if isinstance(hi, str) else hi
    reader = spark.read if schema is None else spark.read.schema(
        T.StructType(schema.fields + [T.StructField(MONTH_PARTITION, T.IntegerType())])
    )
    day = F.to_date(F.col(date_col))
    return (
        reader.parquet(path)
        .where(month_keys_between(lo_d, hi_d))
        .where(day.between(F.lit(lo_d), F.lit(hi_d)))
        .drop(MONTH_PARTITION)
    )
