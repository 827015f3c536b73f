"""Shared Spark session and builders of small invoice-line tables for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from tillroll.schemas import LOOKUP_SCHEMA, RAW_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.sparkContext.getConf().get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-tests-"))
    yield session


@pytest.fixture(scope="session")
def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tillroll-test-")


LOADED = dt.datetime(2010, 2, 4)

# The eleven-line base fixture: one row per rule of the line classification.
BASE_LINES = [
    ("1001", "85a", "MUG", 2, "2010-01-04 09:00:00", "3.00", 11, "United Kingdom"),
    ("1001", "85A", "MUG", 1, "2010-01-04 09:00:00", "3.00", 11, "United Kingdom"),
    ("1001", " post ", "POSTAGE", 1, "2010-01-04 09:00:00", "5.00", 11, "United Kingdom"),
    ("1002", "20", "LAMP", 4, "2010-01-04 10:00:00", "10.00", None, "France"),
    ("C1003", "85A", "MUG RED", -1, "2010-01-05 11:00:00", "3.00", 11, "France"),
    ("C1003", "POST", "POSTAGE", -1, "2010-01-05 11:00:00", "5.00", 11, "France"),
    ("1004", "20", None, -7, "2010-02-01 08:00:00", "0.00", None, "United Kingdom"),
    ("A1005", "B", "BAD DEBT", 1, "2010-02-01 09:00:00", "-20.00", None, "United Kingdom"),
    ("1006", "BANK CHARGES", "CHARGE", 1, "2010-02-02 12:00:00", "15.00", 12, "Germany"),
    ("C1007", "30", None, -2, "2010-02-03 12:00:00", "4.50", 13, "Germany"),
    ("1008", "DOT", "POSTAGE", 1, "2010-02-03 13:00:00", "0.00", 12, "Germany"),
]

# A lookup in the declared shape: code and product type.
BASE_LOOKUP = [
    ("POST", "postage"),
    ("DOT", "postage"),
    ("M", "other"),
    ("D", "adjustment"),
    ("B", "adjustment"),
    ("BANK CHARGES", "fee"),
    ("CRUK", "charity"),
    ("GIFT", "voucher"),
    ("TEST001", "test"),
]


def raw_rows(lines, loaded_at=LOADED):
    out = []
    for inv, code, desc, qty, ts, price, cust, country in lines:
        out.append(
            (
                inv,
                code,
                desc,
                qty,
                dt.datetime.fromisoformat(ts),
                Decimal(price),
                cust,
                country,
                loaded_at,
            )
        )
    return out


def make_raw(spark, lines=BASE_LINES, loaded_at=LOADED):
    return spark.createDataFrame(raw_rows(lines, loaded_at), RAW_SCHEMA)


def make_lookup(spark, rows=BASE_LOOKUP):
    return spark.createDataFrame(rows, LOOKUP_SCHEMA)


def rows_of(df, *cols):
    """Rows of ``df`` as sorted tuples of ``cols`` (all columns when none are named)."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple(str(v) for v in t))
