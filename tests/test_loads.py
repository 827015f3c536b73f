"""Workbook conforming, lookup validation and loads into the month-partitioned landed table."""

import datetime as dt

import pytest

from conftest import BASE_LOOKUP, make_lookup, make_raw
from tillroll.schemas import LOOKUP_SCHEMA, WORKBOOK_SCHEMA
from tillroll.sources import landing
from tillroll.sources.tables import InvalidLookup, validated_lookup


def _ts(s):
    return dt.datetime.fromisoformat(s)


# Sheet rows as read from a workbook, with junk rows among them (made up for the test).
SHEET_ROWS = [
    ("Y2009-2010", 2, "1001", "85A", "MUG", 2, _ts("2010-01-04 09:00:00"), 2.555, 11.0, "France"),
    ("Y2009-2010", 3, "1001", "85A", "MUG", 2, _ts("2010-01-04 09:00:00"), 2.555, 11.0, "France"),
    ("Y2009-2010", 4, None, None, None, None, None, None, None, None),
    ("Y2009-2010", 5, "1002", "20", None, 1, _ts("2010-12-02 10:00:00"), 0.1, None, ""),
    ("Y2009-2010", 6, "1003", "20", None, 1, _ts("2010-12-02 10:00:00"), 1.0, 12.5, "UK"),
    ("Y2009-2010", 7, "TOTAL", None, None, None, None, 99.0, None, None),
    ("Y2010-2011", 2, "1002", "20", None, 1, _ts("2010-12-02 10:00:00"), 0.1, None, ""),
    ("Y2010-2011", 3, "1004", " x ", "NOTE", 0, _ts("2011-01-03 08:00:00"), 0.0, 13.0, "UK"),
    ("Y2010-2011", 4, "1005", "20", None, 1, _ts("2011-01-04 08:00:00"), None, 13.0, "UK"),
]


def _sheets(spark):
    return spark.createDataFrame(SHEET_ROWS, WORKBOOK_SCHEMA)


def test_lookup_validation(spark):
    assert validated_lookup(make_lookup(spark)).count() == len(BASE_LOOKUP)
    for bad in (BASE_LOOKUP + [("POST", "postage")], BASE_LOOKUP + [("SHIP", "Postage")], BASE_LOOKUP + [(None, "fee")]):
        with pytest.raises(InvalidLookup):
            validated_lookup(spark.createDataFrame(bad, LOOKUP_SCHEMA))
    # Codes compare exactly: SHIP and ship are different codes.
    assert validated_lookup(spark.createDataFrame(BASE_LOOKUP + [("SHIP", "postage"), ("ship", "postage")], LOOKUP_SCHEMA)).count() == 11


def test_backfill_reload_and_delete(spark, scratch):
    raw_path = f"{scratch}/raw"
    rows = _sheets(spark)
    landed = landing.backfill(rows, raw_path, f"{scratch}/quarantine", "2011-12-10 06:00:00")
    assert landed.count() == 5
    assert {r[0] for r in landed.select("_loaded_at").distinct().collect()} == {_ts("2011-12-10 06:00:00")}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 4
    # Partitioned by event month.
    months = {r[0] for r in spark.read.parquet(raw_path).select("invoice_yyyymm").distinct().collect()}
    assert months == {201001, 201012, 201101}

    once = landing.reload_day(rows, raw_path, "2010-12-02", "2011-12-11 00:00:00", f"{scratch}/stage").collect()
    twice = landing.reload_day(rows, raw_path, "2010-12-02", "2011-12-11 00:00:00", f"{scratch}/stage").collect()
    assert sorted(once) == sorted(twice)
    assert sum(1 for r in once if r._loaded_at == _ts("2011-12-11 00:00:00")) == 2

    emptied = landing.reload_day(rows.where("sheet_row > 100"), raw_path, "2010-12-02", "2011-12-12 00:00:00", f"{scratch}/stage").collect()
    assert [r for r in emptied if r.invoice_date.date() == dt.date(2010, 12, 2)] == []
    assert len(emptied) == 3

    assert landing.delete_event_day(spark, raw_path, "2010-01-04", f"{scratch}/stage").count() == 1
    assert landing.delete_event_day(spark, raw_path, "2009-01-01", f"{scratch}/stage").count() == 1


def test_load_requests_replay_equals_one_by_one(spark, scratch):
    rows = _sheets(spark)
    requests = spark.createDataFrame(
        [
            (1, "date", "2010-12-02", _ts("2011-12-10 06:00:00")),
            (2, "backfill", None, _ts("2011-12-10 07:00:00")),
            (3, "date", "2011-02-30", _ts("2011-12-10 08:00:00")),
            (4, "date", " 2011-01-03", _ts("2011-12-10 09:00:00")),
            (5, "date", "2011-01-03", _ts("2011-12-10 11:00:00")),
            (6, "both", "2011-01-03", _ts("2011-12-10 12:00:00")),
            (7, "date", "2010-01-04", _ts("2011-12-10 10:00:00")),
            (8, "date", None, _ts("2011-12-10 13:00:00")),
        ],
        "request_id long, mode string, load_date string, requested_at timestamp_ntz",
    )
    start = make_raw(spark)
    for name in ("a", "b"):
        landing.land(start, f"{scratch}/{name}")
    fast, rejected = landing.run_load_requests(requests, rows, f"{scratch}/a", f"{scratch}/qa", f"{scratch}/sa")
    slow = landing.run_load_requests_one_by_one(requests, rows, f"{scratch}/b", f"{scratch}/qb", f"{scratch}/sb")
    assert sorted(fast.collect()) == sorted(slow.collect())
    assert {r.request_id: r.reason for r in rejected.collect()} == {
        3: "impossible_date", 4: "bad_date_format", 6: "unknown_mode", 8: "missing_date"
    }
    stamps = {r.invoice_id: r._loaded_at for r in fast.collect()}
    assert stamps["1004"] == _ts("2011-12-10 11:00:00") and stamps["1001"] == _ts("2011-12-10 10:00:00")


def test_lookup_from_csv(spark, scratch):
    path = f"{scratch}/lookup.csv"
    with open(path, "w") as f:
        f.write("stock_code,product_type\n" + "\n".join(f"{c},{t}" for c, t in BASE_LOOKUP) + "\n")
    from tillroll.sources.tables import read_lookup_csv

    assert sorted(map(tuple, read_lookup_csv(spark, path).collect())) == sorted(BASE_LOOKUP)
