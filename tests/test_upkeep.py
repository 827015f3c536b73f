"""Loads land once, and the stored fact opens only the parts that a change can touch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import BASE_LINES, make_raw
from tillroll.operators import audit

L0, L1, L2 = (dt.datetime(2010, 2, day) for day in (4, 5, 6))
NEW_DAY = [("1009", "20", "LAMP", 1, "2010-02-04 09:00:00", "10.00", 11, "France")] * 2


def _files(df, month=""):
    return {name for name in df.inputFiles() if month in name}


def test_a_day_that_differs_in_repeats_only_has_changed(spark):
    landed, source = make_raw(spark, BASE_LINES), make_raw(spark, BASE_LINES + BASE_LINES[3:4])
    assert [str(r.event_date) for r in audit.changed_days(landed, source).collect()] == ["2010-01-04"]
    assert audit.changed_days(landed, make_raw(spark, BASE_LINES[::-1])).isEmpty()


def test_days_with_equal_hashes_are_compared_line_by_line(spark, monkeypatch):
    changed = [(*BASE_LINES[3][:3], 99, *BASE_LINES[3][4:])]
    source = make_raw(spark, [*BASE_LINES[:3], *changed, *BASE_LINES[4:]])
    monkeypatch.setattr(audit.F, "hash", lambda *columns: audit.F.lit(0))
    assert [str(r.event_date) for r in audit.changed_days(make_raw(spark, BASE_LINES), source).collect()] == ["2010-01-04"]
