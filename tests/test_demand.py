"""Forecasts follow weekly sales and beat repeating the last weeks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import make_lookup, make_raw
from tillroll.operators import demand, star
from tillroll.plans import models


def _lines(spark, sales):
    rows = [("1", code, None, quantity, f"{day} 09:00:00", "1.00", None, "France") for code, quantity, day in sales]
    return star.classify_lines(star.stg_invoices(make_raw(spark, rows)), make_lookup(spark))


def test_forecast_of_hand_worked_weeks(spark):
    """A sells 10 in week one and 20 in week three of three; K first sells in the incomplete week."""
    sales = [("A", 4, "2010-01-04"), ("A", 6, "2010-01-10"), ("A", 20, "2010-01-24"), ("K", 5, "2010-01-25"), ("POST", 1, "2010-01-05")]
    rows = demand.demand_forecast(_lines(spark, sales)).collect()
    assert {r.stock_code for r in rows} == {"A", "K"} and len(rows) == 2 * demand.HORIZON
    assert min(r.week_start for r in rows) == dt.date(2010, 1, 25)
    chance = 1 * 0.9 + 0.1 * (1 - 0.9)
    assert {round(r.quantity, 9) for r in rows if r.stock_code == "A"} == {round((10 + 0.1 * 10) * chance, 9)}
    assert {r.quantity for r in rows if r.stock_code == "K"} == {0}


def test_no_complete_week_gives_no_rows(spark):
    assert demand.demand_forecast(_lines(spark, [("A", 1, "2010-01-05")])).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01"])
def test_held_out_weeks_are_forecast_better_than_by_repetition(spark, tables_root, table_set):
    errors = models.product_demand_forecast(spark, os.path.join(tables_root, table_set)).agg(F.sum("forecast_error"), F.sum("repeat_error")).first()
    assert errors[0] < errors[1]
