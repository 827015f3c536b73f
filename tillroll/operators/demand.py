"""Weekly demand forecasts for products that sell in some weeks only.

For such products the size of a week's sales and the chance that there are any are followed
apart: both move a step towards each new week, the size only in weeks with sales.  Their
product is the expected demand, which fades if a product stops selling and does not jump
after each sale.

Demand is the quantity on merchandise sale lines, without returns.  A week starts on Monday;
the last week counts only if it is complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import week_start
from tillroll.schemas import SALE
from tillroll.session import materialize

SIZE_STEP = 0.1
CHANCE_STEP = 0.1
HORIZON = 4


def weekly_demand(lines: DataFrame) -> DataFrame:
    """stock_code, week (number of the week since 1970) and quantity sold, for weeks with sales."""
    last_day = lines.select(F.max("invoice_date")).scalar()
    sales = lines.where((F.col("transaction_type") == SALE) & F.col("is_merchandise"))
    # A week is complete once its Sunday has lines or a later week has begun.
    complete = F.date_add(week_start("invoice_date"), 6) <= last_day
    week = F.floor(F.datediff(week_start("invoice_date"), F.lit("1970-01-05").cast("date")) / 7).cast("int")
    return sales.where(complete).groupBy("stock_code", week.alias("week")).agg(F.sum("quantity").alias("quantity"))


def expected_demand(demand: DataFrame, until: int) -> DataFrame:
    """Expected quantity per week of each product, from its weeks up to ``until``."""
    past = demand.where(F.col("week") <= until)
    # A product's history has one entry per week at most.
    history = past.groupBy("stock_code").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "quantity"))).alias("sold"), F.min("week").alias("first")
    )
    start = F.struct(F.try_element_at("sold", F.col("first")).cast("double").alias("size"), F.lit(1.0).alias("chance"))

    def follow(state, week):
        sold = F.try_element_at("sold", week)
        size = F.when(sold.isNull(), state["size"]).otherwise(state["size"] + SIZE_STEP * (sold - state["size"]))
        chance = state["chance"] + CHANCE_STEP * (sold.isNotNull().cast("double") - state["chance"])
        return F.struct(size.alias("size"), chance.alias("chance"))

    weeks = F.filter(F.sequence("first", F.lit(until)), lambda week: week > F.col("first"))
    expected = F.aggregate(weeks, start, follow, lambda state: state["size"] * state["chance"])
    return history.select("stock_code", expected.alias("expected"))


def held_out_error(demand: DataFrame, last_week: int) -> DataFrame:
    """How far off the last weeks each product's forecast would have been, per week.

    ``forecast_error`` is that of this method without those weeks, ``repeat_error`` that of
    repeating the weeks before them one by one.
    """
    until = last_week - HORIZON
    weeks = F.explode(F.sequence(F.lit(until + 1), F.lit(last_week)))
    asked = expected_demand(demand, until).select("stock_code", "expected", weeks.alias("week"))
    before = demand.select("stock_code", (F.col("week") + HORIZON).alias("week"), F.col("quantity").alias("repeated"))
    sold = F.coalesce("quantity", F.lit(0))
    return (
        asked.join(demand, ["stock_code", "week"], "left")
        .join(before, ["stock_code", "week"], "left")
        .groupBy("stock_code")
        .agg(
            F.avg(F.abs(F.col("expected") - sold)).alias("forecast_error"),
            F.avg(F.abs(F.coalesce("repeated", F.lit(0)) - sold)).alias("repeat_error"),
        )
    )


def demand_forecast(lines: DataFrame) -> DataFrame:
    """Per merchandise product and each of the next weeks: the expected quantity, and the errors on held-out weeks.

    A product without a complete week of sales gets 0; errors are null for one that is too new.
    """
    demand = materialize(weekly_demand(lines), "weekly-demand")
    last_week = demand.agg(F.max("week")).first()[0]
    products = lines.where("is_merchandise").select("stock_code").distinct()
    if last_week is None:  # no week is complete yet
        return products.limit(0).selectExpr("stock_code", "date'1970-01-01' as week_start", "0D as quantity", "0D as forecast_error", "0D as repeat_error")
    first_day = F.lit(dt.date(1970, 1, 5) + dt.timedelta(weeks=last_week + 1))
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(HORIZON - 1)), lambda week: F.date_add(first_day, 7 * week)))
    return (
        products.join(expected_demand(demand, last_week), "stock_code", "left")
        .join(held_out_error(demand, last_week), "stock_code", "left")
        .select("stock_code", ahead.alias("week_start"), F.coalesce("expected", F.lit(0.0)).alias("quantity"), "forecast_error", "repeat_error")
    )
