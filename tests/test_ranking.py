"""Quantile buckets found by selection agree with Spark's single-partition window function."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import ranking


def _plain(df, value, k=5):
    return F.ntile(k).over(Window.orderBy(value, "id"))


@pytest.mark.parametrize("n", [0, 1, 3, 5, 7, 12, 103])
def test_buckets_match_ntile_with_many_ties(spark, n, monkeypatch):
    monkeypatch.setattr(ranking, "RANGES", 3)  # several rounds even for few rows
    rng = random.Random(n)
    rows = [(rng.randint(-(2**62), 2**62), rng.randint(0, 4), Decimal(rng.randint(-9999, 9999)) / 100) for _ in range(n)]
    df = spark.createDataFrame(rows, "id long, v long, w decimal(28,2)")
    ours = ranking.exact_ntiles(df, {"a": -F.col("v"), "b": F.col("w")}, "id", 5)
    plain = df.withColumns({"a": _plain(df, -F.col("v")), "b": _plain(df, "w")})
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_buckets_hold_under_skew_and_any_partitioning(spark):
    """A third of the rows share one value, and one value lies far from all others."""
    value = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") == 1, 10**15).otherwise(F.col("id") * 7919 % 501)
    df = spark.range(3000).select("id", value.alias("v"))
    plain = sorted(df.withColumn("b", _plain(df, "v")).collect())
    for parts in (1, 11):
        assert sorted(ranking.exact_ntiles(df.repartition(parts), {"b": F.col("v")}, "id", 5).collect()) == plain


def test_no_row_is_sorted_or_shuffled_to_place_it(spark):
    df = spark.range(100).select("id", (F.col("id") % 9).alias("v"))
    plan = ranking.exact_ntiles(df, {"b": F.col("v")}, "id", 5)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan
