"""Exact quantile buckets over a whole frame, found by selection instead of sorting.

``F.ntile(k).over(Window.orderBy(...))`` runs in a single task.  But k buckets only need the
k - 1 rows at which a new one begins.  To find such a row, rows are counted by ranges of the
value, then only the range that holds the row is counted again in finer ranges, until one
value is left; rows with that value are told apart by their id in the same way.  Once a range holds only
a few rows, these are listed.  All buckets of all scores narrow down together, each round
returns a bounded number of rows, and every row's bucket then follows from comparisons alone,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges per round and searched row, and the most rows that are listed.
RANGES = 1000
#: Holds whole numbers of 64 bits and money alike.
_EXACT = "decimal(30,2)"


@dataclass
class _Start:
    """The search for the first row of a bucket, ``rank`` rows into those from ``low`` to ``high``."""

    score: str
    rank: int
    rows: int
    low: Decimal
    high: Decimal
    value: Decimal | None = None  # set once only the id is open
    tie: Decimal | None = None

    @property
    def found(self) -> bool:
        return self.tie is not None

    @property
    def key(self) -> str:
        return self.score if self.value is None else "_tie"

    def inside(self) -> Column:
        """Whether a row is among those that may be the searched one."""
        inside = F.col(self.key).between(F.lit(self.low), F.lit(self.high))
        return inside if self.value is None else inside & (F.col(self.score) == F.lit(self.value))


def _bucket_starts(rows: int, k: int) -> list[int]:
    """Ranks at which the second to the last of k buckets begin; the first ones are larger by one if need be."""
    size, rest = divmod(rows, k)
    return [start for j in range(1, k) if (start := j * size + min(j, rest)) < rows]


def _select(keys: DataFrame, scores: list[str], k: int) -> list[_Start]:
    """The first key of every bucket of every score.  ``keys`` has the scores and ``_tie``."""
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in [*scores, "_tie"] for f in (F.min, F.max)]
    whole = keys.agg(F.count(F.lit(1)).alias("rows"), *ends).first()
    searched = [_Start(s, rank, whole["rows"], whole[f"min_{s}"], whole[f"max_{s}"]) for s in scores for rank in _bucket_starts(whole["rows"], k)]
    while active := [s for s in searched if not s.found]:
        if few := [s for s in active if s.rows <= RANGES]:
            rows = [F.when(s.inside(), F.struct(F.lit(i).alias("i"), F.col(s.score).alias("value"), "_tie")) for i, s in enumerate(few)]
            listed = sorted(_each(keys, rows).collect())
            for i, s in enumerate(few):
                _, s.value, s.tie = [row for row in listed if row.i == i][s.rank]
            continue
        places = []
        for i, s in enumerate(active):
            share = (F.col(s.key) - F.lit(s.low)).cast("double") / float(s.high - s.low or 1)
            place = F.floor(share * RANGES).cast("int").alias("range")
            places.append(F.when(s.inside(), F.struct(F.lit(i).alias("i"), place, F.col(s.key).alias("key"))))
        sizes = _each(keys, places).groupBy("i", "range").agg(F.count(F.lit(1)).alias("rows"), F.min("key"), F.max("key"))
        ranges = sorted(sizes.collect())
        for i, s in enumerate(active):
            for number, _, rows, low, high in ranges:
                if number == i and s.rank < rows:
                    s.rows, s.low, s.high = rows, low, high
                    break
                s.rank -= rows if number == i else 0
            if s.low == s.high and s.value is None:
                s.value, s.low, s.high = s.low, whole["min__tie"], whole["max__tie"]
            elif s.low == s.high:
                s.tie = s.low
    return searched


def _each(keys: DataFrame, chosen: list[Column]) -> DataFrame:
    """One row for each of the structs ``chosen`` that is not null."""
    return keys.select(F.explode(F.array_compact(F.array(*chosen))).alias("at")).select("at.*")


def exact_ntiles(df: DataFrame, scores: Mapping[str, Column], tie: str, k: int) -> DataFrame:
    """Add for each of ``scores`` a column with SQL's ``ntile(k)`` over its value and then ``tie``.

    Values and ``tie`` are numbers with up to two decimals and never null, and ``tie`` is
    unique.  ``df`` is read a few times, so it should be stored.
    """
    values = {f"_score_{i}": value.cast(_EXACT) for i, value in enumerate(scores.values())}
    keys = df.select(*[value.alias(name) for name, value in values.items()], F.col(tie).cast(_EXACT).alias("_tie"))
    starts = _select(keys, list(values), k)
    buckets = {}
    for column, (name, value) in zip(scores, values.items(), strict=True):
        reached = [
            ((value > F.lit(s.value)) | ((value == F.lit(s.value)) & (F.col(tie) >= F.lit(s.tie)))).cast("int")
            for s in starts if s.score == name
        ]
        buckets[column] = reduce(Column.__add__, reached, F.lit(1))
    return df.withColumns(buckets)
