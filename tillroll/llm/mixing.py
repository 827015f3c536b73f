"""Mixing sources to target weights by nested hash thresholds.

Every document has a fixed hash.  A source whose target is ``r`` times its size takes all
of its documents ``floor(r)`` times and, once more, those whose hash lies below the
source's threshold.  Thresholds come from histograms of words by source and hash bucket:
each level finds the bucket in which the budget runs out and only that bucket is counted
again, in finer steps.  Nothing is sorted, a larger budget always takes a superset, and a
rerun takes the same documents.

Documents without text count no words.  A null source is a source of its own.  Rows that
repeat a document share its hash and are taken together.  An empty table gives an empty
result; other columns are ignored unless they are to be carried along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import text_of, words_of
from tillroll.session import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BUCKET_BITS = 10
LEVELS = 3
HASH_BITS = BUCKET_BITS * LEVELS


def source_targets(
    sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """Each source's target words, from one row per source (source, source_size).

    The budget is ``share`` times all words and is dealt by weight (weights repeat over the
    sources in code-point order, null last).  A source stops at ``most`` times its size and
    what it leaves is dealt again.  So a target is ``min(most * size, level * weight)`` for
    one common level: ordered by the level at which each source fills up, the first source
    that the level reached so far does not fill settles it.
    """
    if share > most:
        raise ValueError("the budget is above what the sources may give")
    ranked = sources.withColumn(
        "number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("number") % len(weights) + 1)
    sized = ranked.withColumn("weight", dealt).withColumn("most", F.lit(float(most)) * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    filled = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy())
    levels = sized.withColumn("level", (budget - filled) / open_weight).withColumn("place", F.row_number().over(order))
    settles = F.col("level") * F.col("weight") <= F.col("most")
    level = F.min_by(F.when(settles, F.col("level")), F.when(settles, F.col("place"))).over(Window.partitionBy())
    target = F.least(F.col("most"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", "number", "source_size", target.alias("target"))


def hash_thresholds(rows: DataFrame) -> DataFrame:
    """Per source, the hash below which documents are taken once more.

    ``rows`` has number, size, extra (words still wanted from the source) and hash.
    """
    found = None
    for level in range(LEVELS):
        shift = HASH_BITS - BUCKET_BITS * (level + 1)
        inside = rows
        if found is not None:
            at_edge = F.shiftright("hash", shift + BUCKET_BITS) == F.col("edge")
            inside = rows.drop("extra").join(found, "number").where(at_edge)
        buckets = inside.groupBy("number", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("extra").alias("extra")
        )
        upto = F.sum("words").over(Window.partitionBy("number").orderBy("bucket"))
        summed = buckets.withColumn("upto", upto)
        last = F.max("bucket").over(Window.partitionBy("number"))
        # The first bucket that reaches the budget; with rounding, the last one stands in.
        found = materialize(
            summed.withColumn("last", last)
            .where((F.col("upto") >= F.col("extra")) | (F.col("bucket") == F.col("last")))
            .groupBy("number")
            .agg(
                F.min("bucket").alias("edge"),
                F.min_by(F.col("extra") - (F.col("upto") - F.col("words")), "bucket").alias("extra"),
                F.min_by("words", "bucket").alias("words"),
            ),
            "mix-edges",
        )
        found = found if level == LEVELS - 1 else found.drop("words")
    # The edge is now a single hash value: take it if that ends nearer to the budget.
    nearer = F.col("extra") * 2 >= F.col("words")
    return found.select("number", (F.col("edge") + F.when(nearer, 1).otherwise(0)).alias("threshold"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target, repeats and taken words, and
    the ``carried`` columns of the input.
    """
    text = text_of()
    sized = materialize(
        docs.select(
            "doc_id",
            "source",
            F.size(words_of(text)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64("doc_id", text), 64 - HASH_BITS).alias("hash"),
            *carried,
        ),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(totals, weights, share, most), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    planned = targets.withColumn("whole", whole).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size")
    )
    named = planned.withColumnRenamed("source", "of_source")
    rows = sized.join(named, sized["source"].eqNullSafe(named["of_source"])).drop("of_source")
    thresholds = hash_thresholds(rows.select("number", "size", "extra", "hash"))
    once_more = (F.col("hash") < F.col("threshold")) & (F.col("extra") > 0)
    repeats = (F.col("whole") + F.when(once_more, 1).otherwise(0)).cast("int")
    return (
        rows.join(thresholds, "number")
        .withColumn("repeats", repeats)
        .select(
            "doc_id", "source", "size", "source_size", "target", "repeats",
            (F.col("repeats") * F.col("size")).cast("long").alias("taken"),
            *carried,
        )
    )
