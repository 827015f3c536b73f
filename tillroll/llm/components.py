"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a, b); component is its smallest node.

    Each round every node moves to its first neighbour, if that comes before itself, and
    links between nodes that moved together disappear.  Rounds order nodes by id, which
    folds stars at once, and by a fresh hash in turn, which halves long chains.  Rounds grow
    with the logarithm of the largest component.  Links and moves stay in stored tables.
    """
    edges = materialize(links.select("a", "b").where("a <> b").distinct(), "links")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        number = len(moves)
        both = edges.union(edges.select("b", "a"))

        def order(node: str, number: int = number):
            return F.struct((F.xxhash64(node, F.lit(number)) if number % 2 else F.lit(0)).alias("first"), F.col(node))

        first = both.groupBy("a").agg(F.min(order("b")).alias("near"))
        moved = F.when(F.col("near") < order("a"), F.col("near.b")).otherwise(F.col("a"))
        moves.append(materialize(first.select(F.col("a").alias("node"), moved.alias("to")), "moves"))
        ends = moves[-1]
        edges = materialize(
            edges.join(ends.toDF("a", "a_to"), "a")
            .join(ends.toDF("b", "b_to"), "b")
            .where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct(),
            "links",
        )
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = moves.pop()
    while moves:
        later = roots.toDF("to", "root")
        roots = moves.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    found = materialize(roots.withColumnRenamed("to", "root"), "roots")
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(smallest, "root").select("node", "component")
