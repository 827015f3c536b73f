"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with cosine ``c`` are ``2 - 2c`` apart, squared.  After a fixed rotation the
coordinates are split into blocks.  If every block of a pair exceeded its proportional
part of that distance, the pair would exceed the whole; so each close pair is close in at
least one block.  Each block is range-joined: vectors are cut into strips along the block's
first coordinate and meet those of their own and the next strip, and crowded strips are cut
further along the other coordinates.  Candidates are checked by the full cosine of the given
vectors, and a pair belongs to the first block in which it is close, so it counts once.

Only vectors with the same label are compared.  A vector that is null, zero or holds null or
non-finite components links with nothing, and so does one without a label.  Equal vectors
are compared once and counted as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import materialize

BLOCK_WIDTH = 8
#: Vectors of a label are dealt into parts of about this many, and parts meet pairwise.
PART_ROWS = 16_384
_PAIRS_AT_ONCE = 40_000
_CELLS_AT_ONCE = 1_000_000
#: A crowded part is cut into this many slabs along each further coordinate, down to about this many rows.
_SLABS = 6
_LEAF_ROWS = 64


@lru_cache(maxsize=8)
def rotation(width: int) -> np.ndarray:
    """A fixed random rotation, which spreads the distance of a pair over all blocks."""
    q, r = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def budgets(width: int, threshold: float) -> tuple[list[slice], np.ndarray]:
    """The blocks, and the squared distance that each may take."""
    blocks = [slice(i, min(i + BLOCK_WIDTH, width)) for i in range(0, width, BLOCK_WIDTH)]
    shares = np.array([b.stop - b.start for b in blocks]) / width
    # Turned coordinates are kept in single precision; the added part covers their rounding.
    return blocks, (2 - 2 * threshold) * shares + 1e-6


def comparable(vector: Column) -> Column:
    """Whether every component is a finite number and one is not zero."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(wide, lambda x: x != 0), F.lit(False))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows in double precision, brought near 1 by a power of two, so that no digit changes."""
    wide = np.asarray(vectors, np.float64)
    return np.ldexp(wide, -np.frexp(np.abs(wide).max(-1, keepdims=True))[1])


def _strips(threshold: float):
    """Adds the rotated unit vector, and its strip in every block."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turned, strips = [], []
            for vector in batch["vector"]:
                plain = _scaled(vector)
                unit = ((plain / np.linalg.norm(plain)) @ rotation(len(plain))).astype(np.float32)
                blocks, limits = budgets(len(plain), threshold)
                turned.append(unit)
                strips.append([int(unit[b.start] // (np.sqrt(m) * (1 + 1e-6))) for b, m in zip(blocks, limits, strict=True)])
            yield batch[["node", "copies", "label", "vector"]].assign(
                width=[len(u) for u in turned], unit=turned, strips=strips
            )

    return cut


def _crossed(left: np.ndarray, right: np.ndarray, limit: float, axis: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index sets of ``left`` and ``right`` that hold all pairs within ``limit`` of each other.

    Both sides are cut along one coordinate after another.  Each slab of ``left`` meets what
    is near enough on that coordinate, until few pairs are left or no coordinate is.
    """

    def cut(i: np.ndarray, j: np.ndarray, axis: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if axis == left.shape[1] or len(i) < _SLABS * _LEAF_ROWS or len(j) < _LEAF_ROWS:
            rows = max(1, _CELLS_AT_ONCE // max(1, len(j)))
            yield from ((i[at : at + rows], j) for at in range(0, len(i), rows))
            return
        i, j = i[np.argsort(left[i, axis])], j[np.argsort(right[j, axis])]
        reach, places = np.sqrt(limit) * (1 + 1e-6) + 1e-9, right[j, axis]
        for slab in np.array_split(i, _SLABS):
            low, high = left[slab[0], axis] - reach, left[slab[-1], axis] + reach
            near = j[np.searchsorted(places, low) : np.searchsorted(places, high, "right")]
            if len(near):
                yield from cut(slab, near, axis + 1)

    if len(left) and len(right):
        yield from cut(np.arange(len(left)), np.arange(len(right)), axis)


def _pairs(left: np.ndarray, right: np.ndarray, block: slice, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``left`` and ``right`` that are close in a block, a bounded number at a time.

    Squared distances come from one product in single precision, with room for its rounding.
    """
    a, b = left[:, block], right[:, block]
    ones = np.ones((max(len(a), len(b)), 1))
    wide_a = np.hstack([-2 * a, (a**2).sum(1)[:, None], ones[: len(a)]]).astype(np.float32)
    wide_b = np.hstack([b, ones[: len(b)], (b**2).sum(1)[:, None]]).astype(np.float32)
    for some, others in _crossed(a, b, limit):
        i, j = np.nonzero(wide_a[some] @ wide_b[others].T <= limit + 1e-5)
        for at in range(0, len(i), _PAIRS_AT_ONCE):
            yield some[i[at : at + _PAIRS_AT_ONCE]], others[j[at : at + _PAIRS_AT_ONCE]]


def _united(head: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union-find over index pairs: ``head`` names the smallest index of each set so far."""
    i, j = head[i], head[j]
    while (apart := i != j).any():
        i, j = i[apart], j[apart]
        after = np.arange(len(head))
        np.minimum.at(after, np.maximum(i, j), np.minimum(i, j))
        while not np.array_equal(further := after[after], after):
            after = further
        head, i, j = after[head], after[i], after[j]
    return head


def _joined(threshold: float):
    """Verifies the pairs of one strip: links per vector, and edges that connect what is linked."""

    def join(group: pd.DataFrame) -> pd.DataFrame:
        number, width = int(group["block"].iloc[0]), int(group["width"].iloc[0])
        blocks, limits = budgets(width, threshold)
        units = np.stack(group["unit"].to_numpy()).astype(np.float64)
        given = _scaled(np.stack(group["vector"].to_numpy()))
        norms = np.sqrt(np.einsum("ij,ij->i", given, given))
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        lefts, rights = (np.flatnonzero(group[side].to_numpy()) for side in ("is_left", "is_right"))
        home = group["is_home"].to_numpy()
        links = np.zeros(len(group), np.int64)
        head = np.arange(len(group))
        for i, j in _pairs(units[lefts], units[rights], blocks[number], limits[number]):
            i, j = lefts[i], rights[j]
            a, b = units[i], units[j]
            parts = np.add.reduceat((a - b) ** 2, [s.start for s in blocks], axis=1)
            close = parts <= limits
            real = close[:, number] & (close.argmax(1) == number) & (nodes[i] != nodes[j])
            i, j = i[real], j[real]
            real = np.einsum("ij,ij->i", given[i], given[j]) / (norms[i] * norms[j]) >= threshold
            i, j = i[real], j[real]
            np.add.at(links, i, copies[j])
            away = ~home[j]  # two rows of the same strip meet twice, once from each side
            np.add.at(links, j[away], copies[i[away]])
            head = _united(head, i, j)
        met = (links > 0) | (head != np.arange(len(group)))
        return pd.DataFrame({"node": nodes[met], "links": links[met], "to": nodes[head[met]]})

    return join


def _meetings() -> Column:
    """Where a vector meets others: part ``l`` of a strip against part ``r`` of it and the next strip."""
    part, parts = F.col("part"), F.sequence(F.lit(0), F.col("parts") - 1)

    def at(left: Column, right: Column, away: int, is_left: bool, is_right: Column) -> Column:
        return F.struct(
            left.alias("l"), right.alias("r"), F.lit(away).alias("away"),
            F.lit(is_left).alias("is_left"), is_right.alias("is_right"),
        )

    return F.concat(
        F.transform(parts, lambda p: at(part, p, 0, True, p == part)),
        F.transform(F.filter(parts, lambda p: p != part), lambda p: at(p, part, 0, False, F.lit(True))),
        F.transform(parts, lambda p: at(p, part, 1, False, F.lit(True))),
    )


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector.

    ``vectors`` has vec_id, embedding and label.
    """
    usable = vectors.where(comparable(F.col("embedding")) & F.col("label").isNotNull())
    unique = materialize(
        usable.groupBy("label", F.col("embedding").alias("vector")).agg(
            F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")
        ),
        "vectors",
    )
    kind, given = (unique.schema[c].dataType.simpleString() for c in ("label", "vector"))
    strips = unique.mapInPandas(
        _strips(threshold),
        f"node long, copies long, label {kind}, vector {given}, width int, unit array<float>, strips array<int>",
    )
    parts = unique.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    homes = strips.join(parts, "label").withColumn("part", own).select(
        "*", F.posexplode("strips").alias("block", "strip")
    )
    meeting = homes.withColumn("at", F.explode(_meetings())).select(
        "label", "width", "block", (F.col("strip") - F.col("at.away")).alias("strip"), "at.l", "at.r",
        "at.is_left", "at.is_right", (F.col("at.away") == 0).alias("is_home"), "node", "copies", "vector", "unit",
    )
    found = materialize(
        meeting.groupBy("label", "width", "block", "strip", "l", "r").applyInPandas(
            _joined(threshold), "node long, links long, to long"
        ),
        "vector-links",
    )
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    results = unique.join(counts, "node", "left").join(components, "node", "left").select(
        F.col("label").alias("of_label"), "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "node").alias("component"),
    )
    same = (F.col("embedding") == F.col("vector")) & (F.col("label") == F.col("of_label"))
    component = F.coalesce("component", "vec_id").cast("long")
    return vectors.select("vec_id", "embedding", "label").join(results, same, "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
