"""Removal of passages that occur earlier in the corpus, by suffix order.

A window is a string of ``length`` bytes.  A byte goes if a window that covers it also
starts earlier: in a document with a smaller id, or further ahead in the same one.

Equal windows have the same smallest 16-byte hash, their anchor.  Runs of windows with one
anchor are the unit of work.  Anchors are counted first, and a bit filter of fixed size tells
every worker which ones may occur again; the few that it lets through in vain do no harm.
Equal documents and equal runs are merged, and the remaining runs are dealt out by anchor.
Different runs around a frequent passage share its anchor.  They are cut again where the least
hash of another function changes, which parts what the texts have in common from what they
have not; what is common merges, and the rest spreads.
Each worker joins its runs to one text, builds the Burrows-Wheeler transform and derives the
common prefixes of neighbouring suffixes by increasing length: a boundary between two
suffixes leads, one byte further to the left, to the boundaries that are one byte longer.
The search stops at ``length``; neighbours that no boundary has parted by then hold equal
windows.

Texts are UTF-8 bytes and are judged as they come in, not by what is left of them.  A null
text is empty.  Rows repeated in full count as one document, and rows without an id are
returned unchanged and repeat nothing.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

ANCHOR_BYTES = 16
#: No UTF-8 text holds this byte, so no window runs over it.
GAP = 0xFF
#: Bytes that one worker orders at a time: few enough that the order stays in the processor's cache.
BUCKET_BYTES = 1 << 17
#: Runs of an anchor that has more different ones than this are cut further.
FREQUENT = 2000
#: How often runs are cut by another hash, before single windows are left.
CUTS = 5
#: Size of the filter of repeated anchors: 16 MB, whatever the corpus.
FILTER_BITS = 1 << 27
_BITMAP_BITS = 32_768
_BLOCK = 1 << 19
_PLACE_BITS = np.uint64(20)
_RUN_BITS = 13
_LONGEST_RUN = 4096


class Runs(NamedTuple):
    """Runs of windows with a common anchor: text number, first window, windows, and uses of the anchor."""

    anchor: np.ndarray
    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    times: np.ndarray


def _least_hashes(data: np.ndarray, length: int, cut: int = 0) -> np.ndarray:
    """For each window the least hash in it, with the place of its first use in the low bits.

    Each ``cut`` has a hash function of its own.
    """
    h = data.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < ANCHOR_BYTES:
        left, right = h[:-width], h[width:]
        h = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29)))
        width *= 2
    h ^= np.uint64(cut * 0x9E3779B97F4A7C15 % 2**64)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h = (h >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(h), dtype=np.uint64)
    span, width = length - ANCHOR_BYTES + 1, 1
    while width * 2 <= span:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    return np.minimum(h[: len(h) - (span - width)], h[span - width :]) if width < span else h


def runs(texts: list[bytes], length: int, cut: int = 0) -> Runs:
    """Runs that together hold every window of every text once.

    The texts are joined and read in blocks; windows that reach into the next text are left out.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    parts = []
    for at in range(0, len(joined) - length + 1, _BLOCK):
        least = _least_hashes(joined[at : at + _BLOCK + length - 1], length, cut)
        anchor = least >> _PLACE_BITS
        change = np.zeros(len(least) + 1, np.int64)
        near = ends[np.searchsorted(ends, at) : np.searchsorted(ends, at + len(least) + length)] - at
        np.add.at(change, np.clip(near - length + 1, 0, len(least)), 1)
        np.add.at(change, np.clip(near, 0, len(least)), -1)
        inside = np.cumsum(change[:-1]) == 0
        new = np.arange(at, at + len(least)) % _LONGEST_RUN == 0
        new[0] = True
        new[1:] |= (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
        first = near[(near > 0) & (near < len(least))]
        new[first] = True
        starts = np.flatnonzero(new)
        stops = np.append(starts[1:], len(least))
        chosen = inside[starts]
        starts, stops = starts[chosen], stops[chosen]
        text = np.searchsorted(ends, starts + at, side="right")
        # The first use of the anchor moves inside a run only if the anchor occurs again.
        again = least[stops - 1] != least[starts]
        parts.append((anchor[starts].astype(np.int64), text, starts + at - (ends - sizes)[text], stops - starts, 1 + again))
    if not parts:
        return Runs(*(np.zeros(0, np.int64),) * 5)
    return Runs(*map(np.concatenate, zip(*parts, strict=True)))


def _sorted_places(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ordered by (high, low), and which of them differ from the one before.

    Both numbers and the place take ``bits`` bits.  If all fit one integer, sorting the integers
    themselves is several times faster than sorting places by key.
    """
    step, places = np.uint64(bits), np.arange(len(high), dtype=np.uint64)
    if 3 * bits <= 64:
        packed = np.sort((((high << step) | low) << step) | places)
        order = (packed & np.uint64((1 << bits) - 1)).astype(np.int64)
        ranked = packed >> step
    else:
        key = (high << step) | low
        order = np.argsort(key)
        ranked = key[order]
    differs = np.zeros(len(high), bool)
    differs[1:] = ranked[1:] != ranked[:-1]
    return order, differs


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start of each suffix, ordered by at least its first ``depth`` bytes (the text is padded)."""
    size = len(text)
    bits = max(16, (size + 1).bit_length())
    padded = np.concatenate([text, np.full(4, GAP, np.uint8)]).astype(np.uint64)
    pairs = (padded[:-1] << np.uint64(8)) | padded[1:]
    high, low = pairs[:size], pairs[2 : size + 2]
    known = 4
    while True:
        order, differs = _sorted_places(high, low, bits)
        ranks = np.cumsum(differs)
        if known >= depth or ranks[-1] == size - 1:
            return order
        high = np.empty(size, np.uint64)
        high[order] = ranks
        low = np.zeros(size, np.uint64)
        low[:-known] = high[known:] + np.uint64(1)
        known *= 2


def same_prefix(transform: np.ndarray, length: int) -> np.ndarray:
    """Ranks whose suffix shares ``length`` bytes or more with the one before, from the transform.

    ``parted`` marks the boundaries found so far.  Suffixes that start with one byte follow
    each other like the places of that byte in the transform; two of them part one byte later
    than what lies between these places.  Ranks in intervals of one suffix are dropped on the way.
    """
    order = np.argsort(transform, kind="stable")
    firsts = transform[order]
    parted = np.ones(len(order), bool)
    parted[1:] = firsts[1:] != firsts[:-1]
    at = np.flatnonzero(~parted)
    rank, low, high = at, order[at - 1], order[at]
    for _ in range(length - 1):
        found = np.cumsum(parted, dtype=np.int32)
        now = found[high] != found[low]
        if not now.any():
            break
        held = ~parted
        parted[at[now]] = True
        at, rank, low, high = (x[~now] for x in (at, rank, low, high))
        if 2 * len(at) < len(parted):
            held[:-1] |= held[1:]
            place = np.cumsum(held) - 1
            parted, at, low, high = parted[held], place[at], place[low], place[high]
    return rank


def first_windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that no earlier place holds: text number, first window, number of windows."""
    sizes = np.array([len(t) + 1 for t in texts])
    joined = np.frombuffer(b"".join(t + bytes([GAP]) for t in texts), np.uint8)
    order = suffix_order(joined, length)
    twins = same_prefix(joined[order - 1], length)
    group = np.ones(len(order), np.int64)
    group[twins] = 0
    earliest = np.minimum.reduceat(order, np.flatnonzero(group))
    first = np.zeros(len(joined) + 2, np.int8)
    first[earliest + 1] = 1
    ends = np.cumsum(sizes)
    # The last places of each text hold no whole window, so no run reaches the next text.
    short = np.zeros(len(joined) + 1, np.int64)
    np.add.at(short, ends - length, 1)
    np.add.at(short, ends, -1)
    first[1:-1][np.cumsum(short[:-1]) > 0] = 0
    edges = np.flatnonzero(np.diff(first))
    starts, stops = edges[::2], edges[1::2]
    text = np.searchsorted(ends, starts, side="right")
    return text, starts - (ends - sizes)[text], stops - starts


def uncovered(size: int, start: np.ndarray, count: np.ndarray, firsts: np.ndarray, length: int) -> np.ndarray:
    """Which bytes stay: the given runs lose all their windows but the first ones."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + count, -1)
    np.add.at(change, firsts >> _RUN_BITS, -1)
    np.add.at(change, (firsts >> _RUN_BITS) + (firsts & ((1 << _RUN_BITS) - 1)), 1)
    repeats = np.cumsum(np.cumsum(change[:-1]) > 0)
    before = np.zeros(size, np.int64)
    before[length:] = repeats[:-length]
    return repeats == before


def _counted(length: int):
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = runs(batch["data"].tolist(), length)
            order = np.argsort(found.anchor)
            anchor = found.anchor[order]
            starts = np.flatnonzero(np.diff(anchor, prepend=-1))
            times = np.add.reduceat(found.times[order], starts) if len(starts) else starts
            yield pd.DataFrame({"anchor": anchor[starts], "times": times})

    return counted


def repeated_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """The filter: bit ``anchor % FILTER_BITS`` is set for every anchor that occurs more than once."""
    counts = texts.select("data").mapInPandas(_counted(length), "anchor long, times long")
    bit = F.col("anchor") % FILTER_BITS + 1
    maps = (
        counts.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1")
        .groupBy(F.bitmap_bucket_number(bit).alias("number"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    )
    bits = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for row in maps.toLocalIterator():
        bits[row["number"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _chosen(texts: list[bytes], length: int, bits: np.ndarray) -> Runs:
    """The runs whose anchor may occur again."""
    found = runs(texts, length)
    bit = found.anchor % FILTER_BITS
    repeated = (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
    return Runs(*(column[repeated] for column in found))


def _cut(length: int, shared):
    """The bytes of each run that may occur again."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("doc_id")
            texts = batch["data"].tolist()
            found = _chosen(texts, length, shared.value)
            spans = zip(found.text.tolist(), found.start.tolist(), (found.start + found.count + length - 1).tolist(), strict=True)
            pieces = [texts[t][start:end] for t, start, end in spans]
            ids = batch["doc_id"].to_numpy()[found.text]
            frame = pd.DataFrame({"anchor": found.anchor, "piece": pieces, "doc_id": ids, "start": found.start})
            yield frame.drop_duplicates("piece")  # the earliest stands for all

    return cut


def _cut_further(length: int, cut: int):
    """Cuts runs where their windows' least hash changes; equal windows still share an anchor."""

    def further(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = batch["piece"].tolist()
            found = runs(pieces, length, cut)
            ends = (found.start + found.count + length - 1).tolist()
            spans = zip(found.text.tolist(), found.start.tolist(), ends, strict=True)
            frame = pd.DataFrame({
                "anchor": found.anchor ^ batch["anchor"].to_numpy()[found.text],
                "piece": [pieces[t][start:end] for t, start, end in spans],
                "doc_id": batch["doc_id"].to_numpy()[found.text],
                "start": batch["start"].to_numpy()[found.text] + found.start,
            })
            yield frame.sort_values(["doc_id", "start"]).drop_duplicates(["anchor", "piece"])

    return further


def _expanded(length: int):
    """Finds the first windows among the runs of one bucket."""

    def expanded(bucket: pd.DataFrame) -> pd.DataFrame:
        ordered = bucket.sort_values(["doc_id", "start"])
        text, offset, count = first_windows(ordered["piece"].tolist(), length)
        start = ordered["start"].to_numpy()[text] + offset
        return pd.DataFrame({"doc_id": ordered["doc_id"].to_numpy()[text], "run": (start << _RUN_BITS) + count})

    return expanded


def _left_over(length: int, shared):
    def left_over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["data"].tolist()
            found = _chosen(texts, length, shared.value)
            edges = np.searchsorted(found.text, np.arange(len(texts) + 1))
            rows = []
            for i, (doc_id, firsts, copy) in enumerate(zip(batch["doc_id"], batch["firsts"], batch["copy"], strict=True)):
                data, run = texts[i], slice(edges[i], edges[i + 1])
                removed = spans = 0
                if copy is True:
                    removed, spans, data = len(data), 1, b""
                elif run.start < run.stop and not pd.isna(doc_id):
                    known = np.zeros(0, np.int64) if firsts is None else np.asarray(firsts)
                    stays = uncovered(len(data), found.start[run], found.count[run], known, length)
                    removed = int((~stays).sum())
                    spans = int((~stays[1:] & stays[:-1]).sum()) + int(not stays[0])
                    data = np.frombuffer(data, np.uint8)[stays].tobytes() if removed else data
                rows.append((doc_id, len(texts[i]), removed, spans, data))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pd.DataFrame(rows, columns=names)

    return left_over


def _later_copies(texts: DataFrame, length: int) -> DataFrame:
    """Ids of documents whose whole text another one with a smaller id has."""
    marked = texts.where(F.length("data") >= length).select(
        "doc_id", F.xxhash64("data").alias("a"), F.xxhash64(F.lit(1), "data").alias("b"), F.length("data").alias("size")
    )
    marked = materialize(marked, "text-hashes")
    firsts = marked.groupBy("a", "b", "size").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    groups = materialize(firsts.where("first_id < last_id").drop("last_id"), "equal-texts")
    return materialize(marked.join(groups, ["a", "b", "size"]).where("doc_id > first_id").select("doc_id").distinct(), "copies")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the bytes left) of each document."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data")
    )
    known = texts.where(F.col("doc_id").isNotNull())
    copies = _later_copies(known, length)
    # Stored, as it is read twice and the join may have to shuffle the texts.
    distinct = materialize(known.join(copies, "doc_id", "left_anti"), "distinct-texts")
    shared = docs.sparkSession.sparkContext.broadcast(repeated_anchors(distinct, length))
    runs_of = "anchor long, piece binary, doc_id long, start long"
    first = F.min(F.struct("doc_id", "start")).alias("at")
    merged = materialize(distinct.mapInPandas(_cut(length, shared), runs_of).groupBy("anchor", "piece").agg(first), "pieces")

    dealt, open_runs = None, merged
    for cut in range(1, CUTS + 1):
        frequent = open_runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > FREQUENT)
        marked = open_runs.join(materialize(frequent, "frequent"), "anchor", "left")
        settled = marked.where("n is null").select("anchor", "piece", "at")
        dealt = settled if dealt is None else dealt.union(settled)
        further = marked.where("n is not null").select("anchor", "piece", "at.*").mapInPandas(_cut_further(length, cut), runs_of)
        open_runs = materialize(further.groupBy("anchor", "piece").agg(first), "pieces")
        if open_runs.isEmpty():
            break
    offsets = F.sequence(F.lit(0), F.length("piece") - length)
    windows = (
        open_runs.select("piece", "at", F.explode(offsets).alias("offset"))
        .select(
            F.expr(f"substring(piece, offset + 1, {length})").alias("piece"),
            F.struct(F.col("at.doc_id").alias("doc_id"), (F.col("at.start") + F.col("offset")).alias("start")).alias("at"),
        )
        .groupBy("piece")
        .agg(F.min("at").alias("at"))
        .select(F.xxhash64("piece").alias("anchor"), "piece", "at")
    )
    dealt = dealt.union(windows)
    total = merged.agg(F.sum(F.length("piece") + 1)).first()[0] or 0
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(total // BUCKET_BYTES + 1))
    firsts = (
        dealt.select(bucket.alias("bucket"), "piece", "at.doc_id", "at.start")
        .groupBy("bucket")
        .applyInPandas(_expanded(length), "doc_id long, run long")
        .groupBy("doc_id")
        .agg(F.collect_list("run").alias("firsts"))
    )
    spans = firsts.withColumn("copy", F.lit(False)).unionByName(
        copies.select("doc_id", F.lit(None).cast("array<long>").alias("firsts"), F.lit(True).alias("copy"))
    )
    # Ids pass as text: pandas would round long ones that stand beside a missing one.
    joined = texts.join(materialize(spans, "spans").hint("shuffle_hash"), "doc_id", "left")
    return joined.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        _left_over(length, shared), "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))
