"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

A document's set holds its distinct five-word shingles (with fewer words, the whole sequence
as one), each as a 64-bit hash.  In step ``j`` every shingle puts a rank between ``j`` and
``j + 1`` in the ``j``-th slot of its own random permutation, and each slot keeps the
smallest rank.  Once every slot is filled, later steps cannot lower any and the document is
done, after one or two steps for most texts.

Documents with equal sets are compared once.  Documents that share a band are candidates:
each meets the smallest document of its bucket first, and only buckets that then still hold
several components are compared further.  One bit of each slot shows which candidates are
too far apart to fetch their sets, and so does what each shares with the smallest document
of the bucket (see ``_could_share``).  Every link is confirmed on the full sets, so no
false link survives; a pair at the threshold is missed with a chance of about
``(1 - threshold**ROWS)**BANDS``, less than one in a hundred thousand.

Letters A to Z count as lower case.  A null text, or one without words, has an empty set and
links with nothing.  Repeated rows are documents of their own with equal sets.  An empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import materialize

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 4
SLOTS = BANDS * ROWS
#: Half of the slots leave their bits in one number, so that it fits a signed integer.
_HALF = SLOTS // 2
REMEMBERED_WORDS = 500_000
_SHINGLES_AT_ONCE = 300_000
#: Integers of 64 bits in the map of the shingles that a document does not share with a head.
_MAP_WORDS = 4
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RANK_BITS = np.uint64(56)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit integers; different seeds give independent results."""
    z = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words met before.  Emptied when full, so that memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = value
        return value


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    span = min(SHINGLE_WORDS, len(words))
    joined = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        joined = (joined ^ (joined >> np.uint64(29))) * _MULTIPLIER + each[i : i + len(joined)]
    return np.unique(mix(joined))


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """The SuperMinHash signature of each set, as step and rank in one integer."""
    out = np.full(len(sets) * slots, np.iinfo(np.uint64).max)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = None
    for step in range(slots):
        drawn = mix(values, step)
        swap = step + (drawn % np.uint64(slots - step)).astype(np.int64)
        if step == 0:
            slot, first_swap = swap, swap
        else:
            rows = np.arange(len(values))
            if order is None:  # the permutations, with the swap of step 0 made up for
                order = np.tile(np.arange(slots, dtype=np.uint16), (len(values), 1))
                order[rows, 0], order[rows, first_swap] = first_swap, 0
            slot = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[rows, step]
            order[rows, step] = slot
        rank = (np.uint64(step) << _RANK_BITS) | (mix(drawn, slots) >> np.uint64(8))
        np.minimum.at(out, owner * slots + slot, rank)
        unfilled = (out.reshape(-1, slots) == np.iinfo(np.uint64).max).any(1)
        going = unfilled[owner]
        if not going.any():
            break
        if not going.all():
            values, owner = values[going], owner[going]
            first_swap = first_swap[going]
            order = None if order is None else order[going]
    return out.reshape(-1, slots)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of ``ROWS`` slots, different for different bands."""
    grouped = signature.reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grouped.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * _MULTIPLIER + grouped[:, :, row])
    return keys


def slot_bits(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last bit of every slot, packed in two integers.  Equal slots have equal bits."""
    bits = (signature & np.uint64(1)).astype(np.int64)
    places = np.int64(1) << np.arange(_HALF, dtype=np.int64)
    return bits[:, :_HALF] @ places, bits[:, _HALF:] @ places


def least_equal_bits(percent: int) -> int:
    """Equal bits that a pair of this similarity has, but for a chance of about one in a billion."""
    equal = (1 + percent / 100) / 2
    return math.floor(SLOTS * equal - 6.5 * math.sqrt(SLOTS * equal * (1 - equal)))


def _bounded(sets: list[np.ndarray]) -> Iterator[slice]:
    """Runs of sets with a bounded number of shingles together, or a single larger set."""
    start = held = 0
    for i, each in enumerate(sets):
        if i > start and held + len(each) > _SHINGLES_AT_ONCE:
            yield slice(start, i)
            start, held = i, 0
        held += len(each)
    if start < len(sets):
        yield slice(start, len(sets))


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingles(text, hashes) for text in batch["data"]]
        signed = [signatures(sets[run]) for run in _bounded(sets)]
        bits = [slot_bits(part) for part in signed]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "sum_a": [int(s.sum().astype(np.int64)) for s in sets],
                "sum_b": [int(mix(s, 7).sum().astype(np.int64)) for s in sets],
                "bits_a": [int(b) for part in bits for b in part[0]],
                "bits_b": [int(b) for part in bits for b in part[1]],
                "bands": [k for part in signed for k in band_keys(part).astype(np.int64)],
            }
        )


def _set_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingles(text, hashes).astype(np.int64) for text in batch["data"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("in_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("in_b"))
    shared = F.size(F.array_intersect("in_a", "in_b"))
    united = F.size("in_a") + F.size("in_b") - shared
    return pairs.select("a", "b").join(a, "a").join(b, "b").where(100 * shared >= percent * united).select("a", "b")


def _with_outline(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds ``outline``: how many shingles a member shares with its head, how many not, and a map of those.

    Each shingle outside the head's set puts one bit in the map, at a place its hash gives.
    """
    head_sets = sets.select(F.col("doc_id").alias("head_id"), F.col("shingles").alias("in_head"))
    own_sets = sets.select(F.col("doc_id").alias("member_id"), F.col("shingles").alias("in_member"))

    def map_word(number: int) -> Column:
        here = F.filter("outside", lambda s: F.pmod(F.shiftright(s, 6), F.lit(_MAP_WORDS)) == number)

        def with_bit(seen: Column, shingle: Column) -> Column:
            place = shingle.bitwiseAND(F.lit(63)).cast("int")
            return seen.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))

        return F.aggregate(here, F.lit(0).cast("long"), with_bit)

    outlines = (
        members.select(F.col("head.id").alias("head_id"), F.col("member.id").alias("member_id"))
        .distinct()
        .join(head_sets, "head_id")
        .join(own_sets, "member_id")
        .select("head_id", "member_id", F.size("in_member").alias("n"), F.array_except("in_member", "in_head").alias("outside"))
        .select(
            "head_id",
            "member_id",
            F.struct(
                (F.col("n") - F.size("outside")).alias("inside"),
                F.size("outside").alias("outside"),
                *[map_word(i).alias(f"map_{i}") for i in range(_MAP_WORDS)],
            ).alias("outline"),
        )
    )
    same_pair = (F.col("head.id") == F.col("head_id")) & (F.col("member.id") == F.col("member_id"))
    return members.join(outlines, same_pair).drop("head_id", "member_id")


def _could_share(a: str, b: str) -> Column:
    """The most shingles that two members of one bucket can share, from their outlines.

    Inside the head's set they share no more than the smaller part.  Outside it, each bit that
    only one of them has stands for a shingle that the other lacks.
    """

    def outside(one: str, other: str) -> Column:
        left = F.col(f"{one}.outside")
        for i in range(_MAP_WORDS):
            left -= F.bit_count(F.col(f"{one}.map_{i}").bitwiseAND(F.bitwise_not(f"{other}.map_{i}")))
        return left

    return F.least(f"{a}.inside", f"{b}.inside") + F.least(outside(a, b), outside(b, a))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents link if their sets share at least ``percent`` of their union.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data")
    )
    # Ids pass as text: pandas would round long ones that stand beside a missing one.
    signatures_of = "doc_id string, n_shingles long, sum_a long, sum_b long, bits_a long, bits_b long, bands array<long>"
    signed = materialize(
        texts.withColumn("doc_id", F.col("doc_id").cast("string"))
        .mapInPandas(_signed, signatures_of)
        .withColumn("doc_id", F.col("doc_id").cast("long")),
        "signatures",
    )
    same = ["n_shingles", "sum_a", "sum_b"]
    traits = [F.first(c).alias(c) for c in ("bits_a", "bits_b", "bands")]
    unique = materialize(
        signed.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"), *traits), "unique-sets"
    )
    member = F.struct(F.col("first_id").alias("id"), F.col("n_shingles").alias("n"), "bits_a", "bits_b").alias("member")
    members = unique.select(member, F.explode("bands").alias("bucket"))
    heads = members.groupBy("bucket").agg(F.min("member").alias("head"), F.count(F.lit(1)).alias("held")).where("held > 1")
    shared = materialize(members.join(heads.drop("held"), "bucket"), "buckets")

    def may_link(a: str, b: str) -> Column:
        unequal = F.bit_count(F.col(f"{a}.bits_a").bitwiseXOR(F.col(f"{b}.bits_a"))) + F.bit_count(
            F.col(f"{a}.bits_b").bitwiseXOR(F.col(f"{b}.bits_b"))
        )
        similar_size = F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * percent
        return (F.col(f"{a}.id") < F.col(f"{b}.id")) & similar_size & (unequal <= SLOTS - least_equal_bits(percent))

    ends = [F.col("head.id").alias("a"), F.col("member.id").alias("b")]
    first_pairs = materialize(shared.where(may_link("head", "member")).select(*ends).distinct(), "pairs")
    wanted = shared.select(F.col("member.id").alias("doc_id")).distinct()
    sets = materialize(
        texts.join(wanted, "doc_id", "left_semi").mapInPandas(_set_rows, "doc_id long, shingles array<long>"), "sets"
    )
    links = materialize(_confirmed(first_pairs, sets, percent), "near-links")
    components = connected_components(links)

    # Buckets that still hold several components: their other pairs may link these.
    labelled = materialize(
        shared.join(components, F.col("member.id") == F.col("node"), "left").select(
            "bucket", "head", "member", F.coalesce("component", "member.id").alias("component")
        ),
        "labelled",
    )
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_members = labelled.join(mixed.where("low < high").select("bucket"), "bucket")
    outlined = materialize(_with_outline(open_members, sets).drop("head"), "open-buckets")
    left, right = outlined.toDF("bucket", "x", "of_x", "line_x"), outlined.toDF("bucket", "y", "of_y", "line_y")
    could_share = _could_share("line_x", "line_y")
    close_enough = 100 * could_share >= percent * (F.col("x.n") + F.col("y.n") - could_share)
    across = (left["bucket"] == right["bucket"]) & (F.col("of_x") != F.col("of_y"))
    others = (
        left.join(right, across & may_link("x", "y") & close_enough)
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
        .join(first_pairs, ["a", "b"], "left_anti")
    )
    more = materialize(_confirmed(materialize(others, "more-pairs"), sets, percent), "more-links")
    if not more.isEmpty():
        components = connected_components(links.union(more))

    found = unique.join(components, F.col("first_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first_id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return signed.join(found, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
