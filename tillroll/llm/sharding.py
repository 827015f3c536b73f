"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots.  Bytes are summed per slot, and a small map
sends slots to shards so that the shards' bytes come out nearly equal.  Rebalancing edits
the map: only the slots it moves change their shard.  The map has one entry per slot
whatever the input's size, so it is safe to hold on the driver and to broadcast.  Every
version of the map is stored, and the next run on the same maps edits the latest one.

Repeated rows and rows without an id are numbered like any others; an empty table gives
an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import text_of
from tillroll.session import new_workspace
from tillroll.sources.landing import table_exists

SLOTS = 4096


def virtual_slot(*columns: str | Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a record, from a hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes and one separator), text_crc32 and virtual_slot of each row."""
    text = text_of()
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return sized.withColumn("virtual_slot", virtual_slot("doc_id", "text_crc32", slots=slots))


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Bytes and rows per virtual slot: at most one row per slot."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def assign(sizes: Mapping[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """A first map: the largest slot goes to the lightest shard, then the next largest."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), shard))
    return placed


def rebalance(placed: Sequence[int], sizes: Mapping[int, int], shards: int, tolerance: float = 0.01) -> list[int]:
    """An edited map for new sizes or another number of shards that moves few slots.

    Slots of shards that are no more go to the lightest shard first, largest slot first.
    Slots leave the heaviest shard for the lightest one, largest fitting slot first, until
    both are within ``tolerance`` of the mean or no slot would narrow the gap.
    """
    edited = list(placed)
    loads = [0] * shards
    for slot, shard in enumerate(edited):
        if shard < shards:
            loads[shard] += sizes.get(slot, 0)
    homeless = [slot for slot, shard in enumerate(edited) if shard >= shards]
    for slot in sorted(homeless, key=lambda s: (-sizes.get(s, 0), s)):
        edited[slot] = min(range(shards), key=loads.__getitem__)
        loads[edited[slot]] += sizes.get(slot, 0)
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(edited):
        if sizes.get(slot, 0):
            held[shard].append((sizes[slot], slot))
    mean = sum(loads) / shards
    while True:
        heavy, light = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        if max(loads[heavy] - mean, mean - loads[light]) <= tolerance * mean:
            return edited
        room = max(loads[heavy] - mean, mean - loads[light])
        fitting = [entry for entry in held[heavy] if entry[0] <= room]
        if not fitting:
            return edited
        size, slot = max(fitting)
        held[heavy].remove((size, slot))
        held[light].append((size, slot))
        loads[heavy] -= size
        loads[light] += size
        edited[slot] = light


def slot_map(spark: SparkSession, placed: Sequence[int], version: int = 1) -> DataFrame:
    """The map as a table of version, virtual_slot and shard, to be stored beside the shards."""
    listed = F.split(F.lit(",".join(map(str, placed))), ",")
    entries = spark.range(1).select(F.posexplode(listed).alias("virtual_slot", "shard"))
    return entries.select(
        F.lit(version).alias("version"), "virtual_slot", F.col("shard").cast("int").alias("shard")
    )


def latest_map(spark: SparkSession, maps: str) -> tuple[int, list[int]]:
    """Number and entries of the last version stored in the table ``maps``; 0 and none without one."""
    if not table_exists(spark, maps):
        return 0, []
    stored = spark.read.parquet(maps)
    version = stored.agg(F.max("version")).first()[0] or 0
    entries = stored.where(F.col("version") == version).orderBy("virtual_slot").collect()
    return version, [r["shard"] for r in entries]


def place(rows: DataFrame, sizes: DataFrame, mapped: DataFrame) -> DataFrame:
    """Each record with its shard and its gapless position there.

    Positions are counted inside each virtual slot and shifted by the rows of the slots
    before it in the same shard, so no task ever holds a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = mapped.join(sizes, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return rows.join(F.broadcast(starts), "virtual_slot").withColumn(
        "slot", (F.col("start") + F.row_number().over(inside) - 1).cast("long")
    ).drop("start")


def shard_documents(docs: DataFrame, shards: int = 16, slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes.

    ``maps`` is the path of the table of slot maps.  Its latest version is edited, so that few
    documents move, and the result is added as the next one.  Without a path a new table is
    begun in the shared folder.
    """
    spark = docs.sparkSession
    maps = maps or new_workspace(spark, "slot-maps")
    version, earlier = latest_map(spark, maps)
    if earlier and len(earlier) != slots:
        raise ValueError(f"the stored map has {len(earlier)} slots, not {slots}")
    rows = records(docs, slots)
    sizes = slot_sizes(rows)
    known = {r["virtual_slot"]: r["bytes"] for r in sizes.collect()}
    placed = rebalance(earlier, known, shards) if earlier else assign(known, shards, slots)
    mapped = slot_map(spark, placed, version + 1)
    mapped.write.mode("append").parquet(maps)
    return place(rows, sizes, mapped.drop("version"))
