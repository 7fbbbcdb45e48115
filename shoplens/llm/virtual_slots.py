"""Sharding through a fixed set of virtual slots.

Every record hashes into one of a few thousand slots, for good.  A small
versioned table says which shard holds which slot.  Shards are balanced by
editing that table, on bytes summed per slot: records never change their slot,
and a new version moves only the slots it has to.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import work_dir

VIRTUAL_SLOTS = 8192
ROW_BYTES = 8


def with_slots(docs: DataFrame, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """``doc_id``, size, checksum and virtual slot of each record.

    The slot comes from the id and the text together, so that neither copies of
    one text nor rows without an id gather in one slot.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"))


def assign(sizes: dict[int, int], shards: int, held: dict[int, int] | None = None) -> dict[int, int]:
    """A shard for every slot, near equal in bytes.

    Slots without a shard go, largest first, to the lightest shard.  Then slots
    move from the heaviest shard to the lightest for as long as that brings the
    two closer; slots of ``held`` move for no other reason.
    """
    found = {s: h for s, h in (held or {}).items() if h < shards}
    load = [0] * shards
    for slot, shard in found.items():
        load[shard] += sizes.get(slot, 0)
    heap = [(b, i) for i, b in enumerate(load)]
    heapq.heapify(heap)
    for slot in sorted((s for s in sizes if s not in found), key=lambda s: (-sizes[s], s)):
        size, shard = heapq.heappop(heap)
        found[slot] = shard
        heapq.heappush(heap, (size + sizes[slot], shard))
    for size, shard in heap:
        load[shard] = size
    while True:
        most, least = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[most] - load[least]
        movable = [s for s, h in found.items() if h == most and 0 < sizes.get(s, 0) < gap]
        if not movable:
            return found
        slot = min(movable, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        found[slot] = least
        load[most] -= sizes[slot]
        load[least] += sizes[slot]


class SlotMap:
    """The stored slot-to-shard table: one row for each version and slot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/version={version}")

    def write(self, version: int, sizes: dict[int, int], shards: int, slots: int = VIRTUAL_SLOTS) -> DataFrame:
        """Store a version: a fresh one for version 0, else an edit of the one before."""
        held = {r.virtual_slot: r.shard for r in self.read(version - 1).collect()} if version else None
        found = assign({s: sizes.get(s, 0) for s in range(slots)}, shards, held)
        rows = [(s, h, sizes.get(s, 0)) for s, h in sorted(found.items())]
        self.spark.createDataFrame(rows, "virtual_slot int, shard int, bytes long").coalesce(1).write.parquet(
            f"{self.path}/version={version}")
        return self.read(version)


def slot_sizes(slotted: DataFrame) -> dict[int, int]:
    """Bytes per slot: at most one number for each virtual slot."""
    return {r.virtual_slot: r.bytes for r in
            slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def shard(docs: DataFrame, shards: int, slots: int = VIRTUAL_SLOTS, path: str | None = None) -> DataFrame:
    """Every record with its shard, and its place there counted from 0 without gaps.

    Places are numbered within virtual slots, and each slot begins where the ones
    before it in its shard end; so no task handles a whole shard.  A null text has
    no bytes.  Identical rows share a slot.
    """
    slotted = with_slots(docs, slots)
    counted = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("many"))
    rows = counted.collect()
    table = SlotMap(docs.sparkSession, path or work_dir(docs.sparkSession, "slot_map", fresh=True))
    found = table.write(0, {r.virtual_slot: r.bytes for r in rows}, shards, slots)
    many = docs.sparkSession.createDataFrame([(r.virtual_slot, r.many) for r in rows], "virtual_slot int, many long")
    begins = found.join(F.broadcast(many), "virtual_slot").select("virtual_slot", "shard", (F.sum("many").over(
        Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("many")).alias("begin"))
    nth = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return (slotted.withColumn("nth", nth).join(F.broadcast(begins), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("nth") - 1).alias("slot"),
                    "virtual_slot"))
