"""Sharding by fixed virtual slots.

Each record is hashed into one of a fixed number of slots, and a stored map says which shard holds each slot. The
map is made from the bytes in each slot, so that shards come out nearly equal in size. Rebalancing, or another number
of shards, edits the map: only the records of slots that change hands move. Every edit is a new version of the map.

Records are hashed by ``doc_id``, so a group of equal texts of any size spreads over all shards. What the driver
handles is bounded by the number of slots.

- A NULL text has no bytes. Records with a NULL ``doc_id`` are dealt out by their text.
- Rows that repeat a ``doc_id`` lie in one slot.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.session import fresh_dir
from cohortline.sources.scratch import Scratch
from cohortline.sources.store import VersionedTable
from cohortline.sources.tables import read_table

SLOTS = 8192
#: Bytes that a record takes beside its text.
RECORD_BYTES = 8


def slot_of(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record."""
    return F.pmod(F.xxhash64(doc_id, F.when(doc_id.isNull(), text)), F.lit(slots)).cast("int")


def balance(sizes: np.ndarray, shards: int, current: np.ndarray | None = None, tolerance: float = 0.0005) -> np.ndarray:
    """The shard of each slot, given the slots' bytes.

    Without a ``current`` map, slots go to the emptiest shard, largest first. Otherwise the map is edited: slots of
    shards that no longer exist, and then slots of the fullest shards, move to the emptiest one until no move
    would help, or all shards are within ``tolerance`` of the mean.
    """
    out = np.full(len(sizes), -1) if current is None else np.where(current < shards, current, -1)
    loads = np.bincount(out[out >= 0], sizes[out >= 0], shards)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in np.argsort(-sizes, kind="stable"):
        if out[slot] < 0:
            load, shard = heapq.heappop(heap)
            out[slot] = shard
            loads[shard] = load + sizes[slot]
            heapq.heappush(heap, (loads[shard], shard))
    for _ in range(len(sizes)):
        full, empty = int(loads.argmax()), int(loads.argmin())
        gap = loads[full] - loads[empty]
        mine = np.flatnonzero((out == full) & (sizes > 0) & (sizes < gap))
        if gap <= tolerance * loads.mean() or not len(mine):
            break
        slot = mine[np.abs(sizes[mine] - gap / 2).argmin()]
        out[slot] = empty
        loads[full] -= sizes[slot]
        loads[empty] += sizes[slot]
    return out


def slot_sizes(records: DataFrame) -> np.ndarray:
    """The bytes in each slot, from records with ``virtual_slot`` and ``size``."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("size")).toPandas()  # at most a row for each slot
    out = np.zeros(SLOTS)
    out[rows["virtual_slot"].to_numpy(int)] = rows["size"].to_numpy(float)
    return out


def read_map(maps: VersionedTable) -> np.ndarray | None:
    """The newest version of a stored slot map, or None if there is none."""
    if maps.latest() is None:
        return None
    rows = maps.read().toPandas()
    out = np.zeros(len(rows), int)
    out[rows["virtual_slot"]] = rows["shard"]
    return out


def assign(docs: DataFrame, shards: int, maps: VersionedTable) -> DataFrame:
    """Each record's shard and its place there, by the newest map in ``maps`` as edited for these records.

    Gives ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` (the place, from 0) and ``virtual_slot``.
    """
    spark = docs.sparkSession
    records = Scratch(spark).keep(docs.select(
        F.col("doc_id").cast("long"), (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        slot_of(F.col("doc_id"), F.col("text")).alias("virtual_slot")))
    chosen = balance(slot_sizes(records), shards, read_map(maps))
    table = spark.createDataFrame([(i, int(s)) for i, s in enumerate(chosen)], "virtual_slot int, shard int")
    maps.commit(table.coalesce(1))

    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("rows")).join(F.broadcast(table), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("rank", F.row_number().over(within)).join(F.broadcast(starts), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("rank") - 1).alias("slot"),
                    "virtual_slot"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``documents`` in 24 shards of nearly equal size."""
    maps = VersionedTable(spark, fresh_dir(spark, "slot_maps"))
    return assign(read_table(spark, base_dir, "documents"), 24, maps).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
