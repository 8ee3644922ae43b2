"""Packing documents into training sequences of a fixed number of tokens.

How well documents fill sequences depends only on their lengths, and there are no more distinct lengths than a
sequence has tokens. So Spark counts the documents of each length, the driver packs these counts, and Spark gives
each document the place that its length and its rank among documents of that length stand for. What the driver
handles is bounded by the capacity, not by the number of documents.

The counts are packed in two steps. Martello and Toth's reduction first fixes every sequence that is provably at
least as good as any other for its longest document: one filled exactly by a second document, one that no second
document fits, and one that takes a second document but no third. Dominating sets of three aren't looked for. The rest go,
longest first, where they leave the least room.

- NULL and empty texts consist of the end token alone.
- Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.llm.tokens import default_tokenizer, encoder, read_tokenizer
from cohortline.session import bound_batches
from cohortline.sources.scratch import Scratch
from cohortline.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
#: Documents of one length are ranked in groups of about this many.
GROUP_ROWS = 1_000_000


@dataclass
class Filling:
    """``count`` sequences that are filled alike: ``parts`` has (length, how many in a row)."""

    count: int
    parts: list[tuple[int, int]] = field(default_factory=list)


def reduce_counts(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Fix dominating sequences, taking their documents out of ``counts`` (documents by length)."""
    fixed = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            room = capacity - length
            counts[length] -= 1  # the others of this length may be partners
            fitting = np.flatnonzero(counts[1:room + 1]) + 1
            counts[length] += 1
            if not len(fitting):
                fixed.append(Filling(int(counts[length]), [(length, 1)]))
                counts[length] = 0
                break
            partner = int(fitting[-1])
            smallest = int(fitting[0])
            second = smallest if counts[smallest] - (smallest == length) > 1 else int(fitting[1]) if len(fitting) > 1 \
                else capacity
            if partner < room and smallest + second <= room:
                break  # three or more may do better
            times = int(counts[length] // 2 if partner == length else min(counts[length], counts[partner]))
            if partner < room:
                times = 1 if partner == length else times
            fixed.append(Filling(times, [(length, 2)] if partner == length else [(length, 1), (partner, 1)]))
            counts[length] -= times
            counts[partner] -= times
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Pack the rest, longest first, each where it leaves the least room."""
    by_room: dict[int, list[Filling]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in by_room if r >= length), default=capacity)
            filling = by_room[room].pop() if room in by_room else Filling(left)
            if room in by_room and not by_room[room]:
                del by_room[room]
            each = min(room // length, left)
            times = min(filling.count, left // each)
            if filling.parts and filling.count > times:
                by_room.setdefault(room, []).append(Filling(filling.count - times, filling.parts))
            by_room.setdefault(room - each * length, []).append(Filling(times, [*filling.parts, (length, each)]))
            left -= times * each
    return [f for fillings in by_room.values() for f in fillings]


def plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where documents go, in rows (length, first rank, how many in a row, first sequence, offset), in this order."""
    counts = counts.copy()
    rows, ranks, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for filling in [*reduce_counts(counts, capacity), *best_fit(counts, capacity)]:
        offset = 0
        for length, each in filling.parts:
            rows.append((length, ranks[length], each, sequence, offset))
            ranks[length] += each * filling.count
            offset += each * length
        sequence += filling.count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each text's ids and an end token, cut only where they exceed the capacity; then the first piece is the short one.

    Gives ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, the ``ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode_all
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, ids_out = [], []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for i, ids in enumerate(encode(texts)):
                    ids += end
                    total, start, piece = len(ids) // 4, 0, 0
                    while start < total:
                        length = (total - start) % capacity or capacity
                        chunk = ids[4 * start:4 * (start + length)]
                        rows.append((i, piece, start, length, zlib.crc32(chunk)))
                        if with_ids:
                            ids_out.append(np.frombuffer(chunk, "<i4"))
                        start, piece = start + length, piece + 1
                i, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
                columns = [part.column(0).take(pa.array(i)), pa.array(piece.astype(np.int32)), pa.array(start),
                           pa.array(length), pa.array(crc)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(ids_out, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)
        encoder(shared.value).forget()  # the worker may go on with another job

    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each. They must be stored, as they are read three times."""
    lengths = pieces.groupBy("length").count().toPandas()  # at most as many rows as a sequence has tokens
    counts = np.zeros(capacity + 1, np.int64)
    counts[lengths["length"]] = lengths["count"]
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(counts.max()) // GROUP_ROWS + 1)).cast("int")
    shared = pieces.sparkSession.sparkContext.broadcast(plan(counts, capacity))

    grouped = pieces.withColumn("group", group)
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "group").count().select(
        F.col("length").alias("l"), F.col("group").alias("g"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (grouped.withColumn("rank", F.row_number().over(within))
              .join(starts, (F.col("length") == F.col("l")) & (F.col("group") == F.col("g")))
              .select(*pieces.columns, (F.col("rank") + F.col("before") - 1).alias("rank")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, each, sequence, offset = shared.value.T
        keys = length * 2**48 + first
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, own * 2**48 + rank, "right") - 1
            nth = rank - first[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * own)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(look_up, f"{schema}, sequence_id long, offset long")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from placed pieces with their ``ids``: ``sequence_id`` and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    return place(Scratch(docs.sparkSession).keep(token_pieces(docs, tokenizer, capacity, with_ids)), capacity)


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``documents`` packed into sequences of 2,048 tokens with the default tokenizer."""
    return pack(read_table(spark, base_dir, "documents"), default_tokenizer())
