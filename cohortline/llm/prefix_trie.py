"""The trie of conversations by their first turns: who begins alike, for how long, and what a shared cache would save.

Conversations are cut into shards of neighbouring ids. A shard holds, for each position and turn, a bitmap of its
conversations that have this turn there. Walking down from all conversations, the bitmap of a node intersected with
those of the next position gives its children. Nodes of all shards are then merged by their path, which a node's
conversations reach in order of their ids, so that a hash of them needs no list of them.

- Turns are in order of ``turn``, NULL first, then of their content. A NULL role or text is empty.
- Repeated rows are turns of their own. Rows with a NULL ``conv_id`` belong to no conversation and are left out.
- Conversations without turns end at the root; they exist only if their ids are given. Without any there is no root.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.sources.scratch import Scratch

#: So many conversations make a shard; a bitmap has as many bits. A shard is closed earlier once it holds many turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 500_000

_NODES = "path binary, parent binary, depth int, conv_id long, n_convs long, words long, ends array<long>"
_MERGED = "path binary, parent binary, depth int, conv_id long, n_convs long, words long, ends_sha256 string"


def _walk_shard(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The nodes of one shard, whose conversations are in order; a turn is given by its hash and number of words."""
    having: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        ending[len(own)] |= 1 << i
        for position, (turn, _) in enumerate(own):
            having[position, turn] |= 1 << i

    def members(bits: int) -> Iterator[int]:
        while bits:
            low = bits & -bits
            yield low.bit_length() - 1
            bits ^= low

    waiting = [((1 << len(ids)) - 1, 0, b"", None, 0)]
    while waiting:
        bits, depth, path, parent, words = waiting.pop()
        ended = bits & ending.get(depth, 0)
        yield (path, parent, depth, ids[next(members(bits))], bits.bit_count(), words, [ids[i] for i in members(ended)])
        left = bits ^ ended
        while left:
            turn, n = turns[next(members(left))][depth]
            child = bits & having[depth, turn]
            waiting.append((child, depth + 1, hashlib.blake2b(path + turn, digest_size=16).digest(), path, n))
            left &= ~child


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads turns (conversation, hash, words) in order; a NULL hash only says that the conversation exists."""
    def nodes() -> Iterator[pa.RecordBatch]:
        rows = []
        for row in _walk_shard(ids, turns):
            rows.append(row)
            if len(rows) == 20_000:
                yield _batch(rows, _NODES)
                rows = []
        yield _batch(rows, _NODES)

    ids, turns, size = [], [], 0
    for batch in batches:
        for conv_id, turn, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not ids or ids[-1] != conv_id:
                if len(ids) == SHARD_CONVERSATIONS or size > SHARD_TURNS:
                    yield from nodes()
                    ids, turns, size = [], [], 0
                ids.append(conv_id)
                turns.append([])
            if turn is not None:
                turns[-1].append((turn, words))
                size += 1
    if ids:
        yield from nodes()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
                                      names=[name for name, _ in fields])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads the nodes of all shards in order of path and id, and gives each node once."""
    node, digest, any_end = None, None, False
    for batch in batches:
        rows = []
        for path, parent, depth, conv_id, n, words, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node is None or path != node[0]:
                if node is not None:
                    rows.append((*node, digest.hexdigest()))
                node, digest, any_end = [path, parent, depth, conv_id, 0, words], hashlib.sha256(), False
            node[4] += n
            if ends:
                digest.update(("," * any_end + ",".join(map(str, ends))).encode())
                any_end = True
        yield _batch(rows, _MERGED)
    if node is not None:
        yield _batch([(*node, digest.hexdigest())], _MERGED)


def _nodes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each node of the trie with its path, that of its parent, its conversations and the words of its last turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # An MD5 hash tells turns apart; the length of the role keeps role and text from running together.
    turn = F.unhex(F.md5(F.concat_ws("\n", F.length(role).cast("string"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", turn.alias("content"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    return (rows.where("conv_id IS NOT NULL").repartitionByRange("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "content")
            .select("conv_id", "content", "words").mapInArrow(_shards, _NODES)
            .repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(_merge, _MERGED))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the node's smallest conversation and ``parent_conv_id`` that of its parent. ``n_leaves`` counts the
    nodes without children of its subtree; ``saved_tokens`` adds up the words that its subtree's conversations repeat.
    ``ends_sha256`` is a hash of the ids that end there. ``conversations`` may give ids of some without turns.

    A conversation is the smallest one of all nodes from some depth on: these are its branch. What lies below a node is
    the rest of its branch and all branches that begin there, with theirs in turn, so sums move up branch by branch.
    """
    scratch, sums = Scratch(turns.sparkSession), ["n_leaves", "saved_tokens"]
    nodes = scratch.keep(_nodes(turns, conversations))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = scratch.keep(nodes.join(parents, "parent", "left").join(children, "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"), "ends_sha256"))

    def total(rows: DataFrame, *keys) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])

    branches = linked.groupBy("conv_id").agg(F.min_by("parent_conv_id", "depth").alias("onto"), (F.min("depth") - 1).alias("at"),
                                             *[F.sum(c).alias(c) for c in sums]).where("onto IS NOT NULL")
    branches = scratch.keep(branches)
    onto = [F.col("onto").alias("conv_id"), F.col("at").alias("depth")]
    received = [scratch.keep(total(branches, *onto))]
    while not received[-1].isEmpty():
        moved = total(received[-1], "conv_id").join(branches.drop(*sums), "conv_id")
        received.append(scratch.keep(total(moved, *onto)))
    below = total(reduce(DataFrame.union, received), "conv_id", "depth").toDF("conv_id", "depth", *[f"{c}_below" for c in sums])
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    return linked.join(below, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        *[F.sum(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).over(deeper).alias(c) for c in sums], "ends_sha256")
