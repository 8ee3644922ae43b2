"""Which tokens of two tokenizers stand for the same bytes, per text and over a whole corpus.

The tokens of both tokenizers are intervals of one run of bytes. All intervals of some texts are put in order of
their start; a group ends where the next start reaches the furthest end so far. Each token of one tokenizer is linked
with each of the other's in its group. How many documents hold a pair of ids linked tells how well the two go together.

- NULL and empty texts, and those that one of the tokenizers alters, have no tokens: their counts are 0.
- Repeated rows count each for itself; a NULL ``doc_id`` is kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.texts import Counts, per_text, steps
from cohortline.llm.tokens import Encoder, default_tokenizer, read_tokenizer
from cohortline.llm.vocabulary import MAX_DISTINCT, add_rest, find, most_frequent, rest_of_each
from cohortline.sources.scratch import Scratch
from cohortline.sources.tables import read_table

#: Bytes of text that are aligned at a time, unless a single text is longer.
STEP_BYTES = 1_000_000
#: Links that are listed at a time, unless a single group has more.
STEP_LINKS = 4_000_000

_LOW = np.int64(2**32 - 1)


class ByteTokens:
    """Ids by a byte-level BPE tokenizer, with special strings read as plain text."""

    def __init__(self, definition: str):
        self.encoder = Encoder(definition)
        self.encoder.tokenizer.encode_special_tokens = True
        self.encoder.special = []
        characters = {c: bytes([b]) for b, c in _byte_letters().items()}
        vocabulary = self.encoder.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes = _table({i: b"".join(characters.get(c, c.encode()) for c in t) for t, i in vocabulary.items()})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, np.uint32) for ids in self.encoder.encode_all(texts)]


class PieceTokens:
    """Ids by a SentencePiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = {i: self.model.id_to_piece(i) for i in range(len(self.model))}
        self.bytes = _table({i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in pieces.items()})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode([t[1:] for t in texts], num_threads=1)]


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _table(tokens: dict[int, bytes]) -> pa.Array:
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())


@dataclass
class Tokens:
    """The tokens of several texts: ids, byte intervals and the text of each."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def place_tokens(ids: list[np.ndarray], table: pa.Array, texts: list[bytes]) -> tuple[Tokens, np.ndarray]:
    """Tokens with their intervals, counted through all texts, and whether each text's tokens join to the text."""
    flat = np.concatenate([*ids, np.empty(0, np.uint32)])
    text = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
    joined = table.take(pa.array(flat))
    edges = np.frombuffer(joined.buffers()[1], np.int64, len(flat) + 1, joined.offset * 8)
    data, first = memoryview(joined.buffers()[2] or b"").cast("B"), np.searchsorted(text, np.arange(len(ids) + 1))
    same = np.array([data[edges[a]:edges[b]] == t for a, b, t in zip(first[:-1], first[1:], texts, strict=True)], bool)
    # Texts start where the true ones do, whatever the tokens of the others join to.
    shift = np.concatenate([[0], np.cumsum([len(t) for t in texts])])[:-1] - edges[first[:-1]]
    return Tokens(flat, edges[:-1] + shift[text], edges[1:] + shift[text], text), same


def align(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The order of all tokens (those of ``b`` numbered after ``a``'s) by group, and each one's group in that order.

    Within a group the tokens of ``a`` come first, each side in order of its text.
    """
    starts, ends = np.concatenate([a.starts, b.starts]), np.concatenate([a.ends, b.ends])
    side = np.repeat([0, 1], [len(a.ids), len(b.ids)])
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = starts[order][1:] >= reached[:-1]
    group = np.cumsum(breaks) - 1
    again = np.lexsort((side[order], group))
    return order[again], group[again]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def linked_ids(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, text_of_group: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of linked ids of a text, as text, ``a * 2**32 + b`` and the number of links.

    Equal ids of a group are counted before pairs are listed, so that long runs of one token don't multiply.
    """
    sides = []
    for tokens, group in ((a, group_a), (b, group_b)):
        keys, n = _distinct(group.astype(np.int64) << 32 | tokens.ids)
        sides.append((keys >> 32, keys & _LOW, n))
    (of_a, ids_a, n_a), (of_b, ids_b, n_b) = sides
    first, last = np.searchsorted(of_b, of_a, "left"), np.searchsorted(of_b, of_a, "right")
    links, found, i = np.concatenate([[0], np.cumsum(last - first)]), [], 0
    while i < len(of_a):
        j = max(i + 1, int(np.searchsorted(links, links[i] + STEP_LINKS, "right")) - 1)
        left = np.repeat(np.arange(i, j), (last - first)[i:j])
        right = np.arange(links[i], links[j]) - (links[:-1] - first)[left]
        found.append(_sum_pairs(text_of_group[of_a[left]], ids_a[left] << 32 | ids_b[right], n_a[left] * n_b[right]))
        i = j
    return _sum_pairs(*[np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]) for k in range(3)])


def _sum_pairs(text: np.ndarray, pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((pairs, text))
    text, pairs, n = text[order], pairs[order], n[order]
    if not len(n):
        return text, pairs, n
    heads = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (pairs[1:] != pairs[:-1])]))
    return text[heads], pairs[heads], np.add.reduceat(n, heads)


def _written_ids(size: int) -> pa.Array:
    """Each id as text, followed by what can come after it: another id of its side, the other side, or a group."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_string())


def aligned(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Each row's tokens and groups, with its distinct pairs of linked ids and how often each is linked.

    ``groups`` lists the ids of each group, such as ``1,2|7;3|8,9``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = ByteTokens(shared.value[0]), PieceTokens(shared.value[1])
        size = max(len(one.bytes), len(other.bytes))
        written = _written_ids(size)
        for batch in batches:
            for i, j, _, _ in steps(batch.column(1), STEP_BYTES):
                yield describe(batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i).to_pylist(),
                               one, other, written, size)

    def describe(doc_ids, texts, one, other, written, size) -> pa.RecordBatch:
        spaced = [" " + t if t else "" for t in texts]
        raw = [t.encode() for t in spaced]
        ids = [side.encode(spaced) for side in (one, other)]
        whole = np.array([bool(t) for t in texts])
        for side, of_side in zip((one, other), ids, strict=True):
            whole &= place_tokens(of_side, side.bytes, raw)[1]
        empty = np.empty(0, np.uint32)
        a, b = (place_tokens([x if ok else empty for x, ok in zip(of_side, whole, strict=True)], side.bytes, raw)[0]
                for side, of_side in zip((one, other), ids, strict=True))

        order, group = align(a, b)
        n_a, total = len(a.ids), len(order)
        groups = int(group[-1]) + 1 if total else 0
        of_token = np.empty(total, np.int64)
        of_token[order] = group
        text = np.concatenate([a.text, b.text])[order]
        text_of_group = np.zeros(groups, np.int64)
        text_of_group[group] = text
        links = (np.bincount(of_token[:n_a], minlength=groups) * np.bincount(of_token[n_a:], minlength=groups))

        mark = np.zeros(total, np.int64)  # what follows each written id
        if total:
            mark[:-1] = np.where(group[1:] != group[:-1], 2, (order[1:] >= n_a) & (order[:-1] < n_a))
            mark[-1] = 2
        listed = written.take(pa.array(mark * size + np.concatenate([a.ids, b.ids])[order]))
        edges = np.frombuffer(listed.buffers()[1], np.int64, total + 1, listed.offset * 8)
        first = np.searchsorted(text, np.arange(len(texts) + 1))
        letters = memoryview(listed.buffers()[2] or b"")
        lists = [bytes(letters[edges[x]:edges[y] - 1]).decode() if y > x else "" for x, y in zip(first[:-1], first[1:])]

        of_pair, pairs, n = linked_ids(a, b, of_token[:n_a], of_token[n_a:], text_of_group)
        ends = pa.array(np.searchsorted(of_pair, np.arange(len(texts) + 1)).astype(np.int32))
        counted = [np.bincount(x, minlength=len(texts)) for x in (a.text, b.text, text_of_group)]
        summed = np.bincount(text_of_group, links, len(texts)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [doc_ids, *map(pa.array, counted), pa.array(summed), pa.array(lists),
             pa.ListArray.from_arrays(ends, pa.array(pairs)), pa.ListArray.from_arrays(ends, pa.array(n))],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        walk, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
              "pairs array<long>, times array<long>")


def count_pairs(rows: DataFrame) -> DataFrame:
    """Every pair of linked ids (``part``): in how many rows it occurs (``n``), and whether no other pair of its first
    id occurs in more (``best``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts()
        for batch in batches:
            counts.add(batch.column(0).flatten().to_numpy())
            if counts.size > MAX_DISTINCT:
                yield table(*counts.result())
                counts = Counts()
        yield table(*counts.result())

    def table(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], names=["part", "n"])

    counted = rows.select("pairs").mapInArrow(count, "part long, n long").groupBy("part").agg(F.sum("n").alias("n"))
    first = F.shiftright("part", 32).alias("first")
    highest = counted.groupBy(first).agg(F.max("n").alias("most"))  # at most one row for each token
    return (counted.select("*", first).join(highest, "first")
            .select("part", "n", (F.col("n") == F.col("most")).cast("long").alias("best")))


def link_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per row: its tokens by both tokenizers, groups, links, and how common its links are in the corpus.

    ``n_best`` counts the links that are their first id's most common ones; ``count_sum`` adds up, over all links, in
    how many rows each pair of ids is linked.
    """
    scratch = Scratch(docs.sparkSession)
    stored = scratch.keep(aligned(docs, definition, model).withColumn("groups_sha256", F.when(
        F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
        .withColumn("row", F.monotonically_increasing_id()))
    pairs = scratch.keep(count_pairs(stored))
    frequent = docs.sparkSession.sparkContext.broadcast(most_frequent(pairs, ["best"]))
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            own, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            first = np.concatenate([[0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())])
            at, there = find(known["part"], own.view(np.uint64))
            sums = [per_text(np.where(there, known[c][at] * times, 0) if len(known["part"]) else 0 * times, first)
                    for c in ("best", "n")]
            left = np.where(there, 0, times)  # a pair is joined as often as it is linked
            rest = rest_of_each(np.repeat(own, left), np.ones(left.sum(), bool), np.concatenate([[0], np.cumsum(left)])[first])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums), rest],
                                             names=[*kept, "best", "total", "rest"])

    settled = scratch.keep(stored.mapInArrow(
        settle, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "best long, total long, rest array<long>"))
    return add_rest(settled, pairs, {"more_best": F.col("best"), "more": F.col("n")}).select(
        *kept[1:-1], (F.col("best") + F.col("more_best")).alias("n_best"),
        (F.col("total") + F.col("more")).alias("count_sum"), "groups_sha256")


def align_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in each of ``documents``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return link_tokens(read_table(spark, base_dir, "documents"), read_tokenizer(default_tokenizer()), model)
