"""Whole texts as arrays: words, their hashes and shingles, a batch at a time.

Arrow hands a task its texts as one run of UTF-8 bytes with offsets. The
functions here find and hash every word of such a run with array operations,
so no Python object is made per word. Hashes have 64 bits; words and shingles
are taken to be equal when their hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.session import bound_batches

#: Bytes of text that one step works on, unless a single text is longer.
STEP_BYTES = 2_000_000

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


def _byte_set(codes: list[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[codes] = True
    return table


#: Space, tab, newline, vertical tab, form feed and carriage return.
BLANKS = _byte_set([0x20, *range(0x09, 0x0E)])
SPACE = _byte_set([0x20])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR)) | np.uint64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash factor and of its inverse, modulo 2^64."""
    return (np.cumprod(np.full(n, _FACTOR, np.uint64)), np.cumprod(np.full(n, _INVERSE, np.uint64)))


@dataclass
class Words:
    """Words of several texts in order: ``hashes``, byte spans, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # for text i, words first[i] to first[i + 1]

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and don't overlap."""
    values, hashes = _byte_values(fold_case), np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + 1_000_000, "right")))
        low, high = starts[i], ends[j - 1]
        power, inverse = _powers(1 << max(20, int(high - low).bit_length()))
        terms = values[data[low:high]]
        terms *= power[:high - low]
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(terms, out=total[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
        i = j
    return hashes


def find_words(data: np.ndarray, offsets: np.ndarray, blanks: np.ndarray = BLANKS,
               fold_case: bool = False) -> Words:
    """Find and hash the words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    solid = ~blanks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(solid)
    if len(solid):
        before[0] = False
        before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.empty_like(solid)
    if len(solid):
        after[-1] = False
        after[:-1] = solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(hash_spans(data, starts, ends, fold_case), starts, ends, np.searchsorted(starts, offsets))


def steps(texts: pa.Array, limit: int = STEP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of rows of about ``limit`` bytes.

    NULL texts are empty. After the last run, memory that Arrow holds but no longer uses is given back, as Spark keeps
    its Python workers from task to task.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        j = min(j, len(texts))
        yield i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j
    pa.default_memory_pool().release_unused()


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the values of each text; ``first`` as in :class:`Words`."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bi" else values.dtype)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the number of runs of each text.

    A text of fewer words, but at least one, has its whole sequence as its only run.
    """
    n = np.diff(words.first)
    runs = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    begin = np.repeat(words.first[:-1] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
    last = np.repeat(words.first[1:], runs)
    out = np.zeros(len(begin), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        value = padded[begin + k]
        value[begin + k >= last] = 0
        out = mix(out * np.uint64(_FACTOR) + value)
    return out, runs


class Counts:
    """Counts of integer values, merged as they come so that memory follows the distinct ones."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, values: np.ndarray) -> None:
        if len(values):
            self.parts.append(np.unique(values, return_counts=True))
            self.waiting += len(self.parts[-1][0])
            if self.waiting > 2_000_000 + 2 * len(self.parts[0][0]):
                self.result()

    @property
    def size(self) -> int:
        """At least the number of distinct values."""
        return sum(len(v) for v, _ in self.parts)

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct values in order, and their counts."""
        if not self.parts:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        if len(self.parts) > 1:
            values = np.concatenate([v for v, _ in self.parts])
            counts = np.concatenate([c for _, c in self.parts])
            order = np.argsort(values, kind="stable")
            values, counts = values[order], counts[order]
            heads = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
            self.parts = [(values[heads], np.add.reduceat(counts, heads))]
        self.waiting = 0
        return self.parts[0]


def with_columns(docs: DataFrame, column: str, added: str, compute) -> DataFrame:
    """``docs`` with the columns ``added`` (a DDL string) computed from each row's whole text.

    ``compute(bytes, offsets)`` gets some texts at a time and returns one array per added column. An
    existing column of the same name is replaced.
    """
    new = T.StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in names])
    schema = T.StructType([*kept.schema.fields, *new.fields])
    place = kept.columns.index(column)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in steps(batch.column(place)):
                arrays = [pa.array(x) for x in compute(data, offsets)]
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=[f.name for f in schema])

    bound_batches(docs.sparkSession)
    return kept.mapInArrow(apply, schema)


def aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``text`` put aside in ``row``, and expressions that give the columns back.

    So further columns can be computed under any name, and the text is carried once.
    """
    others = [c for c in docs.columns if c.lower() != "text"]
    back = [F.col("row").getField(c).alias(c) if c in others else F.col("text").alias(c) for c in docs.columns]
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text"), back
