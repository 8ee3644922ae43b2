"""A modified Kneser-Ney model over runs of symbols, whose table of runs grows with the corpus.

A symbol has six bits and a run of ``ORDER`` symbols is one integer. There are at most 64 ** ``SHORT`` runs of up to
``SHORT`` symbols however large the corpus is, so these are collected and broadcast. Longer runs stay in Spark, dealt out
by two of their symbols: a run, what stands before its last symbol, and the shorter run to back off to share a bucket.

Texts meet the scores of their runs in blocks. A block asks each bucket once for all distinct runs in its texts, and
only then are the texts themselves exchanged, to be scored by the answers.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.llm.texts import steps
from cohortline.session import bound_batches

BITS = 6
ORDER = 6
SHORT = 4
BUCKETS = 251
#: Bytes of text in a block, unless a single text is longer.
BLOCK_BYTES = 32_000_000
#: Bytes of text that one step works on; compressed, they are sent as one value.
STEP_BYTES = 1_000_000
#: So many runs found in a block are merged before more are added.
MERGE_RUNS = 2_000_000

CHANGED = "the documents changed while they were read"


def _symbols() -> np.ndarray:
    """The symbol of each byte: blank, letters by case, digit, some marks, other marks, bytes of non-ASCII characters."""
    table = np.full(256, 62, np.uint32)
    table[:33] = 0
    for i, letter in enumerate(string.ascii_letters):
        table[ord(letter)] = 1 + i
    for digit in string.digits:
        table[ord(digit)] = 53
    for i, mark in enumerate((".", ",", "'\"", "-", "!?", ":;", "()[]{}<>")):
        for c in mark:
            table[ord(c)] = 54 + i
    table[0x80:0xC0] = 61
    table[0xC0:] = 63
    return table


SYMBOLS = _symbols()


def _windows(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each byte, the values of the last ``ORDER`` bytes up to it, the earliest first; zeros stand before a text."""
    lengths = np.diff(offsets)
    place = np.arange(len(values)) + np.repeat(np.arange(1, len(lengths) + 1) * (ORDER - 1), lengths)
    padded = np.zeros(len(values) + (ORDER - 1) * len(lengths), values.dtype)
    padded[place] = values
    for back in range(ORDER - 1, -1, -1):
        yield padded[place - back]


def runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The run of ``ORDER`` symbols that ends at each byte; blanks stand before a text's first byte."""
    key = np.zeros(len(data), np.uint64)
    for symbols in _windows(SYMBOLS[data], offsets):
        key <<= np.uint64(BITS)
        key |= symbols
    return key


def _tail(length: int) -> np.uint64:
    return np.uint64((1 << BITS * length) - 1)


def _add_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their ``n``."""
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[heads], np.add.reduceat(n, heads) if len(heads) else n


def _pack(values: np.ndarray) -> bytes:
    """Compressed values, with bytes of equal weight side by side."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _unpack(payload: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_runs(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_runs(payload: bytes) -> np.ndarray:
    return np.cumsum(_unpack(payload, np.uint64), dtype=np.uint64)


def _in_blocks(batches: Iterator[pa.RecordBatch], place: int) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their block, and their texts' bytes and offsets. Where a block ends doesn't depend on the batches."""
    block, left = TaskContext.get().partitionId() << 32, BLOCK_BYTES
    for batch in batches:
        for i, j, data, offsets in steps(batch.column(place), STEP_BYTES):
            a = 0
            while a < j - i:
                b = min(a + 1 + int(np.searchsorted(offsets[a + 1:], offsets[a] + left)), j - i)
                size = int(offsets[b] - offsets[a])
                yield block, batch.slice(i + a, b - a), data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                a, left = b, left - size
                if left <= 0:
                    block, left = block + 1, BLOCK_BYTES


def runs_of_blocks(docs: DataFrame, odd: np.ndarray) -> DataFrame:
    """The distinct runs of all texts by ``block`` and ``bucket``, and how often each occurs without an ``odd`` byte."""

    def rows(block: int, keys: list[np.ndarray], n: list[np.ndarray]) -> pa.RecordBatch:
        run, times = _add_up(np.concatenate(keys), np.concatenate(n))
        bucket = (run >> np.uint64(BITS * (ORDER - 3)) & _tail(2)) % np.uint64(BUCKETS)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(BUCKETS + 1, dtype=np.uint64))
        parts = [(k, order[edges[k]:edges[k + 1]]) for k in range(BUCKETS) if edges[k] < edges[k + 1]]
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * len(parts), pa.int64()), pa.array([k for k, _ in parts], pa.int32()),
             pa.array([_pack_runs(run[at]) for _, at in parts], pa.binary()),
             pa.array([_pack(times[at]) for _, at in parts], pa.binary())], names=["block", "bucket", "runs", "n"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, n = None, [], []
        for block, _, data, offsets in _in_blocks(batches, 0):
            if block != current and keys:
                yield rows(current, keys, n)
                keys, n = [], []
            current, is_odd = block, np.zeros(len(data), bool)
            for near in _windows(odd[data], offsets):
                is_odd |= near
            found = pa.array(runs(data, offsets) | is_odd.astype(np.uint64) << np.uint64(63)).value_counts()
            key = found.field(0).to_numpy()
            keys.append(key & _tail(ORDER))
            n.append(np.where(key >> np.uint64(63), 0, found.field(1).to_numpy()))
            if sum(map(len, keys[1:])) > MERGE_RUNS:
                keys, n = ([x] for x in _add_up(np.concatenate(keys), np.concatenate(n)))
        if keys:
            yield rows(current, keys, n)

    bound_batches(docs.sparkSession)
    return docs.select("text").mapInArrow(find, "block long, bucket int, runs binary, n binary")


def count_runs(blocks: DataFrame) -> DataFrame:
    """One row per distinct ``run`` of all texts, with its ``bucket`` and ``n``. ``blocks`` come from :func:`runs_of_blocks`."""

    def count(bucket: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        run, n = _add_up(np.concatenate([_unpack_runs(x) for x in rows["runs"].to_pylist()]),
                         np.concatenate([_unpack(x, np.int64) for x in rows["n"].to_pylist()]))
        run, n = run[n > 0].astype(np.int64), n[n > 0]
        return pa.table({"bucket": pa.array(np.full(len(run), bucket[0].as_py(), np.int32)), "run": run, "n": n})

    return blocks.select("bucket", "runs", "n").groupBy("bucket").applyInArrow(count, "bucket int, run long, n long")


@dataclass
class Level:
    """Runs of one length with their log10 probabilities, and contexts with their log10 back-off weights."""

    runs: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_weight: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _discounts(n: np.ndarray) -> np.ndarray:
    """Chen and Goodman's discounts for counts of 1, 2 and 3 or more, at index 1 to 3; ``n[k]`` runs have the count k."""
    out = np.array([0.0, 0.5, 0.75, 0.9])  # where the counts of counts are too few to tell
    if all(n[1:5]):
        y = n[1] / (n[1] + 2 * n[2])
        for k in (1, 2, 3):
            value = k - (k + 1) * y * n[k + 1] / n[k]
            out[k] = value if 0 < value < k else out[k]
    return out


def _next_level(levels: list[Level], grams: np.ndarray, n: np.ndarray, discounts: np.ndarray) -> Level:
    """The level of runs one symbol longer than those of ``levels``, from its distinct runs in order and their counts."""
    contexts, heads = np.unique(grams >> np.uint64(BITS), return_index=True)
    if not len(grams):
        return Level(grams, np.empty(0), contexts, np.empty(0))
    discount = discounts[np.minimum(n, 3)]
    total = np.add.reduceat(n, heads)
    weight = np.add.reduceat(discount, heads) / total
    of = np.searchsorted(contexts, grams >> np.uint64(BITS))
    lower = np.full(len(grams), 1 / 2**BITS)
    if levels:
        lower = 10 ** levels[-1].log_p[np.searchsorted(levels[-1].runs, grams & _tail(len(levels)))]
    return Level(grams, np.log10((n - discount) / total[of] + weight[of] * lower), contexts, np.log10(weight))


def _shorter(grams: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``length`` symbols that end ``grams``, distinct ones a symbol longer, and how many symbols stand before each."""
    return np.unique(grams & _tail(length), return_counts=True)


def build(keys: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The levels up to ``SHORT`` symbols, shortest runs first, from the distinct runs of that length and their counts."""
    order = np.argsort(keys)
    tables = [(keys[order].astype(np.uint64), counts[order])]
    for length in range(SHORT - 1, 0, -1):
        tables.append(_shorter(tables[-1][0], length))
    levels: list[Level] = []
    for grams, n in reversed(tables):
        levels.append(_next_level(levels, grams, n, _discounts(np.bincount(np.minimum(n, 5), minlength=6).astype(float))))
    return levels


@dataclass
class Model:
    """The levels of short runs, the discounts of each longer level, and the table of all runs from :func:`count_runs`."""

    levels: list[Level]
    discounts: list[np.ndarray]
    counts: DataFrame


def learn(counts: DataFrame) -> Model:
    """``counts`` must be stored."""
    discounts, table = [], counts.select("run", "n")
    for length in range(ORDER - 1, SHORT - 1, -1):
        of_counts = np.zeros(6)
        for n, times in table.where("n < 5").groupBy("n").count().collect():
            of_counts[n] = times
        discounts.insert(0, _discounts(of_counts))
        table = table.groupBy(F.col("run").bitwiseAND(F.lit(int(_tail(length)))).alias("run")).agg(F.count("*").alias("n"))
    short = table.toPandas()  # at most 64 ** SHORT rows
    return Model(build(short["run"].to_numpy(), short["n"].to_numpy()), discounts, counts)


def log_probability(levels: list[Level], key: np.ndarray) -> np.ndarray:
    """log10 of the probability of the last symbol of each run, given those before it."""
    out = np.zeros(len(key))
    open_ = np.arange(len(key))
    for length in range(len(levels), 0, -1):
        level, wanted = levels[length - 1], key[open_] & _tail(length)
        if not len(level.runs):
            continue
        at, found = _find(level.runs, wanted)
        out[open_[found]] += level.log_p[at[found]]
        open_, wanted = open_[~found], wanted[~found]
        if not len(open_):
            return out
        at, found = _find(level.contexts, wanted >> np.uint64(BITS))
        out[open_[found]] += level.log_weight[at[found]]
    out[open_] += np.log10(1 / 2**BITS)
    return out


def score_runs(blocks: DataFrame, model: Model) -> DataFrame:
    """The runs of each ``block`` and bucket with their log10 probabilities, ``log_p``."""
    shared = blocks.sparkSession.sparkContext.broadcast((model.levels, model.discounts))

    def answer(asked: pa.Table, counts: pa.Table) -> pa.Table:
        short, discounts = shared.value
        run, n = _add_up(counts["run"].to_numpy().astype(np.uint64), counts["n"].to_numpy())
        tables = [(run, n)]
        for length in range(ORDER - 1, SHORT, -1):
            tables.append(_shorter(tables[-1][0], length))
        levels = list(short)
        for (grams, n), discount in zip(reversed(tables), discounts, strict=True):
            levels.append(_next_level(levels, grams, n, discount))
        log_p = [_pack(log_probability(levels, _unpack_runs(x)).astype(np.float32)) for x in asked["runs"].to_pylist()]
        return pa.table({"block": asked["block"], "runs": asked["runs"], "log_p": pa.array(log_p, pa.binary())})

    return (blocks.select("bucket", "block", "runs").groupBy("bucket").cogroup(model.counts.groupBy("bucket"))
            .applyInArrow(answer, "block long, runs binary, log_p binary"))


def with_scores(docs: DataFrame, blocks: DataFrame, model: Model, added: str, compute: Callable) -> DataFrame:
    """``docs`` with the columns ``added`` (a DDL string) computed from each row's whole ``text`` and its bytes' scores.

    ``compute(bytes, offsets, scores)`` gets some texts at a time and returns one array per added column. An existing
    column of the same name is replaced. ``blocks`` are those of the same ``docs``, stored; ``docs`` must give their rows
    in the same order each time they are read.
    """
    new = T.StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in names])
    schema, place = T.StructType([*kept.schema.fields, *new.fields]), kept.columns.index("text")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, _, _ in _in_blocks(batches, place):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(rows)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                             names=["block", "rows"])

    def score(answers: pa.Table, texts: pa.Table) -> pa.Table:
        known = np.concatenate([np.empty(0, np.uint64), *map(_unpack_runs, answers["runs"].to_pylist())])
        log_p = np.concatenate([np.zeros(0, np.float32), *(_unpack(x, np.float32) for x in answers["log_p"].to_pylist())])
        order, out = np.argsort(known), []
        known, log_p = known[order], log_p[order]
        if not len(texts):
            raise RuntimeError(CHANGED)
        for rows in texts["rows"]:
            for part in pa.ipc.open_stream(rows.as_buffer()):
                for i, j, data, offsets in steps(part.column(place)):
                    each = pa.array(runs(data, offsets)).dictionary_encode()
                    wanted = each.dictionary.to_numpy()
                    at = np.searchsorted(known, wanted)
                    if len(wanted) and (at.max() >= len(known) or (known[at] != wanted).any()):
                        raise RuntimeError(CHANGED)
                    arrays = compute(data, offsets, log_p[at][each.indices.to_numpy()])
                    out.append(pa.table([*part.slice(i, j - i).columns, *map(pa.array, arrays)], names=schema.names))
        return pa.concat_tables(out)

    bound_batches(docs.sparkSession)
    texts = kept.mapInArrow(send, "block long, rows binary")
    n = max(blocks.select("block").distinct().count(), 1)  # so that a task's share doesn't grow with the corpus
    answers, texts = (x.repartition(n, "block").groupBy("block") for x in (score_runs(blocks, model), texts))
    return answers.cogroup(texts).applyInArrow(score, schema)
