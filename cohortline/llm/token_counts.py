"""Token counts of whole texts, without their ids.

Texts are cut into pre-tokens, parts that the tokenizer never joins. Each distinct pre-token of the corpus is encoded
once, and a text's count is the sum over its pre-tokens.

- NULL and empty texts have no tokens.
- Repeated rows are counted alike, each for itself.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.texts import Counts, hash_spans, per_text, steps
from cohortline.llm.tokens import default_tokenizer, encoder, read_tokenizer
from cohortline.llm.vocabulary import MAX_DISTINCT, add_rest, find, most_frequent, rest_of_each
from cohortline.sources.scratch import Scratch
from cohortline.sources.tables import read_table

#: Documents of more tokens are marked.
TOKEN_LIMIT = 1024


def joining_bytes(definition: str) -> np.ndarray:
    """Bytes that a pre-token is not cut before: blanks, what may begin a non-ASCII blank, and special strings."""
    table = np.zeros(256, bool)
    table[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
    for token in json.loads(definition).get("added_tokens", []):
        table[token["content"].encode()[0]] = True
    return table


def pre_tokens(data: np.ndarray, offsets: np.ndarray, joining: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, start and end of each pre-token, and the first of each text. Each begins with its space, if it has one."""
    begins = np.zeros(len(data) + 1, bool)
    begins[:-2] = (data[:-1] == 0x20) & ~joining[data[1:]] if len(data) else False
    begins[offsets[1:] - 1] = False  # a text's last byte
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    return hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    return pa.array([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())


def count_pieces(docs: DataFrame, definition: str) -> DataFrame:
    """Every distinct pre-token (``part``) of the corpus with its frequency ``n`` and its number of ``tokens``."""
    joining = joining_bytes(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            parts, n = counts.result()
            where = np.argsort(np.concatenate(hashes)) if hashes else np.empty(0, np.int64)
            text = pa.concat_arrays([pa.array([], pa.binary()), *texts]).take(pa.array(where))
            return pa.RecordBatch.from_arrays([pa.array(parts.view(np.int64)), pa.array(n), text], names=["part", "n", "bytes"])

        counts, hashes, texts, known = Counts(), [], [], np.empty(0, np.uint64)
        for batch in batches:
            for _, _, data, offsets in steps(batch.column(0)):
                found, starts, ends, _ = pre_tokens(data, offsets, joining)
                counts.add(found)
                distinct, at = np.unique(found, return_index=True)
                new = ~find(known, distinct)[1]
                hashes.append(distinct[new])
                texts.append(_slices(data, starts[at[new]], ends[at[new]]))
                known = np.sort(np.concatenate([known, distinct[new]]))
                if len(known) > MAX_DISTINCT:
                    yield result()
                    counts, hashes, texts, known = Counts(), [], [], np.empty(0, np.uint64)
        yield result()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                ids = map(encoder(shared.value).encode_part, pc.cast(part.column(2), pa.string()).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array([len(x) // 4 for x in ids], pa.int32())],
                                                 names=["part", "n", "tokens"])

    distinct = (docs.select("text").mapInArrow(collect, "part long, n long, bytes binary")
                .groupBy("part", "bytes").agg(F.sum("n").alias("n")).select("part", "n", "bytes"))
    return distinct.mapInArrow(encode, "part long, n long, tokens int")


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each row's whole text."""
    definition = read_tokenizer(tokenizer)
    joining, scratch = joining_bytes(definition), Scratch(docs.sparkSession)
    pieces = scratch.keep(count_pieces(docs, definition))
    frequent = docs.sparkSession.sparkContext.broadcast(most_frequent(pieces, ["tokens"]))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            for i, j, data, offsets in steps(batch.column(1)):
                found, _, _, first = pre_tokens(data, offsets, joining)
                at, there = find(known["part"], found)
                tokens = np.where(there, known["tokens"][at], 0) if len(known["part"]) else np.zeros(len(found), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(np.diff(offsets)),
                     pa.array(per_text(tokens.astype(np.int64), first)), rest_of_each(found, ~there, first)],
                    names=["doc_id", "n_bytes", "settled", "rest"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        settle, "doc_id long, n_bytes long, settled long, rest array<long>")
    rows = scratch.keep(rows.withColumn("row", F.monotonically_increasing_id()))
    return add_rest(rows, pieces, {"more": F.col("tokens")}).select(
        "doc_id", "n_bytes", (F.col("settled") + F.col("more")).alias("n_tokens"))


def count_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The size of each of ``documents`` in bytes and in tokens of the default tokenizer."""
    return count_tokens(read_table(spark, base_dir, "documents"), default_tokenizer()).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)
