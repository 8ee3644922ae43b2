"""Byte-level BPE encoding and decoding of whole texts, where each distinct word of the corpus is encoded once.

Texts are cut into words, parts that the tokenizer never joins, in blocks of some megabytes. A block is a list of
its distinct words and, for each document, the places of its words in that list. The lists are dealt out by word to
be encoded, so that a word meets its copies from all other blocks and none is encoded twice. The ids then return to
their block, where each document is put together by its places. Decoding looks ids up in the table of token bytes.

- NULL and empty texts have no ids. NULL ids are decoded to NULL.
- Repeated rows are encoded alike, each for itself; a NULL ``doc_id`` is kept.
- Special tokens are not known here: their strings are plain text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.llm.texts import steps
from cohortline.llm.token_counts import pre_tokens
from cohortline.llm.tokens import WORDS
from cohortline.sources.tables import read_table

#: Bytes of text in a block, unless a single text is longer.
BLOCK_BYTES = 16_000_000
#: Words are dealt out by so many values of their hash, a power of two. More spread a larger cluster's work.
BUCKETS = 512
#: So many encoded words are remembered at a time, and ids written at a time.
MAX_WORDS, STEP_IDS = 1_000_000, 2_000_000

#: Words are cut before a space, unless a blank or what may begin a non-ASCII one follows.
_JOINING = np.zeros(256, bool)
_JOINING[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_GAP = b"\xff"  # stands in no UTF-8 text
_LAST = np.uint32(1 << 31)  # marks the last id of a word

_BLOCKS = "block long, bucket int, payload binary, doc_ids array<long>, sizes array<long>"


def read_ranks(path: str) -> dict[bytes, int]:
    """The bytes of each token and its id, from a file with a base64 token and its rank in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def default_ranks() -> str:
    """The path of the default ranks, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, with bytes of equal weight side by side."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      names=["block", "bucket", "payload", "doc_ids", "sizes"])


def _cut(want_words: bool):
    """Gives the rows of each block that hold its words, one for each bucket, or the one that holds its documents."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in steps(batch.column(1), BLOCK_BYTES):
                found, starts, ends, first = pre_tokens(data, offsets, _JOINING)
                words, at, places = np.unique(found, return_index=True, return_inverse=True)
                ids, sizes = batch.column(0).slice(i, j - i).to_pylist(), np.diff(first).tolist()
                payload = _pack(places)
                name = hashlib.blake2b(repr((ids, sizes)).encode() + payload, digest_size=8).digest()
                block = int.from_bytes(name, "little", signed=True)
                if not want_words:
                    yield _rows([(block, BUCKETS, payload, ids, sizes)])
                    continue
                lowest = np.arange(BUCKETS, dtype=np.uint64) * np.uint64(2**64 // BUCKETS)
                raw, edges = data.tobytes(), [*np.searchsorted(words, lowest).tolist(), len(words)]
                starts, ends = starts[at].tolist(), ends[at].tolist()
                yield _rows([(block, k, zstandard.compress(_GAP.join(
                    [raw[starts[w]:ends[w]] for w in range(edges[k], edges[k + 1])]), 1), None, None)
                    for k in range(BUCKETS) if edges[k] < edges[k + 1]])

    return walk


def _splitter(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def _join_ids(block: list[np.ndarray], doc_ids: list, sizes: list[int], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The documents of a block, whose encoded words are given in order."""
    ids = np.concatenate([*block, np.empty(0, np.uint32)])
    last = np.flatnonzero(ids & _LAST)
    ids, first = (ids & ~_LAST).astype(np.int32), np.concatenate([[0], last + 1])
    if len(last) != (places.max() + 1 if len(places) else 0):
        raise RuntimeError("the documents changed while they were read")
    length = np.diff(first)[places]
    ends = np.concatenate([[0], np.cumsum(length)])
    words = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    i = 0
    while i < len(sizes):
        j = max(i + 1, int(np.searchsorted(ends[words], ends[words[i]] + STEP_IDS, "right")) - 1)
        a, b = words[i], words[j]
        at = np.repeat(first[places[a:b]] - ends[a:b], length[a:b]) + np.arange(ends[a], ends[b])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids[i:j], pa.int64()),
             pa.ListArray.from_arrays(pa.array((ends[words[i:j + 1]] - ends[a]).astype(np.int32)), pa.array(ids[at]))],
            names=["doc_id", "ids"])
        i = j


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids`` of each row's whole ``text``, as the tokenizer's own library gives them."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known, current = _splitter(shared.value), {}, None
        for batch in batches:
            for block, bucket, payload in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
                if bucket != current or len(known) > MAX_WORDS:
                    known, current = {}, bucket
                found = []
                for word in zstandard.decompress(payload).split(_GAP):
                    ids = known.get(word)
                    if ids is None:
                        ids = np.array(encoding.encode_ordinary(word.decode()), np.uint32)
                        ids[-1] |= _LAST
                        ids = known[word] = ids.tobytes()
                    found.append(ids)
                yield _rows([(block, bucket, _pack(np.frombuffer(b"".join(found), np.uint32)), None, None)])

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, words = None, -1, []
        for batch in batches:
            for block, bucket, payload, doc_ids, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block != current:
                    current, done, words = block, -1, []
                if doc_ids is not None:
                    yield from _join_ids(words, doc_ids, sizes, _unpack(payload))
                elif bucket != done:  # blocks that are wholly alike share their words
                    words.append(_unpack(payload))
                    done = bucket

    words = (docs.mapInArrow(_cut(True), _BLOCKS).repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(encode_words, _BLOCKS))
    return (docs.mapInArrow(_cut(False), _BLOCKS).union(words).repartition("block")
            .sortWithinPartitions("block", "bucket").mapInArrow(reassemble, "doc_id long, ids array<int>"))


def decode(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``rows`` with the bytes that their ``ids`` stand for, as ``decoded``. An id of no token fails the job."""
    tokens: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared, place = rows.sparkSession.sparkContext.broadcast(tokens), rows.columns.index("ids")

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            column = batch.column(place)
            found = table.take(column.flatten())
            if found.null_count:
                raise ValueError("ids without a token")
            first = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])
            edges = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1, found.offset * 8)[first]
            decoded = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(column), [None, pa.py_buffer(edges.tobytes()), found.buffers()[2]])
            decoded = pc.if_else(column.is_valid(), decoded.cast(pa.binary()), None)
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    return rows.mapInArrow(look_up, T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())]))


def encode_and_decode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the ids of each of ``documents``, and of the bytes that these ids are decoded to."""
    ranks = read_ranks(default_ranks())
    rows = decode(encode(read_table(spark, base_dir, "documents"), ranks), ranks)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
