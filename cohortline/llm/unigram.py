"""SentencePiece encoding and decoding: the best-scoring way to cut a text into a model's pieces.

The pieces are held in a double-array trie over their bytes, which finds all pieces that begin at a place in one
walk. Viterbi's recursion then takes the cut with the largest sum of log scores. Characters that no piece holds
become the pieces of their UTF-8 bytes.

The scores of a unigram model are log probabilities. A vocabulary made by merging has only merge ranks, so its pieces'
probabilities are estimated from the corpus first: Spark counts the distinct words, each is cut once in the best way,
and the pieces' counts, added up over all tasks, give the scores for the next pass. Spaces are written as a marker that begins the word after them, and turn
into spaces again in decoding.

- NULL and empty texts have no ids, and count for nothing in estimating scores.
- Repeated rows are encoded alike, each for itself.
- A text that holds the marker character itself is encoded, but the marker comes back as a space.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cohortline.sources.scratch import Scratch
from cohortline.sources.tables import read_table

MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: What an unknown character scores below the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Added to each piece's count, so that pieces that the corpus lacks have a score too.
PRIOR = 0.1
#: Longer words, in bytes, are cut one by one.
LONG_WORD = 64
#: Words that are cut side by side.
SIDE_BY_SIDE = 4096
#: Bytes of the character that begins with each byte.
CHARACTER = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])


def build_trie(pieces: dict[bytes, int]) -> tuple[array, array, array]:
    """A double-array trie: from state s, byte c leads to base[s] + c + 1 if check has s there. ``value`` has the
    piece that ends at a state, or -1."""
    base, check, value = array("i", [0]), array("i", [-1]), array("i", [-1])
    children: dict[bytes, list[int]] = defaultdict(list)
    for piece in sorted({p[:i] for p in pieces for i in range(1, len(p) + 1)}):
        children[piece[:-1]].append(piece[-1])

    tried, waiting = defaultdict(int), [(b"", 0)]  # by number of children, where the search stopped last
    while waiting:
        prefix, state = waiting.pop()
        value[state] = pieces.get(prefix, -1)
        if not (next_bytes := children.get(prefix)):
            continue
        at = tried[len(next_bytes)]
        while True:
            if (missing := at + 258 - len(check)) > 0:
                base.extend([0] * missing)
                check.extend([-1] * missing)
                value.extend([-1] * missing)
            if all(check[at + c + 1] < 0 for c in next_bytes):
                break
            at += 1
        base[state] = tried[len(next_bytes)] = at
        for c in next_bytes:
            check[at + c + 1] = state
            waiting.append((prefix + bytes([c]), at + c + 1))
    return base, check, value


class Model:
    """Encodes and decodes texts. Words met before are looked up."""

    MAX_WORDS = 600_000

    def __init__(self, definition: bytes, scores: list[float] | None = None):
        """``scores`` replace those in the model's file."""
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(definition)
        spec = proto.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("only models that leave texts as they are, but for a space before them, are supported")
        usable = {p.piece.encode(): i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.trie = build_trie(usable)
        self.usable = sorted(usable.values())
        self.set_scores(scores or [p.score for p in proto.pieces])
        self.byte_ids = [0] * 256
        self.texts = [p.piece.encode() if p.type in (NORMAL, USER_DEFINED) else b"" for p in proto.pieces]
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.texts[i] = bytes([int(p.piece[3:5], 16)])
        self.split = not any(MARK in p.piece.lstrip(MARK) for p in proto.pieces)  # no piece runs on into a next word
        self.known: dict[str, bytes] = {}

    def set_scores(self, scores: list[float]) -> None:
        self.scores, self.score_array = scores, np.array(scores)
        self.unknown = min((scores[i] for i in self.usable), default=0.0) - UNKNOWN_PENALTY

    def cut(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The ids of marked words, some words at a time: which ones, their ids end to end, and how many each has."""
        lengths = np.array([len(w) for w in words], np.int64)
        order = np.argsort(lengths, kind="stable")
        short = int(np.searchsorted(lengths[order], LONG_WORD, "right"))
        single = [order[short:]]
        for a in range(0, short, SIDE_BY_SIDE):
            some = order[a:min(a + SIDE_BY_SIDE, short)]
            ids, counts = self._cut_short(b"".join([words[i] for i in some]), lengths[some])
            strange = np.zeros(len(some), bool)  # with characters that no piece holds
            strange[np.repeat(np.arange(len(some)), counts)[ids < 0]] = True
            single.append(some[strange])
            yield some[~strange], ids[np.repeat(~strange, counts)], counts[~strange]
        for i in np.concatenate(single):
            ids = np.frombuffer(self.best(words[i].decode()), "<i4")
            yield np.array([i]), ids, np.array([len(ids)])

    def count_pieces(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        """How often each piece occurs in the best cuts of marked words that occur so many ``times``."""
        total = np.zeros(len(self.scores))
        for which, ids, counts in self.cut(words):
            np.add.at(total, ids, np.repeat(times[which], counts))
        return total

    def _cut_short(self, joined: bytes, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The recursion of :meth:`best` for many words side by side: place by place, all words walk the trie.

        Returns their ids end to end, -1 for an unknown character, and how many each word has.
        """
        base, check, value = [np.frombuffer(part, np.int32) for part in self.trie]
        scores = self.score_array
        n, longest = len(length), int(length.max(initial=0))
        data = np.zeros((n, longest), np.uint8)
        data[np.arange(longest) < length[:, None]] = np.frombuffer(joined, np.uint8)
        score = np.full((n, longest + 1), -np.inf)
        score[:, 0] = 0
        start, piece = np.zeros((2, n, longest + 1), np.int32)

        def reach(row: np.ndarray, at: int, end: np.ndarray, found: np.ndarray, gain: np.ndarray) -> None:
            new = score[row, at] + gain
            better = new > score[row, end]
            row, end = row[better], end[better]
            score[row, end], start[row, end], piece[row, end] = new[better], at, found[better]

        for at in range(longest):
            begun = np.flatnonzero((score[:, at] > -np.inf) & (length > at))
            after, single = at + CHARACTER[data[:, at]], np.zeros(n, bool)
            row, state = begun, np.zeros(len(begun), np.int32)
            for end in range(at + 1, longest + 1):
                inside = length[row] >= end
                row, state = row[inside], state[inside]
                to = base[state] + data[row, end - 1] + 1
                there = check[to] == state
                row, state = row[there], to[there]
                if not len(row):
                    break
                hit = value[state] >= 0
                ending, found = row[hit], value[state[hit]]
                single[ending[after[ending] == end]] = True
                reach(ending, at, np.full(len(ending), end), found, scores[found])
            lone = begun[~single[begun]]
            reach(lone, at, after[lone], np.full(len(lone), -1), np.full(len(lone), self.unknown))
        row, end, rows, ids = np.arange(n), length, [], []
        while len(row):
            rows.append(row)
            ids.append(piece[row, end])
            end = start[row, end]
            row, end = row[end > 0], end[end > 0]
        rows, ids = np.concatenate(rows[::-1]), np.concatenate(ids[::-1])  # the last pieces were found first
        return ids[np.argsort(rows, kind="stable")].astype("<i4"), np.bincount(rows, minlength=n)

    def best(self, word: str) -> bytes:
        """The ids of a marked word, by Viterbi's recursion, as little-endian 32-bit numbers."""
        data = word.encode()
        n, (base, check, value), scores = len(data), self.trie, self.scores
        score: list[float | None] = [None] * (n + 1)
        score[0], start, piece = 0.0, [0] * (n + 1), [-1] * (n + 1)
        at = 0
        while at < n:
            lead, so_far, state, end = data[at], score[at], 0, at
            step = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            single = False
            while end < n:
                to = base[state] + data[end] + 1
                if check[to] != state:
                    break
                state, end = to, end + 1
                if (found := value[state]) >= 0:
                    single |= end == at + step
                    total = so_far + scores[found]
                    if score[end] is None or total > score[end]:
                        score[end], start[end], piece[end] = total, at, found
            if not single:
                end, total = at + step, so_far + self.unknown
                if score[end] is None or total > score[end]:
                    score[end], start[end], piece[end] = total, at, -1
            at += step
        ids: list[int] = []
        while n:
            ids += [piece[n]] if piece[n] >= 0 else [self.byte_ids[b] for b in reversed(data[start[n]:n])]
            n = start[n]
        return array("i", reversed(ids)).tobytes()

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Words not met before are cut together."""
        marked = [MARK + t.replace(" ", MARK) if t else "" for t in texts]
        parts = [WORD.findall(m) if self.split else [m] if m else [] for m in marked]
        if len(self.known) >= self.MAX_WORDS:
            self.known.clear()
        known = self.known
        new = list({word for words in parts for word in words if word not in known})
        for which, ids, counts in self.cut([word.encode() for word in new]):
            data, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
            for i, a, b in zip(which.tolist(), [0, *ends], ends):
                known[new[i]] = data[a:b]
        out = [b"".join(map(known.__getitem__, words)) for words in parts]
        for word in new:
            if len(word) >= 100:
                del known[word]
        return out

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace").replace(MARK, " ")
        return text[1:]


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def estimate_scores(docs: DataFrame, definition: bytes, passes: int = 2) -> list[float]:
    """Log probabilities of a model's pieces, from the best cuts of all words of ``docs``.

    The first pass takes a piece to be the rarer the later it stands in the file. Each pass cuts every distinct word
    once; a count for each piece comes to the driver.
    """
    model, spark = Model(definition), docs.sparkSession
    marked = F.concat(F.lit(MARK), F.replace("text", F.lit(" "), F.lit(MARK)))
    parts = F.regexp_extract_all(marked, F.lit(f"({MARK}+[^{MARK}]*)"), F.lit(1)) if model.split else F.array(marked)
    scores = [-float(np.log(i + 1)) for i in range(len(model.scores))]
    with Scratch(spark) as scratch:
        words = scratch.keep(docs.where("text <> ''").select(F.explode(parts).alias("word"))
                             .groupBy("word").agg(F.count("*").alias("n")))
        for _ in range(passes):
            model.set_scores(scores)
            shared = spark.sparkContext.broadcast(model)

            def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                own, total = shared.value, 0
                for batch in batches:
                    total = total + own.count_pieces(batch.column(0).cast(pa.binary()).to_pylist(),
                                                     batch.column(1).to_numpy())
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.atleast_1d(total)[used], pa.float64())],
                                                 names=["piece", "n"])

            rows = words.mapInArrow(count, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
            counts = np.full(len(scores), PRIOR)
            counts[rows["piece"].to_numpy(int)] += rows["n"].to_numpy()
            scores = np.log(counts / counts.sum()).tolist()
    return scores


def encode(docs: DataFrame, definition: bytes, scores: list[float] | None = None) -> DataFrame:
    """``doc_id``, the ``ids`` of the whole text, and ``restored``: whether they decode to the same text.

    Pieces have the scores in the model's file unless others are given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Model(definition, scores))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = [np.frombuffer(i, "<i4") for i in own.encode_all(texts)]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                     pa.array([own.decode(x) == t for x, t in zip(ids, texts, strict=True)])],
                    names=["doc_id", "ids", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        apply, "doc_id long, ids array<int>, restored boolean")


def decode(encoded: DataFrame, definition: bytes) -> DataFrame:
    """``doc_id`` and the ``text`` that its ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(Model(definition))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            texts = [own.decode(np.array(ids or [], np.int64)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(apply, "doc_id long, text string")


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``documents`` as pieces of the vocabulary in the folder that the environment variable TOKENIZER_DIR names.

    The pieces' scores are estimated from all ``documents``, as the file holds merge ranks.
    """
    definition = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, base_dir, "documents")
    return encode(docs, definition, estimate_scores(docs, definition)).withColumn("n_tokens", F.size("ids"))
