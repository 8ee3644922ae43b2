"""A hidden Markov language model: latent states emit a text's words, and Baum-Welch training finds the states.

Every word of the corpus has emissions of its own. Those of frequent words are part of the model that tasks hold. All
other words are dealt into classes: the model knows how often each state emits a class, and a Spark table, which grows
with the vocabulary, how each word's occurrences are spread over the states. Texts are joined with that table before
they are scored. Words that were never seen share what smoothing leaves to their class.

Each text's words are looked up once and stored as numbers. A pass of training computes the expected counts of each
task's texts from these, Spark adds them up, and the driver turns the sums into the next model. Likelihoods are exact
for texts of any length: the texts of a batch are laid end to end, cut into stretches whose transition products are
computed side by side, and these link the stretches up.

- NULL and empty texts consist of the end token.
- Repeated rows are scored alike, each for itself; in training each counts.
- Rows with a NULL ``doc_id`` are held out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.texts import find_words, per_text, steps
from cohortline.llm.vocabulary import count_words, find, most_frequent, rest_of_each
from cohortline.sources.scratch import Scratch
from cohortline.sources.tables import read_table

CLASSES = 256
PRIOR = 0.1
#: How much a word of a class is taken to spread over the states as its class does, relative to its own occurrences.
LIKE_ITS_CLASS = 0.25
#: Symbols whose expected counts a task sends in one row; a place among them fits in a byte.
BLOCK = 128
#: Occurrences of words in classes after which a task adds up and sends their expected counts.
MAX_WAITING = 2_000_000


@dataclass(frozen=True)
class Settings:
    states: int = 4
    passes: int = 6
    seed: int = 5


def class_of(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(CLASSES - 1)).astype(np.int64)


@dataclass
class Vocabulary:
    """Frequent words with their counts, and what the corpus holds in all.

    A symbol is a frequent word's place, a class, or the end token.
    """

    words: np.ndarray
    counts: np.ndarray
    symbol_share: np.ndarray  # of each symbol in all tokens
    class_weight: np.ndarray  # what a word's smoothed count in its class is divided by
    train_tokens: int
    distinct: int
    train_docs: int

    @property
    def end(self) -> int:
        return len(self.words) + CLASSES


def read_vocabulary(words: DataFrame, train_docs: int) -> Vocabulary:
    """From the word counts of the training texts. ``words`` must be stored."""
    frequent = most_frequent(words, [])
    known, n = frequent["part"], frequent["n"]
    rows = words.groupBy(F.col("part").bitwiseAND(F.lit(CLASSES - 1)).alias("class")).agg(
        F.sum("n").alias("n"), F.count("*").alias("distinct")).toPandas()
    in_class, types = np.zeros((2, CLASSES))
    in_class[rows["class"].to_numpy(int)], types[rows["class"].to_numpy(int)] = rows["n"], rows["distinct"]
    tokens, distinct = int(in_class.sum()) + train_docs, int(types.sum()) + (train_docs > 0)
    in_class -= np.bincount(class_of(known), n, CLASSES)
    types -= np.bincount(class_of(known), minlength=CLASSES)
    share = np.concatenate([n, in_class, [train_docs]]) + PRIOR
    return Vocabulary(known, n, share / share.sum(), in_class + PRIOR * (types + 1), tokens, distinct, train_docs)


def as_symbols(docs: DataFrame, vocabulary) -> DataFrame:
    """Each text's ``symbols`` (32-bit numbers) with its end token, and the ``rest`` of its words, those in classes.

    ``settled_known`` and ``settled_base`` sum up its frequent words and end token for the unigram score. ``vocabulary``
    is a broadcast :class:`Vocabulary`.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v: Vocabulary = vocabulary.value
        log_count = np.log10(np.append(v.counts, 0) + PRIOR)
        for batch in batches:
            for i, j, data, offsets in steps(batch.column(1)):
                found = find_words(data, offsets, fold_case=True)
                at, there = find(v.words, found.hashes)
                symbol = np.where(there, at, len(v.words) + class_of(found.hashes))
                first = found.first + np.arange(len(found.first))
                every = np.insert(symbol, found.first[1:], v.end).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(np.diff(first)),
                     pa.array(per_text(there, found.first) + (v.train_docs > 0)),
                     pa.array(per_text(np.where(there, log_count[at], 0), found.first) + np.log10(v.train_docs + PRIOR)),
                     pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer((4 * first).astype(np.int32)),
                                                                pa.py_buffer(every)]),
                     rest_of_each(found.hashes, ~there, found.first)],
                    names=["doc_id", "n_tokens", "settled_known", "settled_base", "symbols", "rest"])

    return docs.select("doc_id", "text").mapInArrow(
        look_up, "doc_id long, n_tokens long, settled_known long, settled_base double, symbols binary, rest array<long>")


def symbol_steps(symbols: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts as ``(first row, end row, symbols, where each text begins among them)``."""
    for i, j, data, offsets in steps(symbols):
        yield i, j, data.view(np.int32), offsets // 4


@dataclass
class Model:
    """Start and transition probabilities, and each state's emissions relative to the symbols' overall shares."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # by symbol and state


def first_model(vocabulary: Vocabulary, settings: Settings) -> Model:
    rng, k = np.random.default_rng(settings.seed), settings.states
    emit = rng.uniform(0.5, 1.5, (len(vocabulary.symbol_share), k))
    move = np.full((k, k), 0.05 / max(k - 1, 1))
    np.fill_diagonal(move, 0.95 if k > 1 else 1)
    return Model(np.full(k, 1 / k), move, emit / (vocabulary.symbol_share @ emit))


class Stretches:
    """Texts laid end to end, as rows of equal length that are worked through side by side.

    ``factors`` multiply the emissions of the symbols at the places ``at``, by state.
    """

    def __init__(self, model: Model, symbol: np.ndarray, first: np.ndarray, at: np.ndarray | None = None,
                 factors: np.ndarray | None = None):
        self.model, self.n = model, len(symbol)
        self.length = max(16, int(np.sqrt(self.n) / 2))
        self.rows = -(-self.n // self.length)
        k, size = len(model.start), self.rows * self.length
        weights = np.ones((size, k))
        weights[:self.n] = model.emit[symbol]
        if at is not None:
            weights[at] *= factors
        begins = np.zeros(size, bool)
        begins[first[:-1]] = True
        begins[self.n:] = True
        self.weights = np.ascontiguousarray(weights.reshape(self.rows, self.length, k).transpose(1, 2, 0))
        self.begins = [np.flatnonzero(new) for new in begins.reshape(self.rows, self.length).T]
        self.linked = self._link()

    def _step(self, state: np.ndarray, t: int) -> np.ndarray:
        """The weights of the states (first axis) at place ``t`` of each row (last axis), given those one place before."""
        out = (self.model.move.T @ state.reshape(len(state), -1)).reshape(state.shape)
        new = self.begins[t]
        if len(new):
            out[..., new] = np.multiply.outer(self.model.start, state[..., new].sum(0))
        out *= self.weights[t] if state.ndim == 2 else self.weights[t][:, None]
        return out

    def _link(self) -> np.ndarray:
        """Each row's product of transitions."""
        k = len(self.model.start)
        product = np.repeat(np.eye(k)[:, :, None], self.rows, 2)
        for t in range(self.length):
            product = self._step(product, t)
            if t % 16 == 15:
                product /= product.max((0, 1))
        return product.transpose(2, 1, 0)

    def forward(self) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities given the text so far, one place later than ``weights``; and each symbol's log10
        probability relative to its overall share."""
        before = np.empty((self.length + 1, len(self.model.start), self.rows))
        state = self.model.start
        for i, product in enumerate(self.linked):
            before[0, :, i] = state
            state = state @ product
            state = state / state.sum()
        scale = np.empty((self.length, self.rows))
        for t in range(self.length):
            out = self._step(before[t], t)
            scale[t] = out.sum(0)
            np.divide(out, scale[t], out=before[t + 1])
        return before, np.log10(scale).T.reshape(-1)[:self.n]

    def expected(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts and moves, and the probability of each state at each symbol."""
        before, _ = self.forward()
        model, k = self.model, len(self.model.start)
        after = np.empty((k, self.rows))
        state = np.ones(k)
        for i in range(self.rows - 1, -1, -1):
            after[:, i] = state
            state = self.linked[i] @ state
            state = state / state.sum()
        start, move, share = np.zeros(k), np.zeros((k, k)), np.empty((self.length, k, self.rows))
        for t in range(self.length - 1, -1, -1):
            np.multiply(before[t + 1], after, out=share[t])
            share[t] /= share[t].sum(0)
            ahead, new = self.weights[t] * after, self.begins[t]
            start += share[t][:, new[new * self.length + t < self.n]].sum(1)
            after = model.move @ ahead
            each = 1 / (before[t] * after).sum(0)
            if len(new):
                each[new] = 0
                after[:, new] = model.start @ ahead[:, new]
            move += before[t] @ (ahead * each).T
            after /= after.sum(0)
        return start, model.move * move, share.transpose(2, 0, 1).reshape(-1, k)[:self.n]


def in_blocks(block: np.ndarray, states: np.ndarray, names: list[str], symbols: np.ndarray | None = None,
              words: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each run of equal numbers in ``block``, with lists of its items and of their counts by state."""
    heads = np.flatnonzero(np.diff(block, prepend=block[:1] - 1))
    ends = pa.array(np.append(heads, len(block)).astype(np.int32))

    def lists(values: np.ndarray | None, kind: pa.DataType) -> pa.Array:
        return pa.nulls(len(heads), pa.list_(kind)) if values is None else pa.ListArray.from_arrays(ends, pa.array(values, kind))

    return pa.RecordBatch.from_arrays(
        [pa.array(block[heads].astype(np.int32)), lists(symbols, pa.int8()), lists(words, pa.int64()),
         *(lists(s.astype(np.float32), pa.float32()) for s in states.T)], names=["block", "symbols", "words", *names])


def counts_of_tasks(texts: DataFrame, vocabulary: Vocabulary, model: Model, with_rest: bool = False) -> DataFrame:
    """What :func:`expected_counts` adds up: each task's counts, in lists of single precision for blocks of items.

    Every task meets most symbols, so these lists are what a pass of training shuffles.
    """
    k, n, classes = len(model.start), len(model.emit), len(vocabulary.words)
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = [f"state{i}" for i in range(k)]

    def of_words(found: list[np.ndarray], shares: list[np.ndarray]) -> pa.RecordBatch:
        words, of = np.unique(np.concatenate(found), return_inverse=True)
        states = np.stack([np.bincount(of, s, len(words)) for s in np.concatenate(shares).T], 1)
        return in_blocks(words >> 53, states, names, words=words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n + k + 1, k))
        found, shares = [], []
        for batch in batches:
            for i, j, symbol, first in symbol_steps(batch.column(0)):
                start, move, share = Stretches(shared.value, symbol, first).expected()
                total[:n] += np.stack([np.bincount(symbol, s, n) for s in share.T], 1)
                total[n:] += np.concatenate([move, start[None]])
                if with_rest:
                    found.append(batch.column(1).slice(i, j - i).flatten().to_numpy().copy())
                    shares.append(share[(symbol >= classes) & (symbol < n - 1)])
                    if sum(map(len, found)) > MAX_WAITING:
                        yield of_words(found, shares)
                        found, shares = [], []
        if found:
            yield of_words(found, shares)
        used = np.flatnonzero(total.any(1))
        yield in_blocks(used // BLOCK, total[used], names, symbols=used % BLOCK)

    return texts.select("symbols", *["rest"] * with_rest).mapInArrow(count, ", ".join(
        ["block int, symbols array<tinyint>, words array<long>", *(f"{c} array<float>" for c in names)]))


def expected_counts(texts: DataFrame, vocabulary: Vocabulary, model: Model, with_rest: bool = False) -> DataFrame:
    """Baum-Welch's expected counts over all texts, by state (``state0`` and so on).

    An ``item`` is a symbol, then each state that is moved from, then the start. ``with_rest`` adds those of each word
    in a class, where ``item`` is the word.
    """
    names, at = [f"state{i}" for i in range(len(model.start))], F.col("at")
    item = F.coalesce(F.col("words")[at], F.col("block") * BLOCK + F.col("symbols")[at])
    return (counts_of_tasks(texts, vocabulary, model, with_rest).repartition("block")
            .select("*", F.posexplode("state0").alias("at", "value"))
            .select("block", F.col("words").isNotNull().alias("is_word"), item.alias("item"), *[F.col(c)[at].alias(c) for c in names])
            .groupBy("block", "is_word", "item").agg(*[F.sum(c).alias(c) for c in names]).drop("block"))


def next_model(counts: DataFrame, vocabulary: Vocabulary, k: int) -> Model:
    """From expected counts; those of words in classes are left out."""
    rows = counts.where(~F.col("is_word")).drop("is_word").toArrow()  # at most a row for each symbol and state
    share = vocabulary.symbol_share
    out = np.zeros((len(share) + k + 1, k))
    out[rows["item"].to_numpy()] = np.stack([rows[f"state{i}"].to_numpy() for i in range(k)], 1)
    emit, move, start = out[:-k - 1], out[-k - 1:-1] + PRIOR, out[-1] + PRIOR
    emit = (emit + share[:, None]) / (emit.sum(0) + 1)
    return Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / share[:, None])


def train(texts: DataFrame, vocabulary: Vocabulary, settings: Settings, scratch: Scratch) -> tuple[Model, DataFrame]:
    """The model, and every word in a class (``part``) with its frequency ``n`` and expected counts by state."""
    model = first_model(vocabulary, settings)
    for left in range(settings.passes - 1, -1, -1):
        counts = expected_counts(texts, vocabulary, model, with_rest=left == 0)
        counts = counts if left else scratch.keep(counts)
        model = next_model(counts, vocabulary, settings.states)
    names = [f"state{i}" for i in range(settings.states)]
    n = F.round(sum(F.col(c) for c in names)).cast("long")  # each occurrence is spread over the states
    return model, counts.where("is_word").select(F.col("item").alias("part"), n.alias("n"), *names)


def class_spread(words: DataFrame, vocabulary: Vocabulary, k: int) -> np.ndarray:
    """By class and state, the expected counts of the class's words relative to its weight."""
    rows = words.groupBy(F.col("part").bitwiseAND(F.lit(CLASSES - 1)).alias("class")).agg(
        *[F.sum(f"state{i}").alias(f"state{i}") for i in range(k)]).toPandas()
    out = np.zeros((CLASSES, k))
    out[rows["class"].to_numpy(int)] = rows.drop(columns="class").to_numpy()
    return out / vocabulary.class_weight[:, None]


def score(texts: DataFrame, words: DataFrame, vocabulary, model: Model) -> DataFrame:
    """Each document's token counts, its unigram score and its exact log10 probability under the model.

    ``texts`` come from :func:`as_symbols`, stored and with a unique ``row``; ``words`` from :func:`train`.
    """
    k, v = len(model.start), vocabulary.value
    shared = texts.sparkSession.sparkContext.broadcast((model, class_spread(words, v, k)))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v: Vocabulary = vocabulary.value
        model, spread = shared.value
        log_share = np.log10(v.symbol_share)
        for batch in batches:
            for i, j, symbol, first in symbol_steps(batch.column(4)):
                part = batch.slice(i, j - i)
                rest, seen = part.column(5).flatten().to_numpy(), part.column(6).flatten()
                known, once = np.unique(seen.field(0).to_numpy(), return_index=True)
                times, states = seen.field(1).to_numpy()[once], seen.field(2).flatten().to_numpy().reshape(-1, k)[once]
                at, there = find(known, rest)
                n, by_state = np.zeros(len(rest)), np.zeros((len(rest), k))
                n[there], by_state[there] = times[at[there]], states[at[there]]
                places = np.flatnonzero((symbol >= len(v.words)) & (symbol < v.end))
                label = symbol[places] - len(v.words)
                factors = (by_state / (n + PRIOR)[:, None] + LIKE_ITS_CLASS) / (spread[label] + LIKE_ITS_CLASS)
                _, logs = Stretches(model, symbol, first, places, factors).forward()
                logs += log_share[symbol]
                logs[places] += np.log10((n + PRIOR) / v.class_weight[label])
                base, in_text = np.zeros((2, len(symbol)))
                base[places], in_text[places] = np.log10(n + PRIOR), there
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1),
                     pa.array(part.column(2).to_numpy() + per_text(in_text, first).astype(np.int64)),
                     pa.array(part.column(3).to_numpy() + per_text(base, first)), pa.array(per_text(logs, first))],
                    names=["doc_id", "n_tokens", "n_known", "base", "score"])

    wanted = texts.select("row", F.explode(F.array_distinct("rest")).alias("part"))
    states = F.array(*[F.col(f"state{i}").cast("float") for i in range(k)]).alias("states")
    seen = (wanted.join(words.select("part", "n", states), "part").repartition("row")  # shuffled before lists add to them
            .groupBy("row").agg(F.collect_list(F.struct("part", "n", "states")).alias("seen")))
    rows = texts.join(seen, "row", "left").select(
        "doc_id", "n_tokens", "settled_known", "settled_base", "symbols", "rest", "seen")
    each = float(np.log10(v.train_tokens + PRIOR * (v.distinct + 1)))
    return rows.mapInArrow(finish, "doc_id long, n_tokens long, n_known long, base double, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(v.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * each).alias("base_score"), "score")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: about one in ten, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(True))


def train_and_score(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Train on the documents that aren't held out, and score all."""
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    learnt = docs.where(~held_out(F.col("doc_id")))
    vocabulary = read_vocabulary(scratch.keep(count_words(learnt)), learnt.count())
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = scratch.keep(as_symbols(docs, shared).withColumn("row", F.monotonically_increasing_id()))
    model, words = train(texts.where(~held_out(F.col("doc_id"))), vocabulary, settings, scratch)
    return score(texts, words, shared, model)


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of each of ``documents`` under a unigram and a hidden Markov model."""
    return train_and_score(read_table(spark, base_dir, "documents"))
