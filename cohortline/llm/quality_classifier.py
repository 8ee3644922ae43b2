"""A quality classifier: a small convolutional network over the bytes of whole texts, in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over each chunk's bytes, their
strongest responses are kept (max-pooling), a hidden layer reads these, and the chunks' means make one probability.

- The network is trained on the driver from at most ``Settings.max_texts`` labelled texts and at most
  ``Settings.chunks_per_text`` chunks of each, spread over the text. Scoring reads every byte of every text.
- NULL and empty texts count as one blank chunk and get its score. Without any usable label all scores are 0.5.
- Labels that are NULL, or whose text is missing, are left out; repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.texts import aside, steps, with_columns
from cohortline.session import bound_batches
from cohortline.sources.tables import read_table

CHUNK = 512
STEP = 384
WIDTH = 6
STRIDE = 2
PLACES = (CHUNK - WIDTH) // STRIDE + 1

#: Scores from here on count as good.
THRESHOLD = 0.3


@dataclass(frozen=True)
class Settings:
    """Bounds of the training sample, and how the network learns."""

    max_texts: int = 6000
    chunks_per_text: int = 6
    filters: int = 24
    hidden: int = 16
    steps: int = 900
    batch: int = 64
    rate: float = 0.004
    seed: int = 11


def chunk_counts(lengths: np.ndarray) -> np.ndarray:
    """How many chunks cover a text of so many bytes."""
    return np.maximum(1, -(-(lengths - (CHUNK - STEP)) // STEP))


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of ``CHUNK`` bytes from each start, zero beyond the end of its text."""
    place = starts[:, None] + np.arange(CHUNK)
    out = data[np.minimum(place, len(data) - 1)] if len(data) else np.zeros(place.shape, np.uint8)
    out[place >= ends[:, None]] = 0
    return out


class Network:
    """Filters over bytes, max-pooling, one hidden layer, and the mean over a text's chunks."""

    def __init__(self, settings: Settings):
        rng = np.random.default_rng(settings.seed)
        f, h = settings.filters, settings.hidden
        self.weights = [
            rng.normal(0, 0.4, (WIDTH, 256, f)).astype(np.float32),
            rng.normal(0, (2 / f) ** 0.5, (f, h)).astype(np.float32), np.full(h, 0.1, np.float32),
            np.zeros(h, np.float32), np.zeros(1, np.float32)]

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, and where it was."""
        best = np.empty((len(chunks), self.weights[0].shape[2]), np.float32)
        where = np.empty(best.shape, np.int64)
        for i in range(0, len(chunks), 32):
            part = chunks[i:i + 32]
            out = self.weights[0][0][part[:, 0:PLACES * STRIDE:STRIDE]]
            for k in range(1, WIDTH):
                out += self.weights[0][k][part[:, k:k + PLACES * STRIDE:STRIDE]]
            at = out.argmax(1)
            where[i:i + 32] = at
            best[i:i + 32] = np.take_along_axis(out, at[:, None], 1)[:, 0]
        return best, where

    def strongest(self, chunks: np.ndarray) -> np.ndarray:
        best = np.empty((len(chunks), self.weights[0].shape[2]), np.float32)
        for i in range(0, len(chunks), 32):
            part = chunks[i:i + 32]
            out = self.weights[0][0][part[:, 0:PLACES * STRIDE:STRIDE]]
            for k in range(1, WIDTH):
                out += self.weights[0][k][part[:, k:k + PLACES * STRIDE:STRIDE]]
            best[i:i + 32] = out.max(1)
        return best

    def scores(self, chunks: np.ndarray, n_chunks: np.ndarray) -> np.ndarray:
        """The probability of each text, given all its chunks in order."""
        _, inner, inner_bias, outer, bias = self.weights
        hidden = np.maximum(self.strongest(chunks) @ inner + inner_bias, 0)
        first = np.concatenate([[0], np.cumsum(n_chunks)[:-1]])
        logit = (np.add.reduceat(hidden, first) / n_chunks[:, None]) @ outer + bias
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30).astype(np.float64)))

    def gradients(self, chunks: np.ndarray, n_chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        filters, inner, inner_bias, outer, bias = self.weights
        best, where = self.pooled(chunks)
        before = best @ inner + inner_bias
        hidden = np.maximum(before, 0)
        first = np.concatenate([[0], np.cumsum(n_chunks)[:-1]])
        mean = np.add.reduceat(hidden, first) / n_chunks[:, None]
        error = ((1 / (1 + np.exp(-np.clip(mean @ outer + bias, -30, 30))) - labels) / len(labels)).astype(np.float32)
        down = np.repeat(error / n_chunks, n_chunks)[:, None] * outer * (before > 0)
        to_best = (down @ inner.T).astype(np.float32)
        to_filters = np.zeros_like(filters)
        row, each = np.arange(len(chunks))[:, None], np.arange(filters.shape[2])
        for k in range(WIDTH):
            np.add.at(to_filters[k], (chunks[row, where * STRIDE + k], each), to_best)
        return [to_filters, best.T @ down, down.sum(0), mean.T @ error, error.sum(keepdims=True)]


def train(texts: list[np.ndarray], labels: np.ndarray, settings: Settings) -> Network:
    """Learn from texts given as rows of chunks, with Adam steps on the log loss."""
    network = Network(settings)
    if not texts:
        return network
    rng = np.random.default_rng(settings.seed)
    mean = [np.zeros_like(w) for w in network.weights]
    square = [np.zeros_like(w) for w in network.weights]
    order = np.empty(0, np.int64)
    for step in range(1, settings.steps + 1):
        if not len(order):
            order = rng.permutation(len(texts))
        chosen, order = order[:settings.batch], order[settings.batch:]
        gradients = network.gradients(np.concatenate([texts[j] for j in chosen]),
                                      np.array([len(texts[j]) for j in chosen]), labels[chosen])
        rate = settings.rate * (1 - step / (settings.steps + 1))
        for w, g, m, s in zip(network.weights, gradients, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8) + 0.001 * w)
    return network


def _samples(docs: DataFrame, chunks_per_text: int) -> DataFrame:
    """For each labelled text up to so many of its chunks, evenly spread from its first to its last."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in steps(batch.column(0)):
                out = []
                for a, b, n in zip(offsets[:-1], offsets[1:], chunk_counts(np.diff(offsets)), strict=True):
                    at = np.unique(np.linspace(0, n - 1, min(n, chunks_per_text)).round().astype(int))
                    out.append(cut(data, a + at * STEP, np.full(len(at), b)).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), batch.column(1).slice(i, j - i)],
                                                 names=["chunks", "label"])

    bound_batches(docs.sparkSession)
    return docs.mapInArrow(choose, "chunks binary, label double")


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Network:
    """Train on the rows of ``labels`` (``doc_id``, ``quality``) whose documents are in ``docs``."""
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
              .selectExpr("doc_id AS labelled", "CAST(quality AS DOUBLE) AS label")
              .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(settings.max_texts))
    labelled = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
                .select("text", "label"))
    rows = _samples(labelled, settings.chunks_per_text).toPandas()
    rows = rows.sort_values(["chunks", "label"])  # the same network whatever order the rows come in
    texts = [np.frombuffer(x, np.uint8).reshape(-1, CHUNK) for x in rows["chunks"]]
    return train(texts, rows["label"].to_numpy(np.float32), settings)


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        n = chunk_counts(np.diff(offsets))
        text = np.repeat(np.arange(len(n)), n)
        starts = offsets[text] + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STEP
        return [shared.value.scores(cut(data, starts, offsets[text + 1]), n)]

    return with_columns(docs, "text", "score double", compute)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: about one in five, by its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def classify_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality score from a network trained on those that aren't held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels")
    network = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, examples: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``THRESHOLD``, with their own columns.

    The network learns from the labelled rows of ``examples``, which should hold bad texts too, also where ``docs`` have
    been cleaned before.
    """
    network = fit(examples, labels.where(~held_out(F.col("doc_id"))))
    rows, columns = aside(docs)
    return score(rows, network).where(F.col("score") >= THRESHOLD).select(*columns)
