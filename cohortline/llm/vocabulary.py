"""Counts of words or other parts of texts over a corpus, and sums over each document's parts.

A vocabulary grows with the corpus. So only its most frequent entries, up to a fixed number, are shipped to the
tasks, where they settle most of every text. The rest of each document's parts, none of them frequent, are joined
with the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.texts import Counts, find_words, steps

#: The most entries that are shipped to the tasks.
MAX_FREQUENT = 1 << 18
#: A task reports its counts whenever it has met so many distinct parts.
MAX_DISTINCT = 3_000_000


def most_frequent(vocabulary: DataFrame, columns: list[str], limit: int = MAX_FREQUENT) -> dict[str, np.ndarray]:
    """Entries with a large ``n``, at most ``limit``, in the order of ``part``, as arrays.

    They are those above some frequency, so that no more than these are ever sent to the driver.
    """
    size = F.floor(8 * F.log2("n")).cast("int")
    sizes = vocabulary.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
    fitting = sizes["size"][sizes["count"].cumsum() <= limit]  # a few hundred sizes at most
    least = int(fitting.min()) if len(fitting) else 2**31 - 1
    rows = vocabulary.where(size >= least).select("part", "n", *columns).toArrow().to_pandas()
    rows = rows.iloc[np.argsort(rows["part"].to_numpy(np.int64).view(np.uint64))]
    return {"part": rows["part"].to_numpy(np.int64).view(np.uint64), "n": rows["n"].to_numpy(np.int64)} \
        | {c: rows[c].to_numpy() for c in columns}


def find(parts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted part is among the sorted ``parts``, and whether it is there."""
    if not len(parts):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(parts, wanted), len(parts) - 1)
    return at, parts[at] == wanted


def rest_of_each(parts: np.ndarray, left: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """The parts that are ``left`` over in each text, for :func:`add_rest`."""
    ends = np.concatenate([[0], np.cumsum(left)])[first]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(parts[left].view(np.int64)))


def add_rest(rows: DataFrame, vocabulary: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """``rows`` with each of ``sums``, an expression on the vocabulary's columns, summed over the parts in ``rest``.

    ``rows`` must be stored and have a unique ``row``. The vocabulary's columns are NULL for unknown parts.
    """
    rest = rows.select("row", F.explode("rest").alias("wanted"))
    totals = (rest.join(vocabulary, rest.wanted == vocabulary.part, "left").groupBy("row")
              .agg(*[F.sum(value).alias(name) for name, value in sums.items()]))
    return rows.drop("rest").join(totals, "row", "left").drop("row").fillna(0, list(sums))


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct word (``part``), in lower case, with its frequency ``n`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts()
        for batch in batches:
            for _, _, data, offsets in steps(batch.column(0)):
                counts.add(find_words(data, offsets, fold_case=True).hashes)
                if counts.size > MAX_DISTINCT:
                    yield table(*counts.result())
                    counts = Counts()
        yield table(*counts.result())

    def table(words: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["part", "n"])

    return docs.select("text").mapInArrow(count, "part long, n long").groupBy("part").agg(F.sum("n").alias("n"))
