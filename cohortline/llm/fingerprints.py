"""Fingerprints of whole texts that stay alike when texts are edited.

Byte triplets, taken with gaps so that they depend on the text more than on its language, are hashed into buckets
and counted. The fingerprint holds, for each bucket, in which quartile of the text's counts it lies, and the text's
length on a logarithmic scale. Two fingerprints are compared by how far their quartiles and lengths differ.

- NULL and empty texts have the fingerprint of the empty text. Equal texts have equal fingerprints.
- Repeated rows are each fingerprinted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cohortline.sources.scratch import Scratch
from cohortline.sources.tables import read_table

BUCKETS = 512
#: The second and third byte of a triplet stand so far behind the first.
GAPS = (3, 8)
#: The difference, summed over buckets, that unrelated texts have on average; greater ones count the same.
UNRELATED = 1.25 * BUCKETS
#: What one step of length adds to the difference, and the most steps that count.
LENGTH_WEIGHT, LENGTH_STEPS = 4, 12

TABLES = np.random.RandomState(20).randint(0, BUCKETS, (3, 256)).astype(np.uint16)


@lru_cache(maxsize=4)  # a text is asked for as the next one, then as the row's own
def fingerprint(text: str | None) -> str:
    """The text's fingerprint in hexadecimal digits: length, then four buckets a byte."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for i in range(0, len(data) - GAPS[1], 1 << 20):
        part = data[i:i + (1 << 20) + GAPS[1]]
        n = len(part) - GAPS[1]
        counts += np.bincount(TABLES[0][part[:n]] ^ TABLES[1][part[GAPS[0]:GAPS[0] + n]] ^ TABLES[2][part[GAPS[1]:]],
                              minlength=BUCKETS)
    edges = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quartiles = (counts[:, None] > edges).sum(1).reshape(-1, 4) @ np.array([64, 16, 4, 1])
    length = min(255, int(np.log(len(data) + 1) / np.log(1.1)))
    return bytes([length, *quartiles.tolist()]).hex()


def likeness(one: str, other: str) -> float:
    """1 for equal fingerprints, 0 for those that differ as much as unrelated texts' do, or more."""
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8).astype(np.int64) for x in (one, other))
    shifts = np.array([6, 4, 2, 0])
    apart = np.abs((a[1:, None] >> shifts & 3) - (b[1:, None] >> shifts & 3)).sum()
    return max(0.0, 1 - (apart + LENGTH_WEIGHT * min(abs(int(a[0] - b[0])), LENGTH_STEPS)) / UNRELATED)


def with_next(docs: DataFrame, compute: Callable[[str, str], tuple], added: str) -> DataFrame:
    """``doc_id`` and ``compute(text, next text)`` for every row, where the next row has the next smaller ``doc_id``.

    Rows without an id come last; the first row follows the last. Texts are dealt out by ranges of ids, so each
    task sees its rows in order. Only the rows at the edges of ranges have their neighbour elsewhere; they are
    matched in a second, small step.
    """
    names = [x.split()[0] for x in added.split(", ")]
    schema = f"doc_id long, {added}, edge int, text string"

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(["doc_id", *names, "edge", "text"], r, strict=True)) for r in found],
                                          schema=target)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, blank = None, (None,) * len(names)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True):
                    if last is None:
                        found.append((doc_id, *blank, 0, text or ""))
                    else:
                        found.append((last[0], *compute(last[1], text or ""), None, None))
                    last = (doc_id, text or "")
                yield rows(found)
        if last is not None:
            yield rows([(last[0], *blank, 1, last[1])])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield rows([(doc_id, *compute(text, following), None, None)])

    target = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
    order = [F.desc_nulls_last("doc_id"), F.asc("text")]
    done = Scratch(docs.sparkSession).keep(
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(F.desc_nulls_last("doc_id"))
        .sortWithinPartitions(*order).mapInArrow(walk, schema))
    along = Window.orderBy(F.desc_nulls_last("doc_id"), "edge")  # two rows for each range
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = (done.where("edge IS NOT NULL")
             .select("doc_id", "text", "edge", F.coalesce(F.lead("text").over(along), F.first("text").over(whole)).alias("next"))
             .where("edge = 1").select("doc_id", "text", "next").mapInArrow(finish, schema))
    return done.where("edge IS NULL").union(edges).select("doc_id", *names)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of the text that follows."""
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each text's fingerprint, that of its edited text, and how alike it is to this and to the next text's."""
    def compute(text: str, following: str) -> tuple:
        changed = edited(text, following)
        own, other = fingerprint(text), fingerprint(changed)
        return (len(text), hashlib.sha256(changed.encode()).hexdigest(), own, other, likeness(own, other),
                likeness(own, fingerprint(following)))

    return with_next(docs, compute, "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                    "near_edited double, near_next double")


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprints of ``documents``, with how well each recognises its edited text."""
    return compare_with_edits(read_table(spark, base_dir, "documents"))
