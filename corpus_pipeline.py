"""Prepare a corpus for training: reject junk, keep one of each group of near duplicates, and pack the rest.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table that the next one reads. All but the last return
documents with their own columns; the last returns where each piece of a document lies in the packed sequences.

- NULL and empty texts are rejected by the rules, as are all of fewer than 50 words.
- Repeated rows are near duplicates of each other: one stays. A NULL ``doc_id`` is kept like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.llm import jaccard_join, packing, quality_classifier, quality_rules
from cohortline.llm.tokens import default_tokenizer
from cohortline.sources.scratch import Scratch
from cohortline.sources.tables import read_table


def reject_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.drop_rejected(docs)


def reject_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # What the rules kept holds hardly any bad text to learn from, so the network is trained on the whole table.
    return quality_classifier.drop_low_quality(docs, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", reject_by_rules),
    ("quality classifier", reject_by_classifier),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table on, each written before the next reads it."""
    docs, tables = read_table(spark, sf_dir, "documents"), Scratch(spark)
    for _, stage in STAGES:
        docs = tables.keep(stage(spark, docs, sf_dir))
    return docs
