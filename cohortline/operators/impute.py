"""Predicting demographic labels that an extract leaves empty.

A multinomial naive Bayes model per demographic category: a user's features are
the scores of their newest extract row outside that category; the classes are
the category's subcategories in the dictionary; training examples are the
known labels in the demographic state. A user's scores stay together in one
row, so that neither training nor scoring exchanges a row for each of them. The
size of the model is fixed by the dictionary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.sqltext import ident
from cohortline.operators.classify import value_columns
from cohortline.operators.common import rows_at_group_max
from cohortline.operators.state import file_rank
from cohortline.sources.store import cut_lineage


@dataclass(frozen=True)
class ModelSpace:
    """Classes and feature variables of the model, from the dictionary."""

    categories: list[str]
    classes: list[tuple[str, str]]
    variables: list[tuple[str, str]]

    @staticmethod
    def build(dictionary: DataFrame, coded: DataFrame, prefix: str = "D") -> "ModelSpace":
        columns = set(value_columns(coded))
        rows = dictionary.where(F.col("variable").isin(sorted(columns)) | F.col("variable").startswith(prefix)) \
            .select("variable", "category", "subcategory").collect()
        classes = sorted({(r.category, r.subcategory) for r in rows if r.variable.startswith(prefix)})
        variables = sorted({(r.variable, r.category) for r in rows if r.variable in columns})
        return ModelSpace(sorted({c for c, _ in classes}), classes, variables)


def newest_features(coded: DataFrame, space: ModelSpace) -> DataFrame:
    """``(user_id, scores)``: one row per user with the scores of their newest extract file, averaged over the user's
    rows in that file. ``scores`` is in the order of the space's variables, NULL where there is none."""
    rows = coded.where(F.col("user_id").isNotNull()).withColumn("_file", file_rank())
    means = [F.avg(ident(v)) for v, _ in space.variables]
    scores = F.array(*means) if means else F.array().cast("array<double>")
    return rows_at_group_max(rows, ["user_id"], "_file").groupBy("user_id").agg(scores.alias("scores"))


def _log(x: float) -> float | None:
    return math.log(x) if x > 0 else None


def train(features: DataFrame, known: DataFrame, space: ModelSpace, alpha: float = 1.0) -> DataFrame:
    """The model with add-``alpha`` smoothing: per category, ``own``, the positions of its variables, and ``classes``,
    each with its ``subcategory``, ``log_prior`` and ``log_theta``, one for each variable outside the category.

    Spark adds up one row per class; only these come to the driver.
    """
    spark = features.sparkSession
    classes = spark.createDataFrame(space.classes, "category string, subcategory string")
    # Dealt out by user once, for the repeats to be dropped and the scores to be joined.
    labelled = (known.join(F.broadcast(classes), ["category", "subcategory"])
                .select("user_id", "category", "subcategory").repartition("user_id").distinct())
    sums = [F.coalesce(F.sum(F.col("scores")[i]), F.lit(0.0)) for i in range(len(space.variables))]
    found = {(r.category, r.subcategory): (r.n, r.sums) for r in
             labelled.join(features, "user_id", "left").groupBy("category", "subcategory")
             .agg(F.count("*").alias("n"), F.array(*sums).alias("sums")).collect()}
    model = []
    for category in space.categories:
        subcategories = [s for c, s in space.classes if c == category]
        counts = {s: found.get((category, s), (0, [0.0] * len(space.variables))) for s in subcategories}
        everyone = _log(sum(n for n, _ in counts.values()) + alpha * len(counts))
        outside = [c != category for _, c in space.variables]
        rows = []
        for s, (n, totals) in counts.items():
            whole = _log(sum(x for x, o in zip(totals, outside, strict=True) if o) + alpha * sum(outside))
            parts = [_log(x + alpha) if o else None for x, o in zip(totals, outside, strict=True)]
            prior = _log(n + alpha)
            rows.append((s, None if None in (prior, everyone) else prior - everyone,
                         [None if None in (x, whole) else x - whole for x in parts]))
        model.append((category, [i for i, o in enumerate(outside) if not o], rows))
    return spark.createDataFrame(model, "category string, own array<int>, classes array<struct<"
                                        "subcategory: string, log_prior: double, log_theta: array<double>>>")


def missing_categories(features: DataFrame, model: DataFrame) -> DataFrame:
    """Each user's row with the ``model`` row of every category in which it has no score.

    The model has one row per category of the size-checked dictionary, so it is broadcast.
    """
    return features.crossJoin(F.broadcast(model)).where(F.forall("own", lambda i: F.get("scores", i).isNull()))


def predict(targets: DataFrame) -> DataFrame:
    """Most likely subcategory and its posterior probability per target. All classes are compared inside its row."""
    def score(c):
        terms = F.zip_with("scores", c["log_theta"], lambda x, theta: x * theta)
        return c["log_prior"] + F.aggregate(terms, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))

    judged = targets.select("user_id", "category", F.transform("classes", lambda c: F.struct(
        score(c).alias("score"), c["subcategory"].alias("subcategory"))).alias("judged"))
    best = judged.withColumn("best", F.array_max("judged"))
    total = F.aggregate("judged", F.lit(0.0), lambda z, c: z + F.exp(c["score"] - F.col("best.score")))
    return best.select("user_id", "category", "best.subcategory", (1 / total).alias("probability"))


def impute_demographics(coded: DataFrame, dictionary: DataFrame, known: DataFrame,
                        alpha: float = 1.0) -> DataFrame:
    """``(user_id, category, subcategory, probability)`` for each user and
    demographic category their newest extract row leaves empty."""
    space = ModelSpace.build(dictionary, coded)
    # Features feed the training and the scoring: computed once.
    features = cut_lineage(newest_features(coded, space))
    return predict(missing_categories(features, train(features, known, space, alpha)))
