"""Merging label batches into current-state tables.

States are pure functions of (previous state, batch); storing them as new
versions is left to :class:`cohortline.sources.store.VersionedTable`. Extract
files are ordered by the end of their time window, then by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions import parse_window
from cohortline.operators.common import rows_at_group_max


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``window_end``, the second 14-digit group of ``file_name``."""
    return df.withColumn("window_end", parse_window(F.col("file_name"))[1])


def file_rank() -> F.Column:
    """Sort key of a row's file: (window end, file name)."""
    return F.struct(parse_window(F.col("file_name"))[1].alias("window_end"), F.col("file_name"))


def delete_by_key(state: DataFrame, ids: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """State rows whose keys are not among ``ids``."""
    return state.join(ids.select(*keys).distinct(), list(keys), "left_anti")


def replace_by_key(state: DataFrame, batch: DataFrame, present: DataFrame,
                   key: str = "user_id") -> DataFrame:
    """Drop every state row of the ``present`` users and add the batch rows."""
    cols = state.columns
    return delete_by_key(state, present, [key]).select(*cols).unionByName(batch.select(*cols))


def latest_file_per_user(rows: DataFrame) -> DataFrame:
    """``(user_id, file_name)`` of each user's latest file among ``rows``."""
    best = F.max(file_rank())
    return rows.groupBy("user_id").agg(best.alias("r")).select("user_id", F.col("r.file_name").alias("file_name"))


def _merge(state: DataFrame, labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the label rows of the latest file that has some, or else the state's; each input is read once."""
    before = state.withColumns({"window_end": F.lit(""), "file_name": F.lit("")})  # older than any file
    both = before.unionByName(with_file_order(labels).select(*before.columns))
    return rows_at_group_max(both, keys, ["window_end", "file_name"]).select(*state.columns)


def merge_demographics(state: DataFrame, labels: DataFrame) -> DataFrame:
    """Upsert the newest label per (user, category) into the demographic state."""
    return _merge(state.distinct(), labels, ["user_id", "category"])


def merge_interests(state: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each labelled user's rows with those of their newest labelled file.

    Users with no qualifying interest keep their earlier rows.
    """
    return _merge(state, labels, ["user_id"])


def label_periods(state: DataFrame, labels: DataFrame) -> DataFrame:
    """The labels that each user had in turn in each category, the state's first, then those of each file in order.

    Neighbouring equal labels are one period. ``valid_from`` is the window end of the file that began it, NULL for the
    state's label; ``valid_to`` is where the next period begins; ``files`` counts the files that confirm the label.
    """
    pair = Window.partitionBy("user_id", "category")
    in_order = pair.orderBy(F.col("window_end").asc_nulls_first(), "file_name")
    both = state.distinct().unionByName(with_file_order(labels), allowMissingColumns=True)
    begins = ~F.col("subcategory").eqNullSafe(F.lag("subcategory").over(in_order))
    numbered = both.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_order).cast("int"))
    # The first label of a period has the smallest window end; a NULL one, the state's, counts as smaller still.
    periods = numbered.groupBy("user_id", "category", "period").agg(
        F.first("subcategory").alias("subcategory"), F.count("file_name").alias("files"),
        F.when(F.count("window_end") == F.count("*"), F.min("window_end")).alias("valid_from"))
    return periods.select("user_id", "category", "period", "subcategory", "valid_from",
                          F.lead("valid_from").over(pair.orderBy("period")).alias("valid_to"), "files")


def merge_interests_all_present(state: DataFrame, labels: DataFrame, present_rows: DataFrame) -> DataFrame:
    """Every user present in any file gets exactly the labels of the latest file
    they appear in, which may be none."""
    latest = latest_file_per_user(present_rows.where(F.col("user_id").isNotNull()).select("user_id", "file_name"))
    newest = labels.join(latest, ["user_id", "file_name"]).select("user_id", "category", "subcategory")
    return replace_by_key(state, newest, latest.select("user_id"))
