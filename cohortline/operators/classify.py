"""Labelling users from coded extract rows.

Value columns are unpivoted inside each row (no shuffle), decoded through the
dictionary and reduced with aggregates that combine map-side, so a user
holding many rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.operators.reshape import select_prefixed, unpivot
from cohortline.schemas import CODED_KEY_COLUMNS


def value_columns(coded: DataFrame) -> list[str]:
    """Coded extract columns after the four key columns."""
    return [c for c in coded.columns if c not in CODED_KEY_COLUMNS]


def dictionary_lookup(dictionary: DataFrame) -> DataFrame:
    """``(variable, category, subcategory)``. Spark broadcasts it when it measures small."""
    return dictionary.select("variable", "category", "subcategory")


def decode_long(coded: DataFrame, dictionary: DataFrame, value_cols: Sequence[str] | None = None,
                with_position: bool = False) -> DataFrame:
    """One row per (extract row, value column) with a value, decoded to category
    and subcategory; columns that are not dictionary variables give nothing."""
    value_cols = list(value_cols if value_cols is not None else value_columns(coded))
    long = unpivot(coded, ["file_name", "user_id"], value_cols,
                   position_offset=0 if with_position else None)
    long = long.where(F.col("value").isNotNull())
    return long.join(dictionary_lookup(dictionary), "variable")


def demographic_labels(coded: DataFrame, dictionary: DataFrame, prefix: str = "D") -> DataFrame:
    """Per file, user and category, the subcategory with the highest score.

    0 can win; a tie goes to the column that comes first in the extract; a
    category with no value gives no row. The winner is the maximum of
    (value, -column position, subcategory), one aggregate per group.
    """
    selected = select_prefixed(coded, ["file_name", "user_id"], prefix)
    cols = [c for c in selected.columns if c not in ("file_name", "user_id")]
    long = decode_long(coded.where(F.col("user_id").isNotNull()), dictionary, cols, with_position=True)
    best = F.max(F.struct(F.col("value"), (-F.col("position")).alias("p"), F.col("subcategory")))
    return (long.groupBy("file_name", "user_id", "category").agg(best.alias("b"))
            .select("file_name", "user_id", "category", F.col("b.subcategory").alias("subcategory")))


def check_listed_columns(coded: DataFrame, codes: Sequence[str]) -> None:
    """Fail when a listed code is not a column of the extract."""
    missing = [c for c in codes if c not in coded.columns]
    if missing:
        raise ValueError(f"keep-list codes missing from the extract: {missing}")


def filter_threshold(long: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Rows whose value is at least ``threshold``; NULL never qualifies (NaN is
    read as NULL, so it never qualifies either)."""
    return long.where(F.col("value") >= F.lit(threshold))


def interest_labels(coded: DataFrame, dictionary: DataFrame, codes: Sequence[str],
                    threshold: float = 0.1) -> DataFrame:
    """Per file and user, every kept interest scoring at least ``threshold``.

    Not de-duplicated: two codes with one label give two rows, and a user twice
    in a file gives its rows twice.
    """
    check_listed_columns(coded, codes)
    long = decode_long(coded.where(F.col("user_id").isNotNull()), dictionary, list(codes))
    return filter_threshold(long, threshold).select("file_name", "user_id", "category", "subcategory")
