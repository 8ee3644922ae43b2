"""Helpers shared by the operators: greatest-per-group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_at_group_max(df: DataFrame, keys: Sequence[str], order_col: str | Sequence[str]) -> DataFrame:
    """Rows whose ``order_col`` value(s) equal the largest of their group; every
    tied row is kept and NULL values never win.

    Written as ``rank() == 1``, which Spark plans as a group limit applied in
    each task before the shuffle: only each task's top rows per group move, so a
    group holding a large share of the rows is cut down where it is read, and
    the input is scanned once.
    """
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    ranked = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    present = df
    for c in order:
        present = present.where(F.col(c).isNotNull())
    return present.withColumn("_rank", F.rank().over(ranked)).where(F.col("_rank") == 1).drop("_rank")
