"""Long-to-wide and wide-to-long reshaping, and column selection.

Data stays long until the export edge. Pivots always receive their value list
(the layout), so Spark plans them as a two-phase aggregate without a pass to
find the values, and wide projections are built in one ``select``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.sqltext import ident, literal


def q(name: str) -> Column:
    """A column by exact name, whatever characters it contains."""
    return F.col("`" + name.replace("`", "``") + "`")


def pivot_scores(snapshot: DataFrame, attributes: Sequence[str],
                 keys: Sequence[str] = ("external_key", "profile_id", "created_at", "last_update")) -> DataFrame:
    """One row per key tuple, one column per listed attribute; repeated cells are averaged.

    Rows with a NULL key or value are dropped first, so a key tuple whose every
    value is NULL has no row; a tuple with values only in unlisted attributes
    keeps a row of NULLs.
    """
    keys = list(keys)
    rows = snapshot.where(F.col("value").isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).pivot("attribute", list(attributes)).agg(F.avg("value"))


def pivot_votes(labelled: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """One row per external key, one column per vote column; repeated cells are averaged."""
    rows = labelled.where(F.col("vote").isNotNull())
    return rows.groupBy("external_key").pivot("attribute", list(attributes)).agg(F.avg("vote"))


def conform_to_layout(df: DataFrame, columns: Sequence[str], key_columns: Sequence[str]) -> DataFrame:
    """Exactly ``columns`` in order: missing measures become NULL doubles,
    unlisted columns are dropped, key columns keep their type."""
    present = set(df.columns)
    out = []
    for c in columns:
        if c in present:
            out.append(ident(c) if c in key_columns else f"CAST({ident(c)} AS DOUBLE) AS {ident(c)}")
        else:
            kind = "STRING" if c in key_columns else "DOUBLE"
            out.append(f"CAST(NULL AS {kind}) AS {ident(c)}")
    return df.selectExpr(*out)


def unpivot(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str],
            name_col: str = "variable", value_col: str = "value",
            position_offset: int | None = None) -> DataFrame:
    """Wide to long: one row per (input row, value column), NULL values kept.

    With ``position_offset``, a ``position`` column gives each value column's
    1-based place in the input, for tie-breaking by column order. The rows are
    generated inside each input row, so no data moves.
    """
    cols = list(df.columns)
    entries = []
    for c in value_cols:
        fields = f"{literal(name_col)}, {literal(c)}, {literal(value_col)}, CAST({ident(c)} AS DOUBLE)"
        if position_offset is not None:
            fields += f", 'position', {cols.index(c) + 1}"
        entries.append(f"named_struct({fields})")
    if not entries:
        extra = ", CAST(NULL AS INT) AS position" if position_offset is not None else ""
        return df.selectExpr(*[ident(c) for c in id_cols], f"CAST(NULL AS STRING) AS {name_col}",
                             f"CAST(NULL AS DOUBLE) AS {value_col}{extra}").limit(0)
    exploded = df.selectExpr(*[ident(c) for c in id_cols], f"explode(array({', '.join(entries)})) AS _e")
    return exploded.select(*[q(c) for c in id_cols], "_e.*")


def select_prefixed(df: DataFrame, id_cols: Sequence[str], prefix: str = "D") -> DataFrame:
    """The id columns and the columns whose name starts with ``prefix`` (case-sensitive)."""
    value_cols = [c for c in df.columns if c.startswith(prefix) and c not in id_cols]
    return df.select(*[q(c) for c in [*id_cols, *value_cols]])


def select_listed(df: DataFrame, id_cols: Sequence[str], codes: Sequence[str]) -> DataFrame:
    """The id columns and the listed columns; a listed column that is missing is an error."""
    missing = [c for c in codes if c not in df.columns]
    if missing:
        raise ValueError(f"listed columns missing from the extract: {missing}")
    return df.select(*[q(c) for c in [*id_cols, *codes]])


def column_fill_counts(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """``(column_name, position, filled, rows)``: non-NULL values per column.

    One aggregate counts every column in a single pass; the one-row result is
    unpivoted inside Spark.
    """
    cols = list(df.columns)
    counts = df.selectExpr("count(1) AS _rows", *[f"count({ident(c)}) AS _n{i}" for i, c in enumerate(value_cols)])
    entries = ", ".join(
        f"named_struct('column_name', {literal(c)}, 'position', {cols.index(c) + 1}, 'filled', _n{i})"
        for i, c in enumerate(value_cols))
    return (counts.selectExpr("_rows AS rows", f"explode(array({entries})) AS e")
            .select("e.*", "rows"))


def empty_columns(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """``(column_name, position)`` of value columns with no non-NULL value."""
    if not value_cols:
        return df.sparkSession.createDataFrame([], "column_name string, position int")
    return (column_fill_counts(df, value_cols).where(F.col("filled") == 0)
            .select("column_name", "position"))


def drop_empty_columns(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Drop value columns that hold no value at all."""
    empty = {r["column_name"] for r in empty_columns(df, value_cols).collect()}
    return df.select(*[q(c) for c in df.columns if c not in empty])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def encode_columns(wide: DataFrame, codes: Sequence[tuple[str, str]], id_col: str = "profile_id",
                   extra_cols: Sequence[str] = ()) -> DataFrame:
    """Coded extract rows: ``user_id`` from ``id_col``, the two times, then one
    column per (attribute, code) pair, renamed to the code. An attribute missing
    from the wide extract gives a NULL column."""
    present = set(wide.columns)
    values = [f"CAST({ident(a) if a in present else 'NULL'} AS DOUBLE) AS {ident(code)}" for a, code in codes]
    return wide.selectExpr(*[ident(c) for c in extra_cols], f"{ident(id_col)} AS user_id",
                           "created_at", "last_update", *values)
