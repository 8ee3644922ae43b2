"""Quoting for building wide projections as SQL expression text.

A projection over hundreds of columns is built as one ``selectExpr`` call: a
single round trip to the JVM instead of several per column.
"""


def ident(name: str) -> str:
    """A column name quoted for Spark SQL, whatever characters it contains."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
