"""Scalar column functions: names, times, windows and shard arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Instants are formatted as UTC by arithmetic, whatever the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def previous_day(run_date: Column | str) -> Column:
    """The day before ``run_date`` as a ``yyyyMMdd`` integer."""
    return F.date_format(F.date_sub(F.to_date(_col(run_date)), 1), "yyyyMMdd").cast("int")


_DAY_MS = 86_400_000


def _utc_date(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant, by arithmetic, so
    the session time zone plays no part."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / F.lit(_DAY_MS)).cast("int"))


def format_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as UTC ``yyyy-MM-dd HH:mm:ss``; milliseconds are cut off."""
    ms = _col(ms)
    second = F.floor(F.pmod(ms, F.lit(_DAY_MS)) / F.lit(1000)).cast("int")
    text = F.format_string("%s %02d:%02d:%02d", F.date_format(_utc_date(ms), "yyyy-MM-dd"),
                           F.floor(second / 3600).cast("int"), F.floor(F.pmod(second, F.lit(3600)) / 60).cast("int"),
                           F.pmod(second, F.lit(60)))
    return F.when(ms.isNotNull(), text)


def epoch_ms_day(ms: Column | str) -> Column:
    """The UTC calendar day of an epoch-millisecond instant as a ``yyyyMMdd`` integer."""
    return F.date_format(_utc_date(_col(ms)), "yyyyMMdd").cast("int")


def attribute_name(parent: Column | str, name: Column | str) -> Column:
    """``parent:name``; NULL when either part is NULL."""
    return F.concat(_col(parent), F.lit(":"), _col(name))


def vote_name(brand: Column | str) -> Column:
    """Vote column of a brand: ``votes:`` plus its lower-cased name, spaces kept."""
    return F.concat(F.lit("votes:"), F.lower(_col(brand)))


def is_like(c: Column | str, pattern: str) -> Column:
    """SQL ``LIKE`` ignoring case; NULL input is not a match."""
    c = _col(c)
    return c.isNotNull() & c.ilike(pattern)


def window_start(first_update: Column | str) -> Column:
    """Midnight of the earliest update as ``yyyyMMdd000000``."""
    return F.concat(F.translate(F.substring(_col(first_update), 1, 10), "-", ""), F.lit("000000"))


def window_end(last_update: Column | str) -> Column:
    """The latest update as ``yyyyMMddHHmmss``."""
    return F.translate(_col(last_update), "-: ", "")


def delivery_name(kind: str, prefix: str, start: Column, end: Column,
                  suffix: Column | None = None) -> Column:
    """Name of a delivered file.

    ``shard``: ``<prefix>-<start>-<end>.csv``; ``extract``:
    ``<prefix>_<start>_<end>.csv``; ``encrypted``: the same with ``.enc``.
    ``suffix``, when given, is inserted before the extension.
    """
    sep, ext = {"shard": ("-", ".csv"), "extract": ("_", ".csv"), "encrypted": ("_", ".enc")}[kind]
    parts = [F.lit(prefix), F.lit(sep), start, F.lit(sep), end]
    if suffix is not None:
        parts.append(suffix)
    parts.append(F.lit(ext))
    return F.concat(*parts)


def header_file_name(prefix: str, start: Column, end: Column) -> Column:
    """``<prefix>_PROFILE_HEADER_<start>_<end>.enc``."""
    return F.concat(F.lit(f"{prefix}_PROFILE_HEADER_"), start, F.lit("_"), end, F.lit(".enc"))


def manifest_file_name(prefix: str, previous_day_text: str) -> str:
    """``<prefix>_<yyyyMMdd>_000000_001.txt`` for the day before the run."""
    return f"{prefix}_{previous_day_text}_000000_001.txt"


WINDOW_PATTERN = r"(\d{14})\D+(\d{14})"


def parse_window(file_name: Column | str) -> tuple[Column, Column]:
    """Window start and end: the two 14-digit groups of an extract file name.

    The prefix may itself contain ``_``; only the digit groups count. A name
    without them gives empty strings, which sort before every window.
    """
    c = _col(file_name)
    return F.regexp_extract(c, WINDOW_PATTERN, 1), F.regexp_extract(c, WINDOW_PATTERN, 2)


def shard_plan(n: Column, target: int) -> tuple[Column, Column]:
    """Number of shards and their size for ``n`` rows.

    count = max(1, n / target rounded half up); size = floor(n / count).
    """
    count = F.greatest(F.lit(1).cast("long"), F.round(n / F.lit(float(target)), 0).cast("long"))
    size = F.floor(n / count).cast("long")
    return count, size
