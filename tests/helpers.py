"""Comparison helpers shared by the tests."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, base_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``base_dir`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_rows, expected_rows, digits: int = 9) -> None:
    """Equal as multisets of rows, floats compared after rounding."""
    got = normalize([tuple(r) for r in spark_rows], digits)
    want = normalize([tuple(r) for r in expected_rows], digits)
    if got != want:
        missing = want - got
        extra = got - want
        raise AssertionError(
            f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra\n"
            f"missing sample: {list(missing)[:5]}\nextra sample: {list(extra)[:5]}")
