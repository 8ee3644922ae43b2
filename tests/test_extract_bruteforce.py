"""The wide and coded extracts against a pandas pivot of the same long rows."""

import math

import pandas as pd

from cohortline.plans import delivery, extract
from tests.helpers import data_dir, duck

KEYS = ["external_key", "profile_id", "created_at", "last_update"]


def expected_extract(base):
    snap = pd.DataFrame(duck(extract.SCORE_SNAPSHOT_SQL, base),
                        columns=KEYS + ["attribute", "value"])
    votes = pd.DataFrame(duck(extract.LABELLED_VOTES_SQL, base), columns=["external_key", "attribute", "vote"])
    layout = [r[0] for r in duck("SELECT column_name FROM extract_layout ORDER BY position", base)]
    wide = pd.pivot_table(snap, index=KEYS, columns="attribute", values="value", aggfunc="mean").reset_index()
    wide_votes = pd.pivot_table(votes, index="external_key", columns="attribute", values="vote",
                                aggfunc="mean").reset_index()
    merged = wide.merge(wide_votes, how="left", on="external_key", suffixes=("", "_vote"))
    return merged.reindex(columns=layout), layout


def cells(df, columns):
    out = {}
    for row in df.itertuples(index=False):
        rec = dict(zip(columns, row))
        key = (rec["external_key"], rec["profile_id"])
        out[key] = {c: (None if isinstance(v, float) and math.isnan(v) else v) for c, v in rec.items()}
    return out


def test_wide_extract_matches_pandas_pivot(spark):
    base = data_dir("sf0.01")
    want, layout = expected_extract(base)
    got = extract.daily_extract(spark, base)
    assert got.columns == layout
    got_cells = cells(got.toPandas(), layout)
    want_cells = cells(want, layout)
    assert got_cells.keys() == want_cells.keys()
    for key, row in want_cells.items():
        for c, v in row.items():
            g = got_cells[key][c]
            assert (g is None and v is None) or (g is not None and v is not None and
                                                 (g == v if isinstance(v, str) else abs(g - v) < 1e-9)), (key, c, g, v)


def test_coded_extract_renames_layout_columns(spark):
    base = data_dir("sf0.01")
    want, _ = expected_extract(base)
    dictionary = duck("SELECT attribute, variable FROM variable_dictionary ORDER BY position", base)
    coded = delivery.encode_extract_columns(spark, base)
    assert coded.columns == ["file_name", "user_id", "created_at", "last_update"] + [v for _, v in dictionary]
    windows = {r.shard: r.extract_file for r in delivery.shard_windows(spark, base).collect()}
    assert set(r.file_name for r in coded.select("file_name").distinct().collect()) == set(windows.values())
    rows = {r.user_id: r for r in coded.collect()}
    for rec in want.to_dict("records"):
        got = rows[rec["profile_id"]]
        for attribute, variable in dictionary:
            v = rec.get(attribute)
            v = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
            assert (got[variable] is None and v is None) or abs(got[variable] - v) < 1e-9
