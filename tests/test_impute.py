"""Demographic imputation against a brute-force naive Bayes and on planted data."""

import math
import random
from collections import defaultdict

import pytest

from cohortline.operators.impute import impute_demographics
from cohortline.sources.tables import Tables
from tests.helpers import data_dir


def brute_force(coded_rows, columns, dictionary, known, alpha=1.0):
    """Naive Bayes over plain Python structures, written independently of the job."""
    var_cat = {v: c for v, c, _ in dictionary}
    classes = defaultdict(set)
    for v, c, s in dictionary:
        if v.startswith("D"):
            classes[c].add(s)
    def order(r):
        return (r["file_name"].split("_")[2], r["file_name"])
    newest = {}
    for r in coded_rows:
        if r["user_id"] is None:
            continue
        if r["user_id"] not in newest or order(r) > order(newest[r["user_id"]][0]):
            newest[r["user_id"]] = [r]
        elif order(r) == order(newest[r["user_id"]][0]):
            newest[r["user_id"]].append(r)
    feats = {}
    for u, rows in newest.items():
        f = {}
        for v in columns:
            if v not in var_cat:
                continue
            vals = [r[v] for r in rows if r[v] is not None and not math.isnan(r[v])]
            if vals:
                f[v] = sum(vals) / len(vals)
        feats[u] = f
    labels = {(u, c, s) for u, c, s in known if s in classes.get(c, ())}
    out = {}
    for c, subs in classes.items():
        vocab = [v for v in columns if v in var_cat and var_cat[v] != c]
        n = {s: sum(1 for (u, cc, ss) in labels if cc == c and ss == s) for s in subs}
        total = sum(n.values())
        sums = {s: defaultdict(float) for s in subs}
        for (u, cc, s) in labels:
            if cc == c:
                for v, x in feats.get(u, {}).items():
                    if var_cat[v] != c:
                        sums[s][v] += x
        logtheta = {s: {v: math.log(sums[s][v] + alpha) - math.log(sum(sums[s].values()) + alpha * len(vocab))
                        for v in vocab} for s in subs}
        for u, f in feats.items():
            if any(var_cat[v] == c for v in f):
                continue
            scores = {s: math.log(n[s] + alpha) - math.log(total + alpha * len(subs))
                      + sum(x * logtheta[s][v] for v, x in f.items() if var_cat[v] != c) for s in subs}
            top = max(scores.values())
            z = sum(math.exp(v - top) for v in scores.values())
            best = max(scores, key=lambda s: (scores[s], s))
            out[(u, c)] = (best, math.exp(scores[best] - top) / z)
    return out


def test_matches_brute_force(spark):
    t = Tables(spark, data_dir("sf0.01"))
    coded = t.coded_extract
    got = {(r.user_id, r.category): (r.subcategory, r.probability) for r in
           impute_demographics(coded, t.variable_dictionary, t.user_demographics).collect()}
    rows = [r.asDict() for r in coded.collect()]
    columns = [c for c in coded.columns if c not in ("file_name", "user_id", "created_at", "last_update")]
    dictionary = [(r.variable, r.category, r.subcategory) for r in t.variable_dictionary.collect()]
    known = [(r.user_id, r.category, r.subcategory) for r in t.user_demographics.collect()]
    want = brute_force(rows, columns, dictionary, known)
    assert got.keys() == want.keys()
    for k, (s, p) in want.items():
        assert got[k][0] == s
        assert got[k][1] == pytest.approx(p, rel=1e-6)


def test_learns_a_planted_signal(spark):
    # Made-up users: gender is empty in every extract row; interest I01 is high
    # for women and low for men. Half the users' labels are held out.
    rng = random.Random(7)
    rows, known, truth = [], [], {}
    for i in range(400):
        u = f"u{i:04d}"
        female = rng.random() < 0.5
        x = rng.uniform(0.6, 1.0) if female else rng.uniform(0.0, 0.2)
        y = rng.uniform(0.0, 1.0)
        rows.append(("AUDX_20240101000000_20240101235959.csv", u, "2024-01-01 00:00:00", "2024-01-01 10:00:00",
                     None, None, 0.5, x, y))
        label = "Female" if female else "Male"
        truth[u] = label
        if i % 2 == 0:
            known.append((u, "Gender", label))
    coded = spark.createDataFrame(rows, "file_name string, user_id string, created_at string, last_update string, "
                                        "D01 double, D02 double, D03 double, I01 double, I02 double")
    dictionary = spark.createDataFrame(
        [(1, "g:f", "D01", "Gender", "Female"), (2, "g:m", "D02", "Gender", "Male"),
         (3, "a:x", "D03", "Age", "Adult"), (4, "i:1", "I01", "Hobby", "One"), (5, "i:2", "I02", "Hobby", "Two")],
        "position int, attribute string, variable string, category string, subcategory string")
    labels = spark.createDataFrame(known, "user_id string, category string, subcategory string")
    out = impute_demographics(coded, dictionary, labels).where("category = 'Gender'").collect()
    held_out = [r for r in out if int(r.user_id[1:]) % 2 == 1]
    assert len(held_out) == 200
    accuracy = sum(r.subcategory == truth[r.user_id] for r in held_out) / len(held_out)
    assert accuracy > 0.9
    assert not [r for r in out if r.category == "Age"]


def test_scores_stay_with_their_user(spark):
    # Made-up extract rows: the repeated user's newest file counts, with the mean of its rows there.
    old, new = "AUDX_20240101000000_20240101235959.csv", "AUDX_20240102000000_20240102235959.csv"
    coded = spark.createDataFrame(
        [(old, "a", None, 0.9), (new, "a", None, 0.2), (new, "a", None, 0.4), (new, "b", 0.5, None), (new, None, None, 1.0)],
        "file_name string, user_id string, D01 double, I01 double")
    dictionary = spark.createDataFrame([("D01", "Gender", "Female"), ("D02", "Gender", "Male"), ("I01", "Hobby", "One")],
                                       "variable string, category string, subcategory string")
    known = spark.createDataFrame([("a", "Gender", "Male"), ("b", "Gender", "Male")],
                                  "user_id string, category string, subcategory string")
    out = impute_demographics(coded, dictionary, known)
    assert "Exchange hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
    assert [(r.user_id, r.category, r.subcategory, round(r.probability, 9)) for r in out.collect()] == [
        ("a", "Gender", "Male", 0.75)]
