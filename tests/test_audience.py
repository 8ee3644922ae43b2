"""Reach plans against a plain greedy choice, and laws of the audience reports."""

from collections import defaultdict

import pytest

from cohortline.plans import audience
from cohortline.sources.tables import Tables
from tests.helpers import data_dir


def plain_plan(rows):
    users = defaultdict(set)
    for user, *segment in rows:
        users[tuple(segment)].add(user)
    everyone, reached, steps = set().union(*users.values()), set(), []
    while reached != everyone:
        best = min(users, key=lambda s: (-len(users[s] - reached), s))
        added = len(users[best] - reached)
        reached |= users[best]
        steps.append((len(steps) + 1, *best, len(users[best]), added, len(reached), len(reached) / len(everyone)))
    return steps


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_plan_matches_a_plain_greedy_choice(spark, folder):
    rows = Tables(spark, data_dir(folder)).user_interests.select("user_id", "category", "subcategory").collect()
    assert [tuple(r) for r in audience.reach_plan(spark, data_dir(folder)).orderBy("step").collect()] == plain_plan(rows)


def test_reach_plan_of_nobody(spark):
    assert audience.plan_reach(spark.createDataFrame([], "user_id string, category string, subcategory string")) == []


def test_brand_without_fans_has_no_lookalikes(spark, sf0001):
    assert audience.lookalike_audience(spark, sf0001, brand_id=-1).collect() == []


def test_recommendations_spread_over_tasks_by_their_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audience, "SCORES_PER_TASK", 100)
    votes = [(b, f"p{p}", 1, 1.0 if (p + b) % 3 else -1.0) for p in range(40) for b in range(12) if (p * b) % 5 != 1]
    spark.createDataFrame(votes, "brand_id long, profile_id string, update_ms long, vote double") \
        .write.parquet(f"{tmp_path}/votes.parquet")
    spark.createDataFrame([(b, f"b{b}", "shop") for b in range(12)], "brand_id long, name string, application string") \
        .write.parquet(f"{tmp_path}/brands.parquet")
    likes, known = defaultdict(set), defaultdict(set)
    for b, p, _, vote in votes:
        known[p].add(b)
        if vote > 0:
            likes[p].add(b)
    fans = {b: {p for p in likes if b in likes[p]} for b in range(12)}
    want = {}
    for p in likes:
        scores = {b: round(sum(len(fans[a] & fans[b]) / (len(fans[a]) * len(fans[b])) ** 0.5 for a in likes[p]), 9)
                  for b in set(range(12)) - known[p] if fans[b]}
        for rank, b in enumerate(sorted((b for b in scores if scores[b] > 0), key=lambda b: (-scores[b], b))[:5], 1):
            want[p, rank] = (b, pytest.approx(scores[b], abs=2e-9))
    found = audience.brand_recommendations(spark, str(tmp_path))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1  # the votes
    assert found.rdd.getNumPartitions() > 10
    assert {(r.profile_id, r["rank"]): (r.brand_id, r.score) for r in found.collect()} == want
