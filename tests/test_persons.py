"""Groups of linked ids against a plain union-find, merged profiles, and erasure that stops half-way."""

import os

import pytest

from cohortline.operators import identity
from cohortline.plans import persons
from tests.helpers import assert_same_rows

LINKS = "external_key string, profile_id string, link_day int"


def union_find(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for key, profile, *_ in links:
        root[find(("key", key))] = find(("profile", profile))
    members = {}
    for x in root:
        members.setdefault(find(x), []).append(x)
    for group in members.values():
        profiles = [i for kind, i in group if kind == "profile"]
        for kind, i in group:
            yield kind, i, min(profiles), len(group) - len(profiles), len(profiles)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_long_chain_and_hub(spark, tmp_path):
    # Made-up links: a chain through 70 keys, one key with 300 profiles, a key that reads like a profile, repeats.
    links = [(f"k{i:03}", f"p{(i + j) * 37 % 101:03}x", 1) for i in range(70) for j in (0, 1)]
    links += [("hub", f"h{i:03}", 1) for i in range(300)] + [("h000", "other", 1), ("HUB", "z", None), ("HUB", "z", None)]
    write(spark, tmp_path, "key_links", links, LINKS)
    assert_same_rows(persons.identity_groups(spark, str(tmp_path)).collect(), union_find(links))


def test_groups_of_the_tables(spark, sf001):
    links = [tuple(r) for r in spark.read.parquet(f"{sf001}/key_links.parquet").select("external_key", "profile_id").collect()]
    assert_same_rows(persons.identity_groups(spark, sf001).collect(), union_find(links))


def test_newest_value_of_each_attribute(spark, tmp_path):
    write(spark, tmp_path, "key_links", [("k", "a", 1), ("k", "b", 1), ("j", "b", 1), ("j", "c", 1)], LINKS)
    scores = [("a", 5, "x", 1.0), ("b", 9, "x", 0.5), ("c", 9, "x", 0.25), ("c", 9, "x", 0.75), ("a", 7, "y", 0.5),
              ("b", 8, "y", None), ("c", 6, "y", float("nan")), ("alone", 1, "x", 0.5), ("a", 10, None, 1.0)]
    write(spark, tmp_path, "scores", [(p, u, 20240101, "tags", n, v) for p, u, n, v in scores],
          "profile_id string, update_ms long, cohort int, parent_name string, name string, value double")
    assert_same_rows(persons.person_profiles(spark, str(tmp_path)).collect(), [
        ("a", "tags:x", 9, 0.5, 3), ("a", "tags:y", 7, 0.5, 1), ("alone", "tags:x", 1, 0.5, 1)])


def test_scores_are_dealt_out_by_profile_and_by_person_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(persons, "SCORES_PER_TASK", 20)
    write(spark, tmp_path, "key_links", [(f"k{i // 2}", f"p{i}", 1) for i in range(40)], LINKS)
    write(spark, tmp_path, "scores", [(f"p{i}", 1 + i % 2, 20240101, "tags", n, i / 2) for i in range(50) for n in "xyz"],
          "profile_id string, update_ms long, cohort int, parent_name string, name string, value double")
    merged = persons.person_profiles(spark, str(tmp_path))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 3  # groups, scores by profile, scores by person
    assert_same_rows(merged.collect(), [(f"p{i}" if i >= 40 else min(f"p{i - 1}", f"p{i}"), f"tags:{n}", 1 + i % 2, i / 2, 1 + (i < 40))
                                        for i in range(50) if i % 2 or i >= 40 for n in "xyz"])


def test_keys_of_one_profile_link_nothing(spark, tmp_path, monkeypatch):
    seen = []
    find = identity.connected_components
    monkeypatch.setattr(identity, "connected_components", lambda links, scratch: seen.append(links.count()) or find(links, scratch))
    links = [(f"k{i}", f"p{i % 10}", 1) for i in range(100)] + [("k0", "p1", 1), (None, "p2", 1), ("k0", None, 1)]
    write(spark, tmp_path, "key_links", links, LINKS)
    assert_same_rows(persons.identity_groups(spark, str(tmp_path)).collect(), union_find(x for x in links if None not in x))
    assert seen == [2]


def test_second_erasure_removes_nothing(spark, odd):
    keys = spark.read.parquet(f"{odd}/key_links.parquet").where("length(external_key) <= 15").select("external_key")
    first = persons.erase(spark, odd, keys)
    assert sum(r.rows_erased for r in first.counts.collect()) > 0
    again = persons.erase(spark, first.folder, keys)
    assert [r.rows_erased for r in again.counts.collect()] == [0] * 7
    assert [r.rows_erased for r in persons.erase_customers(spark, odd, keys=[]).collect()] == [0] * 7


def test_stopped_erasure_leaves_the_version_before(spark, sf0001, monkeypatch):
    persons.erase_customers(spark, sf0001)
    before = persons.erased_tables(spark, sf0001).latest()
    path = persons.table_path

    def stop(folder, name):
        if name == "votes" and folder not in (sf0001, before[1]):
            raise KeyboardInterrupt
        return path(folder, name)

    monkeypatch.setattr(persons, "table_path", stop)
    with pytest.raises(KeyboardInterrupt):
        persons.erase_customers(spark, sf0001)
    monkeypatch.undo()
    assert persons.erased_tables(spark, sf0001).latest() == before
    assert all(spark.read.parquet(path(before[1], name)).count() >= 0 for name in persons.CUSTOMER_TABLES)
    assert len(os.listdir(before[1].removeprefix("file:"))) == 7
