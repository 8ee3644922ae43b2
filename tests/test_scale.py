"""Large groups are split, required failures can't be optimised away, and runs don't disturb each other."""

import glob
import io
from contextlib import redirect_stdout
from dataclasses import replace

import pytest

from cohortline.config import DEFAULT
from cohortline.operators import delivery, snapshot
from cohortline.plans import identity, labels, monitoring
from cohortline.sources.tables import Tables


def test_one_dominant_day_is_stored_in_several_files(spark, tmp_path):
    rows = spark.range(200_000, numPartitions=4).selectExpr(
        "sha2(CAST(id AS STRING), 256) AS profile_id", "id AS update_ms",
        "IF(id % 50 = 0, 20240602, 20240601) AS cohort", "'p' AS parent_name", "'n' AS name", "0.5D AS value")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        monitoring.store_scores(rows, str(tmp_path / "store"))
    finally:
        spark.conf.unset(size)
    assert len(glob.glob(str(tmp_path / "store/scores/cohort=20240601/*.parquet"))) > 2
    stored = monitoring.read_stored_scores(spark, str(tmp_path / "store"))
    assert stored.count() == 200_000 and stored.exceptAll(rows.select(*stored.columns)).isEmpty()


def test_votes_of_one_profile_are_dealt_out_by_brand(spark):
    people = spark.createDataFrame([("hot", 50), ("p", 9)], "profile_id string, update_ms long")
    votes = spark.range(3000).selectExpr("IF(id % 3 = 0, 'p', 'hot') AS profile_id", "id % 40 AS brand_id",
                                         "id % 60 AS update_ms", "IF(id % 7 = 0, NULL, 1.0D) AS vote")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        found = snapshot.votes_as_of(people, votes)
        with redirect_stdout(text := io.StringIO()):
            found.explain()
        got = sorted((r.profile_id, r.brand_id, r.vote_ms, str(r.vote)) for r in found.collect())
    finally:
        spark.conf.set(key, before)
    assert "hashpartitioning(_pair" in text.getvalue()
    limits, best = {"hot": 50, "p": 9}, {}
    raw = [tuple(r) for r in votes.collect()]
    for p, b, t, _ in raw:
        if t <= limits[p]:
            best[p, b] = max(best.get((p, b), -1), t)
    assert got == sorted((p, b, t, str(v)) for p, b, t, v in raw if best.get((p, b)) == t)


def test_a_brand_id_with_two_names_fails_whatever_is_read(spark):
    brands = spark.createDataFrame([(1, "A", "shop"), (1, "B", "shop")], "brand_id long, name string, application string")
    for read in (lambda df: df.count(), lambda df: df.select("brand_id").collect()):
        with pytest.raises(Exception, match="two names"):
            read(snapshot.distinct_brands(brands, "shop"))


def test_an_unknown_encryption_key_fails(spark):
    lines = spark.createDataFrame([("text",)], "line string")
    keys = spark.createDataFrame([("known", bytes(32))], "key_id string, key binary")
    assert delivery.encrypt_lines(lines, keys, snapshot.F.lit("known")).count() == 1
    with pytest.raises(Exception, match="no encryption key"):
        delivery.encrypt_lines(lines, keys, snapshot.F.lit("other")).count()


def test_results_of_earlier_runs_stay_readable(spark, sf0001):
    shop = identity.daily_identities(spark, sf0001)
    before = shop.count()
    travel = identity.daily_identities(spark, sf0001, replace(DEFAULT, application="travel"))
    again = identity.daily_identities(spark, sf0001)
    assert shop.count() == before == again.count() and travel.count() >= 0


def test_dictionaries_have_no_size_limit(spark, sf0001):
    more = spark.range(25_000).selectExpr("CAST(id + 1000 AS INT) AS position", "CONCAT('x:', id) AS attribute",
                                          "CONCAT('I9', id) AS variable", "'More' AS category", "CAST(id AS STRING) AS subcategory")
    t = Tables(spark, sf0001)
    grown = t.variable_dictionary.select(*more.columns).union(more)
    same = labels.coded_demographic_labels(t.coded_extract, t.variable_dictionary)
    assert labels.coded_demographic_labels(t.coded_extract, grown).exceptAll(same).isEmpty()


def test_estimates_are_within_their_bounds(spark, sf0001):
    scores = Tables(spark, sf0001).scores.toPandas()
    exact = scores.groupby("cohort")["profile_id"].nunique()
    for r in monitoring.approx_distinct_profiles_per_cohort(spark, sf0001).collect():
        assert abs(r.profiles - exact[r.cohort]) <= max(2, 0.1 * exact[r.cohort])
    valued = scores.dropna(subset=["parent_name", "name", "value"])
    groups = {k: sorted(v) for k, v in valued.groupby(valued.parent_name + ":" + valued.name)["value"]}
    got = monitoring.approx_score_quantiles(spark, sf0001).collect()
    assert {r.attribute: r.n for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        values = groups[r.attribute]
        for q, found in ((0.5, r.p50), (0.9, r.p90)):
            below, upto = sum(v < found for v in values), sum(v <= found for v in values)
            assert below - 1 <= q * len(values) <= upto + 1
