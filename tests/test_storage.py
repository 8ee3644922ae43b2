"""Storage laws: partition reloads, versioned states and the update index."""

import os

from pyspark.sql import functions as F

from cohortline.operators import snapshot
from cohortline.plans import extract, monitoring
from cohortline.schemas import VOTES
from cohortline.sources.store import BucketedTable, VersionedTable
from cohortline.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir


def test_reloading_a_cohort_replaces_only_its_partition(spark, tmp_path):
    scores = Tables(spark, data_dir("sf0.001")).scores
    store = str(tmp_path / "store")
    monitoring.store_scores(scores, store)
    before = monitoring.read_stored_scores(spark, store)
    day = 20240615
    # Reload one day with every value halved.
    monitoring.store_scores(scores.where(F.col("cohort") == day).withColumn("value", F.col("value") / 2), store)
    after = monitoring.read_stored_scores(spark, store)
    assert_same_rows(after.where(F.col("cohort") != day).collect(), before.where(F.col("cohort") != day).collect())
    assert_same_rows(monitoring.read_stored_scores(spark, store, day).collect(),
                     scores.where(F.col("cohort") == day).withColumn("value", F.col("value") / 2).collect())


def test_index_lists_every_cohort_of_an_update(spark, tmp_path):
    scores = Tables(spark, data_dir("sf0.01")).scores
    store = str(tmp_path / "store")
    monitoring.store_scores(scores, store)
    index = monitoring.read_update_index(spark, store).select("profile_id", "update_ms", "cohort")
    assert_same_rows(index.collect(), scores.select("profile_id", "update_ms", "cohort").distinct().collect())


def test_unrecorded_version_stays_invisible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "state"))
    first = spark.createDataFrame([("u1", "Gender", "Male")], "user_id string, category string, subcategory string")
    table.commit(first, tag="one")
    # A run that stops after writing its data but before recording it.
    version, path = table.allocate()
    spark.createDataFrame([("u1", "Gender", "Female")], first.schema).write.parquet(path)
    assert os.path.isdir(path)
    assert [tuple(r) for r in table.read().collect()] == [("u1", "Gender", "Male")]
    table.commit(spark.createDataFrame([("u2", "Age", "18-24")], first.schema), tag="two")
    assert [tuple(r) for r in table.read().collect()] == [("u2", "Age", "18-24")]
    assert table.version_for_tag("one") is not None and table.version_for_tag("three") is None


def test_later_store_leaves_earlier_results_readable(spark, sf0001):
    first = monitoring.store_scores_by_cohort(spark, sf0001)
    extract.indexed_score_snapshot(spark, sf0001)
    assert first.agg(F.count("value")).first()[0] > 0


def test_merge_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    schema = "user_id string, label string"
    start = spark.createDataFrame([(f"u{i}", "old") for i in range(200)] + [(None, "no user")], schema)

    def put(current, batch):
        return current.join(batch, "user_id", "left_anti").unionByName(batch)

    table = BucketedTable(spark, str(tmp_path / "state"), "user_id", start.schema, buckets=8)
    table.create(start)
    before = table.folders()
    assert len(before) == 8
    earlier = table.read()
    table.merge(spark.createDataFrame([("u7", "new")], schema), put, tag="one user")
    after = table.folders()
    assert len([b for b in before if before[b] != after[b]]) == 1
    want = {(f"u{i}", "new" if i == 7 else "old") for i in range(200)} | {(None, "no user")}
    assert {tuple(r) for r in table.read().collect()} == want and table.read().count() == 201
    # A reader of the version before still finds its files.
    assert earlier.where("label = 'new'").count() == 0 and earlier.count() == 201
    # The number of buckets stays, whatever a later caller asks for; an empty batch changes nothing.
    again = BucketedTable(spark, str(tmp_path / "state"), "user_id", start.schema, buckets=3)
    again.merge(spark.createDataFrame([], schema), put)
    assert again.buckets == 8 and again.folders() == after


def test_bucketed_table_without_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "user_id string, label string")
    table = BucketedTable(spark, str(tmp_path / "state"), "user_id", empty.schema)
    table.create(empty)
    assert table.read().collect() == []
    table.merge(spark.createDataFrame([("a", "x")], empty.schema), lambda current, batch: current.unionByName(batch))
    assert [tuple(r) for r in table.read().collect()] == [("a", "x")]


def test_votes_from_a_stored_start_equal_those_from_the_whole_history(spark, tmp_path):
    """Votes made up for the test: ties, repeats and a NULL around the start, and updates before, at and after it."""
    start = 1_717_200_000_000  # 2024-06-01 00:00:00 UTC
    month = 30 * 86_400_000
    votes = spark.createDataFrame(
        [(p, brand, start + shift, vote) for p in ("a", "b", "c", "d")
         for brand, shift, vote in [(1, -3 * month, 1.0), (1, -5, -1.0), (1, 0, 0.0), (1, 0, 1.0), (1, 7, 1.0),
                                    (2, -2 * month, 1.0), (2, -2 * month, 1.0), (3, 9, None), (4, -month, None)]],
        VOTES)
    store = str(tmp_path / "votes")
    monitoring.store_votes(votes, store, start)
    updates = {"a": start - 1, "b": start, "c": start + 8, "d": start + month, "nobody": start}
    identities = spark.createDataFrame(list(updates.items()), "profile_id string, update_ms long")
    assert_same_rows(monitoring.stored_votes_as_of(identities, store).collect(),
                     snapshot.votes_as_of(identities, votes).collect())

    # Where every update is newer, no month before the start is read.
    newer = monitoring.stored_votes_as_of(identities.where(F.col("update_ms") >= start), store)
    scans = [line for line in newer._jdf.queryExecution().toString().split("\n") if "FileScan" in line]
    assert len(scans) == 2
    assert any("PartitionFilters" in line and "vote_month" in line and ">= 202406" in line for line in scans)


def test_votes_from_a_start_before_anyone_voted(spark, tmp_path):
    votes = spark.createDataFrame([("a", 1, 1_717_200_000_000, 1.0)], VOTES)
    monitoring.store_votes(votes, str(tmp_path / "votes"), 0)
    identities = spark.createDataFrame([("a", 1_717_200_000_000)], "profile_id string, update_ms long")
    assert monitoring.stored_votes_as_of(identities, str(tmp_path / "votes")).count() == 1
