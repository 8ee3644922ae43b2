"""Laws the jobs must obey: exact shards, order independence, idempotence and replay."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cohortline.operators import delivery as delivery_ops
from cohortline.operators import state
from cohortline.plans import labels
from cohortline.sources import files
from cohortline.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir


def brute_force_shards(keys, target):
    n = len(keys)
    if n == 0:
        return {}
    count = max(1, int(n / target + 0.5))
    size = n // count
    return {k: min(i // size, count - 1) for i, k in enumerate(sorted(keys))}


@pytest.mark.parametrize("n,target,parts", [(0, 20, 4), (1, 20, 3), (29, 20, 5), (30, 20, 2), (50, 20, 8),
                                            (9, 20, 1), (123, 10, 7), (64, 3, 16)])
def test_shards_equal_brute_force(spark, n, target, parts):
    rng = random.Random(n * 31 + target)
    keys = [(f"k{rng.randrange(10**6):07d}", f"p{i % 3}") for i in range(n)]
    keys = list(dict.fromkeys(keys))
    rng.shuffle(keys)
    df = spark.createDataFrame(keys, "external_key string, profile_id string").repartition(parts)
    got = {(r.external_key, r.profile_id): r.shard for r in
           delivery_ops.assign_shards(df, ["external_key", "profile_id"], target, num_partitions=parts).collect()}
    assert got == brute_force_shards(keys, target)


def test_shard_sizes_of_worked_examples():
    assert delivery_ops.shard_count_and_size(29999, 20000) == (1, 29999)
    assert delivery_ops.shard_count_and_size(30000, 20000) == (2, 15000)
    assert delivery_ops.shard_count_and_size(50000, 20000) == (3, 16666)
    assert delivery_ops.shard_count_and_size(9999, 20000) == (1, 9999)


def test_merges_are_idempotent(spark):
    t = Tables(spark, data_dir("sf0.01"))
    coded = t.coded_extract
    dem = labels.coded_demographic_labels(coded, t.variable_dictionary)
    once = state.merge_demographics(t.user_demographics, dem)
    assert_same_rows(state.merge_demographics(once, dem).collect(), once.collect())
    cfg = labels.DEFAULT
    ints = labels.coded_interest_labels(coded, t.variable_dictionary, t.interest_keep_list, cfg)
    once = state.merge_interests(t.user_interests, ints)
    assert_same_rows(state.merge_interests(once, ints).collect(), once.collect())


def test_files_one_at_a_time_equal_all_at_once(spark):
    t = Tables(spark, data_dir("sf0.01"))
    coded = t.coded_extract
    names = sorted((r.file_name for r in coded.select("file_name").distinct().collect()),
                   key=lambda n: (n.split("_")[2], n))
    dem_labels = labels.coded_demographic_labels(coded, t.variable_dictionary)
    int_labels = labels.coded_interest_labels(coded, t.variable_dictionary, t.interest_keep_list, labels.DEFAULT)
    dem, ints = t.user_demographics, t.user_interests
    for name in names:
        dem = state.merge_demographics(dem, dem_labels.where(F.col("file_name") == name))
        ints = state.merge_interests(ints, int_labels.where(F.col("file_name") == name))
    assert_same_rows(dem.collect(), state.merge_demographics(t.user_demographics, dem_labels).collect())
    assert_same_rows(ints.collect(), state.merge_interests(t.user_interests, int_labels).collect())


def test_missing_keep_list_code_fails(spark):
    t = Tables(spark, data_dir("sf0.01"))
    keep = spark.createDataFrame([("I001",), ("X999",)], "code string")
    with pytest.raises(ValueError, match="X999"):
        labels.coded_interest_labels(t.coded_extract, t.variable_dictionary, keep, labels.DEFAULT)


def _split_by_file(spark, base, folder):
    """One Parquet file per extract file, written in reverse name order."""
    coded = spark.read.parquet(os.path.join(base, "coded_extract.parquet"))
    names = sorted((r.file_name for r in coded.select("file_name").distinct().collect()), reverse=True)
    for i, name in enumerate(names):
        coded.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(folder, f"f{i}"))
    return [os.path.join(folder, f"f{i}") for i in range(len(names))]


def test_quoted_csv_round_trip(spark, tmp_path):
    # Field values made up for the test: separators, quotes and edge spaces.
    rows = [("u;1", "2024-01-01 00:00:00", ' "quoted" ', 0.5), ("u2", None, "  ", None), ("u3", "", "x", 1e-05)]
    df = spark.createDataFrame(rows, "user_id string, created_at string, last_update string, D01 double")
    path = str(tmp_path / "out")
    files.write_quoted_csv(df, path)
    text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    assert '"u;1"' in text and '" ""quoted"" "' in text and '"  "' in text
    back = files.read_extracts(spark, path, files.coded_schema(["D01"]))
    got = sorted((r.user_id, r.last_update, r.D01) for r in back.collect())
    assert got == sorted((u, lu, v) for u, _, lu, v in rows)


def test_concat_rejects_mismatched_headers(spark):
    a = spark.createDataFrame([("u", 1.0)], "user_id string, D01 double")
    b = spark.createDataFrame([(2.0, "v")], "D01 double, user_id string")
    c = spark.createDataFrame([("w", 3.0)], "user_id string, D02 double")
    assert sorted(files.concat_extracts([a, b]).collect()) == sorted([("u", 1.0), ("v", 2.0)])
    with pytest.raises(ValueError):
        files.concat_extracts([a, c])


def test_approx_audience_within_bounds(spark):
    base = data_dir("sf0.01")
    exact = {(r.kind, r.category, r.subcategory): r.users for r in labels.audience_size_by_segment(spark, base).collect()}
    approx = {(r.kind, r.category, r.subcategory): r.users
              for r in labels.approx_audience_size_by_segment(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(2, 0.05 * v)


def test_foreign_headers_are_repaired(spark, tmp_path):
    # A made-up extract file with headers as another tool writes them.
    path = tmp_path / "AUDX_20240101000000_20240101235959.csv"
    path.write_text('"Member";"Created.timestamp";"Last.Update";"D01"\n'
                    '"u1";"2024-01-01 00:00:00";"2024-01-01 10:00:00";"0.5"\n'
                    '"u2";"";"2024-01-01 11:00:00";""\n')
    df = files.read_extracts(spark, str(tmp_path), files.coded_schema(["D01"]), header_names={
        "Member": "user_id", "Created.timestamp": "created_at", "Last.Update": "last_update"})
    assert df.columns == ["file_name", "user_id", "created_at", "last_update", "D01"]
    rows = sorted(df.collect())
    assert rows[0].user_id == "u1" and rows[0].D01 == 0.5 and rows[0].file_name == path.name
    assert rows[1].D01 is None


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_times_are_utc_whatever_the_session_zone(spark, zone):
    import datetime as dt

    from cohortline.functions.columns import epoch_ms_day, format_epoch_ms

    values = [0, 1, 999, 1600000000000, 1700000000999, 1704239999999, 1704240000000, -1, -86400001, None]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(v,) for v in values], "ms long").select(
            "ms", format_epoch_ms("ms").alias("text"), epoch_ms_day("ms").alias("day")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for r in rows:
        if r.ms is None:
            assert r.text is None and r.day is None
            continue
        t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.ms)
        assert r.text == t.strftime("%Y-%m-%d %H:%M:%S")
        assert r.day == int(t.strftime("%Y%m%d"))
