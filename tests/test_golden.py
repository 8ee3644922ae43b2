"""The hand-worked dataset end to end: identities, extract, labels, delivery."""

import os
import tempfile

import pytest

from cohortline.plans import daily, delivery, extract, identity
from tests import golden
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def base(spark):
    return golden.write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_identities(spark, base):
    got = identity.daily_identities(spark, base, golden.CONFIG).collect()
    assert_same_rows(got, golden.EXPECTED_IDENTITIES)


def test_extract_matches_layout_and_values(spark, base):
    df = extract.daily_extract(spark, base, golden.CONFIG)
    assert df.columns == golden.LAYOUT
    assert_same_rows(df.collect(), golden.EXPECTED_EXTRACT)


def test_dropped_reasons(spark, base):
    got = dict(identity.dropped_profile_reasons(spark, base, golden.CONFIG).collect())
    assert got == {"p1": "kept", "p2": "lost_to_newer", "p3": "kept", "p4": "kept", "p5": "other_application",
                   "p6": "no_valid_link", "p7": "no_valid_link", "p9": "kept"}


def test_votes_as_of_counts_exact_update_only(spark, base):
    got = extract.votes_as_of_update(spark, base, golden.CONFIG).collect()
    assert_same_rows(got, [("p1", 1, 1704160800000, 1.0), ("p1", 3, 1704067200000, 1.0),
                           ("p3", 2, 1704067200000, 1.0), ("p4", 2, 1704067200000, 0.0)])


def test_daily_run_labels(spark, base):
    out = daily.run_day(spark, base, golden.CONFIG)
    assert_same_rows(out.demographics.select("user_id", "category", "subcategory").collect(),
                     golden.EXPECTED_DEMOGRAPHICS)
    assert_same_rows(out.interests.select("user_id", "category", "subcategory").collect(),
                     golden.EXPECTED_INTERESTS)
    manifest = [r["value"] for r in spark.read.text(out.delivery["manifest"]).collect()]
    assert manifest == ["AUDX_20240102000000_20240102235959.enc;5",
                        "AUDX_PROFILE_HEADER_20240102000000_20240102235959.enc;1399"]


def test_delivery_file_is_quoted_and_ordered(spark, base):
    out = delivery.package(spark, base, golden.CONFIG)
    text = spark.read.text(out["data"] + "/*.csv", wholetext=True).collect()
    assert len(text) == 1
    lines = text[0]["value"].split("\n")
    assert lines[-1] == ""
    assert lines[0] == '"user_id";"created_at";"last_update";"D01";"D02";"I01";"I02";"I03"'
    assert [line.split(";")[0] for line in lines[1:-1]] == ['"p1"', '"p3"', '"p4"', '"p9"']
    assert lines[3] == '"p4";"2022-04-15 05:20:00";"2024-01-02 04:00:00";"";"0.0";"";"";""'


def test_shop_brand_with_two_names_fails(spark, tmp_path):
    base = golden.write_tables(spark, str(tmp_path))
    spark.createDataFrame([(1, "Acme", "shop"), (1, "ACME Ltd", "shop"), (2, "Bolt", "shop")],
                          "brand_id long, name string, application string") \
        .write.mode("overwrite").parquet(str(tmp_path / "brands.parquet"))
    with pytest.raises(Exception, match="two names"):
        extract.shop_brand_names(spark, str(tmp_path), golden.CONFIG).collect()


def test_other_tenant_brand_conflict_is_ignored(spark, base):
    rows = extract.shop_brand_names(spark, base, golden.CONFIG).orderBy("brand_id").collect()
    assert [(r.brand_id, r.vote_column) for r in rows] == [(1, "votes:acme"), (2, "votes:bolt")]


def test_encryption_round_trip(spark, base, tmp_path):
    out = delivery.package(spark, base, golden.CONFIG)
    key = bytes(range(1, 33))
    keys = str(tmp_path / "keys")
    spark.createDataFrame([("k", key)], "key_id string, key binary").write.parquet(keys)
    enc = delivery.encrypt_delivery(spark, out["data"], keys, "k")
    from pyspark.sql import functions as F
    plain = enc.select("file_name", "line_no",
                       F.aes_decrypt("payload", F.lit(key), F.lit("CBC")).cast("string").alias("line"))
    rows = sorted(plain.collect(), key=lambda r: r.line_no)
    text = spark.read.text(out["data"] + "/*.csv", wholetext=True).first()["value"]
    assert [r.line for r in rows] == text.split("\n")[:-1]
    assert {r.file_name for r in rows} == {"AUDX_20240102000000_20240102235959.enc"}
    again = delivery.encrypt_delivery(spark, out["data"], keys, "k").orderBy("line_no").collect()
    assert [r.payload for r in again] != [r.payload for r in sorted(enc.collect(), key=lambda r: r.line_no)]


def test_files_have_their_own_names(spark, base):
    out = delivery.package(spark, base, golden.CONFIG)
    folder = out["folder"].removeprefix("file:")
    assert os.listdir(f"{folder}/data") and all(os.path.isfile(f"{folder}/data/{f}") for f in os.listdir(f"{folder}/data"))
    names = {f for f in os.listdir(folder) + os.listdir(f"{folder}/data") if not f.startswith(".")}
    assert names == {"data", "AUDX_20240102_000000_001.txt", "AUDX_20240102000000_20240102235959.csv"}
    with open(f"{folder}/AUDX_20240102_000000_001.txt") as manifest:
        assert manifest.read().startswith("AUDX_20240102000000_20240102235959.enc;5\n")


def test_wide_shard_files(spark, base):
    out = delivery.package(spark, base, golden.CONFIG, write_wide_shards=True)
    folder = out["folder"] + "/shards"
    df = spark.read.option("header", True).csv(folder)
    assert df.columns[:len(golden.LAYOUT)] == golden.LAYOUT
    assert {r.file_name for r in df.select("_metadata.file_name").distinct().collect()} == {
        "audx-profile-20240102000000-20240102235959.csv"}
    assert [r.profile_id for r in df.collect()] == ["p1", "p3", "p4", "p9"]


def test_day_without_updates_keeps_states(spark, base):
    import dataclasses
    import datetime as dt

    cfg = dataclasses.replace(golden.CONFIG, run_date=dt.date(2024, 1, 20))
    assert extract.daily_extract(spark, base, cfg).count() == 0
    out = daily.run_day(spark, base, cfg)
    assert_same_rows(out.demographics.select("user_id", "category", "subcategory").collect(),
                     golden.DEMOGRAPHICS_BEFORE)
    assert_same_rows(out.interests.select("user_id", "category", "subcategory").collect(),
                     golden.INTERESTS_BEFORE)
    assert spark.read.text(out.delivery["manifest"]).count() == 0


def test_days_in_a_row_build_on_each_other(spark, base):
    import dataclasses
    import datetime as dt

    first, last = golden.CONFIG.run_date, golden.CONFIG.run_date + dt.timedelta(days=1)
    whole = daily.run_days(spark, base, first, last, golden.CONFIG)
    one = daily.run_day(spark, base, golden.CONFIG)
    split = daily.run_days(spark, base, last, last, golden.CONFIG, one)
    again = daily.run_day(spark, base, dataclasses.replace(golden.CONFIG, run_date=last), one)
    assert_same_rows(whole.rows().collect(), split.rows().collect())
    assert_same_rows(whole.rows().collect(), again.rows().collect())
    assert_same_rows(daily.run_days(spark, base, first, first, golden.CONFIG).rows().collect(), one.rows().collect())
