"""Physical-plan checks: filters reach the scan, no Python or Cartesian steps."""

import pytest

from cohortline.config import DEFAULT
from cohortline.plans import extract, identity, labels, monitoring
from cohortline.sources.tables import Tables
from tests.helpers import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    identity.daily_key_candidates, identity.dropped_profile_reasons, extract.votes_as_of_time,
    extract.profile_snapshot_as_of, labels.demographic_labels, labels.interest_labels,
    labels.decoded_long_scores, monitoring.attribute_daily_means, monitoring.late_score_rows,
])
def test_no_python_or_cartesian_steps(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    for word in FORBIDDEN:
        assert word not in text, word


def test_cohort_filter_reaches_the_scan(spark):
    df = identity.day_updates(Tables(spark, data_dir("sf0.01")), DEFAULT)
    text = plan_text(df)
    assert "EqualTo(cohort,20240615)" in text


def test_scan_reads_only_needed_columns(spark):
    df = identity.day_updates(Tables(spark, data_dir("sf0.01")), DEFAULT)
    text = plan_text(df)
    assert "value:double" not in text and "name:string" not in text.replace("parent_name:string", "")


def test_windows_are_partitioned(spark):
    df = extract.score_snapshot(spark, data_dir("sf0.01"))
    assert "Window" not in plan_text(df)
    text = plan_text(labels.demographic_labels(spark, data_dir("sf0.01")))
    assert "Window" not in text


def test_indexed_snapshot_reads_only_needed_cohorts(spark, tmp_path):
    import dataclasses

    from cohortline.plans import monitoring
    from tests.helpers import assert_same_rows

    base = data_dir("sf0.01")
    store = str(tmp_path / "store")
    monitoring.store_scores(Tables(spark, base).scores, store)
    cfg = dataclasses.replace(DEFAULT, score_store=store)
    assert_same_rows(extract.score_snapshot(spark, base, cfg).collect(), extract.score_snapshot(spark, base).collect())
    assert_same_rows(extract.daily_extract(spark, base, cfg).collect(), extract.daily_extract(spark, base).collect())
    ids = identity.stored_identities(spark, base, cfg)
    text = plan_text(extract.day_snapshot(Tables(spark, base), cfg, ids))
    scan = [line for line in text.split("\n") if "FileScan" in line and "parent_name" in line][0]
    assert "PartitionFilters: [cohort" in scan and " IN (" in scan


def test_latest_rows_are_limited_before_the_shuffle(spark):
    df = extract.votes_as_of_time(spark, data_dir("sf0.01"))
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    assert "WindowGroupLimit" in final and "Partial" in final
    assert sum(1 for line in final.split("\n") if "FileScan" in line and "votes.parquet" in line) == 1
