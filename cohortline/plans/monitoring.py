"""Monitoring the score feed and storing scores by cohort day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.config import DEFAULT, RunConfig
from cohortline.functions import attribute_name
from cohortline.functions.columns import epoch_ms_day
from cohortline.operators.snapshot import votes_as_of, votes_as_of_instant, votes_as_of_since
from cohortline.schemas import SCORES, VOTES
from cohortline.session import dataset_tag, fresh_dir, use_utc
from cohortline.sources.store import overwrite_partitions
from cohortline.sources.tables import Tables

ATTRIBUTE_DAILY_MEANS_SQL = """
SELECT cohort, parent_name || ':' || name AS attribute, count(*) AS rows,
       count(CASE WHEN NOT isnan(value) THEN 1 END) AS valued,
       avg(CASE WHEN NOT isnan(value) THEN value END) AS mean,
       count(DISTINCT profile_id) AS profiles
FROM scores WHERE parent_name IS NOT NULL AND name IS NOT NULL
GROUP BY cohort, parent_name || ':' || name"""

LATE_SCORE_ROWS_SQL = """
WITH d AS (
  SELECT *, CAST(strftime(make_timestamp(update_ms * 1000), '%Y%m%d') AS INTEGER) AS update_day FROM scores)
SELECT cohort, update_day, count(*) AS rows, count(DISTINCT profile_id) AS profiles,
       count(DISTINCT (profile_id, update_ms)) AS updates
FROM d WHERE update_day < cohort GROUP BY cohort, update_day"""

STORE_SCORES_BY_COHORT_SQL = """
SELECT profile_id, update_ms, cohort, parent_name, name,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM scores"""


def feed_means(scores: DataFrame) -> DataFrame:
    """Per cohort and attribute: rows, rows with a value, their mean and distinct profiles."""
    rows = scores.where(F.col("parent_name").isNotNull() & F.col("name").isNotNull())
    return rows.groupBy("cohort", attribute_name("parent_name", "name").alias("attribute")).agg(
        F.count("*").alias("rows"), F.count("value").alias("valued"), F.avg("value").alias("mean"),
        F.count_distinct("profile_id").alias("profiles"))


def late_rows(scores: DataFrame) -> DataFrame:
    """Rows landing in a cohort later than their update's UTC day."""
    dated = scores.withColumn("update_day", epoch_ms_day("update_ms"))
    return (dated.where(F.col("update_day") < F.col("cohort"))
            .groupBy("cohort", "update_day").agg(
                F.count("*").alias("rows"), F.count_distinct("profile_id").alias("profiles"),
                F.count_distinct("profile_id", "update_ms").alias("updates")))


def distinct_estimates(scores: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct profiles and updates per cohort (HyperLogLog++).

    The sketches merge map-side, so no per-profile shuffle is needed.
    """
    update = F.xxhash64("profile_id", "update_ms")
    return scores.groupBy("cohort").agg(
        F.approx_count_distinct("profile_id", rsd=rsd).cast("long").alias("profiles"),
        F.approx_count_distinct(update, rsd=rsd).cast("long").alias("updates"))


def score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact value count and approximate median and 90th percentile per attribute.

    ``percentile_approx`` keeps a mergeable sketch whose rank error is at most
    n / accuracy.
    """
    rows = scores.where(F.col("parent_name").isNotNull() & F.col("name").isNotNull()
                        & F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (rows.groupBy(attribute_name("parent_name", "name").alias("attribute"))
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("attribute", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def update_index(scores: DataFrame) -> DataFrame:
    """Distinct ``(profile_id, update_ms, cohort)`` with the update's UTC day.

    An update's rows may land in several cohorts; this index says which, so a
    snapshot of chosen updates reads only those cohorts' partitions.
    """
    return (scores.select("profile_id", "update_ms", "cohort").distinct()
            .withColumn("update_day", epoch_ms_day("update_ms")))


def store_scores(scores: DataFrame, path: str) -> None:
    """Store scores partitioned by cohort, plus the update index.

    Only the cohorts present in ``scores`` are replaced. The index is
    partitioned by (update day, cohort) and replaced the same way, so it always
    lists every cohort an update has rows in; an entry left from an earlier load
    of a cohort only costs reading one extra partition.
    """
    cols = [f.name for f in SCORES.fields]
    # Rows of a day are written together, but a large day is split over tasks.
    overwrite_partitions(scores.select(*cols).hint("rebalance", "cohort"), f"{path}/scores", ["cohort"])
    overwrite_partitions(update_index(scores), f"{path}/update_index", ["update_day", "cohort"])


def read_stored_scores(spark: SparkSession, path: str, cohort: int | None = None) -> DataFrame:
    """Stored scores, optionally one cohort (pruned to its partition)."""
    df = spark.read.parquet(f"{path}/scores")
    if cohort is not None:
        df = df.where(F.col("cohort") == cohort)
    return df.select(*[f.name for f in SCORES.fields])


def read_update_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/update_index")


def store_votes(votes: DataFrame, path: str, start_ms: int) -> None:
    """Store votes by month, and every profile's latest votes at ``start_ms``, from which later days can start."""
    month = F.floor(epoch_ms_day("update_ms") / 100).cast("int")
    stored = votes.select(*VOTES.names, month.alias("vote_month"))
    overwrite_partitions(stored.hint("rebalance", "vote_month"), f"{path}/votes", ["vote_month"])
    latest = votes_as_of_instant(votes, start_ms).withColumn("start_ms", F.lit(start_ms).cast("long"))
    overwrite_partitions(latest, f"{path}/latest", ["start_ms"])


def stored_votes_as_of(identities: DataFrame, path: str) -> DataFrame:
    """The identities' latest votes, from the newest starting point that :func:`store_votes` left in ``path``.

    Whole months are skipped that the identities' updates don't need.
    """
    spark = identities.sparkSession
    votes = spark.read.schema(T.StructType([*VOTES.fields, T.StructField("vote_month", T.IntegerType())])).parquet(
        f"{path}/votes")
    latest = spark.read.schema("profile_id string, brand_id long, vote_ms long, vote double, start_ms long").parquet(
        f"{path}/latest")
    start_ms = latest.agg(F.max("start_ms")).first()[0]
    if start_ms is None:  # nobody had voted yet
        return votes_as_of(identities, votes)
    month = int(dt.datetime.fromtimestamp(start_ms / 1000, dt.timezone.utc).strftime("%Y%m"))
    return votes_as_of_since(
        identities, latest.where(F.col("start_ms") == start_ms),
        votes.where((F.col("vote_month") >= month) & (F.col("update_ms") > start_ms)),
        votes.where((F.col("vote_month") <= month) & (F.col("update_ms") <= start_ms)), start_ms)


def new_score_store(spark: SparkSession, base_dir: str) -> str:
    """A folder for this run's store; results that earlier runs returned are read from theirs."""
    return fresh_dir(spark, "scores_by_cohort", dataset_tag(base_dir))


# --- jobs ------------------------------------------------------------------------------

def attribute_daily_means(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per cohort day and attribute, how many scores arrived and their mean."""
    return feed_means(Tables(spark, base_dir).scores)


def late_score_rows(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Score rows landing after their update's day, per cohort and update day."""
    use_utc(spark)
    return late_rows(Tables(spark, base_dir).scores)


def approx_distinct_profiles_per_cohort(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Approximate distinct profiles and updates per cohort day."""
    return distinct_estimates(Tables(spark, base_dir).scores)


def approx_score_quantiles(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Approximate median and 90th percentile of each attribute's scores."""
    return score_quantiles(Tables(spark, base_dir).scores)


def store_scores_by_cohort(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Load every score row into the cohort-partitioned table and read it back."""
    path = new_score_store(spark, base_dir)
    store_scores(Tables(spark, base_dir).scores, path)
    return read_stored_scores(spark, path)
