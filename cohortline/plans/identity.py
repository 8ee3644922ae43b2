"""Daily identities: which profiles changed on a day and which customer keys they resolve to.

The SQL constants state each expected result over the source tables with the
default parameters (cohort 20240615, tenant ``shop``, links after 20231231,
keys longer than 15 characters); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.config import DEFAULT, RunConfig
from cohortline.operators import identity as ops
from cohortline.session import use_utc
from cohortline.sources.store import config_table, cut_lineage
from cohortline.sources.tables import Tables

UPDATES_CTE = """
updates AS (
  SELECT u.profile_id, u.update_ms, p.created_ms
  FROM (SELECT profile_id, max(update_ms) AS update_ms FROM scores
        WHERE cohort = 20240615 AND parent_name ILIKE 'demographics%'
        GROUP BY profile_id) u
  JOIN (SELECT DISTINCT profile_id, created_ms FROM profiles WHERE application = 'shop') p
    USING (profile_id))"""

CANDIDATES_CTE = UPDATES_CTE + """,
valid_links AS (
  SELECT DISTINCT external_key, profile_id FROM key_links
  WHERE length(external_key) > 15 AND link_day > 20231231),
candidates AS (
  SELECT l.external_key, u.profile_id, u.update_ms, u.created_ms
  FROM updates u JOIN valid_links l USING (profile_id))"""

IDENTITIES_CTE = CANDIDATES_CTE + """,
span AS (
  SELECT external_key, min(created_ms) AS created_ms, max(update_ms) AS update_ms
  FROM candidates GROUP BY external_key),
identities AS (
  SELECT c.external_key, c.profile_id, s.created_ms, s.update_ms
  FROM candidates c JOIN span s
    ON c.external_key = s.external_key AND c.update_ms = s.update_ms)"""

DAILY_PROFILE_UPDATES_SQL = "WITH" + UPDATES_CTE + "\nSELECT profile_id, update_ms, created_ms FROM updates"
DAILY_KEY_CANDIDATES_SQL = ("WITH" + CANDIDATES_CTE +
                            "\nSELECT external_key, profile_id, update_ms, created_ms FROM candidates")
DAILY_IDENTITIES_SQL = ("WITH" + IDENTITIES_CTE +
                        "\nSELECT external_key, profile_id, created_ms, update_ms FROM identities")

DROPPED_PROFILE_REASONS_SQL = "WITH" + IDENTITIES_CTE + """,
universe AS (
  SELECT DISTINCT profile_id FROM scores
  WHERE cohort = 20240615 AND parent_name ILIKE 'demographics%')
SELECT u.profile_id,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM profiles p WHERE p.profile_id = u.profile_id) THEN 'no_profile_row'
    WHEN NOT EXISTS (SELECT 1 FROM profiles p WHERE p.profile_id = u.profile_id
                     AND p.application = 'shop') THEN 'other_application'
    WHEN NOT EXISTS (SELECT 1 FROM key_links k WHERE k.profile_id = u.profile_id) THEN 'no_link'
    WHEN NOT EXISTS (SELECT 1 FROM valid_links k WHERE k.profile_id = u.profile_id) THEN 'no_valid_link'
    WHEN NOT EXISTS (SELECT 1 FROM identities i WHERE i.profile_id = u.profile_id) THEN 'lost_to_newer'
    ELSE 'kept' END AS reason
FROM universe u"""

_ALL_COHORTS_CTE = """
updates AS (
  SELECT u.cohort, u.profile_id, u.update_ms, p.created_ms
  FROM (SELECT cohort, profile_id, max(update_ms) AS update_ms FROM scores
        WHERE parent_name ILIKE 'demographics%' GROUP BY cohort, profile_id) u
  JOIN (SELECT DISTINCT profile_id, created_ms FROM profiles WHERE application = 'shop') p
    USING (profile_id)),
valid_links AS (
  SELECT DISTINCT external_key, profile_id FROM key_links
  WHERE length(external_key) > 15 AND link_day > 20231231),
candidates AS (
  SELECT u.cohort, l.external_key, u.profile_id, u.update_ms, u.created_ms
  FROM updates u JOIN valid_links l USING (profile_id)),
span AS (
  SELECT cohort, external_key, min(created_ms) AS created_ms, max(update_ms) AS update_ms
  FROM candidates GROUP BY cohort, external_key),
identities AS (
  SELECT c.cohort, c.external_key, c.profile_id, s.created_ms, s.update_ms
  FROM candidates c JOIN span s
    ON c.cohort = s.cohort AND c.external_key = s.external_key AND c.update_ms = s.update_ms)"""

DAILY_RUN_COUNTS_SQL = "WITH" + _ALL_COHORTS_CTE + """
SELECT d.cohort,
  (SELECT count(*) FROM updates x WHERE x.cohort = d.cohort) AS profiles,
  (SELECT count(*) FROM candidates x WHERE x.cohort = d.cohort) AS candidates,
  (SELECT count(DISTINCT external_key) FROM identities x WHERE x.cohort = d.cohort) AS keys,
  (SELECT count(*) FROM identities x WHERE x.cohort = d.cohort) AS identities
FROM (SELECT DISTINCT cohort FROM scores) d"""

KEY_PROFILE_TIES_SQL = "WITH" + _ALL_COHORTS_CTE + """
SELECT cohort, external_key, count(*) AS profiles, max(update_ms) AS update_ms,
       list_sort(list(profile_id)) AS profile_ids
FROM identities GROUP BY cohort, external_key HAVING count(*) >= 2"""

STREAM_DAILY_IDENTITIES_SQL = ("WITH" + _ALL_COHORTS_CTE +
                               "\nSELECT cohort, external_key, profile_id, created_ms, update_ms FROM identities")

FORCED_KEY_IDENTITIES_SQL = "WITH" + CANDIDATES_CTE + """,
forced_keys AS (SELECT DISTINCT external_key FROM key_links WHERE length(external_key) <= 15),
forced_links AS (
  SELECT DISTINCT k.external_key, k.profile_id FROM key_links k JOIN forced_keys f USING (external_key)),
newest AS (SELECT profile_id, max(update_ms) AS update_ms FROM scores GROUP BY profile_id),
forced AS (
  SELECT fl.external_key, fl.profile_id, n.update_ms, p.created_ms
  FROM forced_links fl JOIN newest n USING (profile_id)
  JOIN (SELECT DISTINCT profile_id, created_ms FROM profiles) p USING (profile_id)),
all_candidates AS (
  SELECT DISTINCT * FROM (SELECT external_key, profile_id, update_ms, created_ms FROM candidates
                          UNION ALL SELECT external_key, profile_id, update_ms, created_ms FROM forced)),
span AS (
  SELECT external_key, min(created_ms) AS created_ms, max(update_ms) AS update_ms
  FROM all_candidates GROUP BY external_key)
SELECT c.external_key, c.profile_id, s.created_ms, s.update_ms
FROM all_candidates c JOIN span s ON c.external_key = s.external_key AND c.update_ms = s.update_ms"""


# --- building blocks over DataFrames ---------------------------------------

def day_scores(t: Tables, cfg: RunConfig) -> DataFrame:
    """The cohort's score rows, or those of a range of cohorts: only their partitions of the score store
    when configured, else the raw table with the cohort filter pushed to its scan."""
    scores = t.spark.read.parquet(f"{cfg.score_store}/scores") if cfg.score_store else t.scores
    if cfg.first_cohort is None:
        return ops.filter_cohort(scores, cfg.cohort)
    return ops.filter_cohort_range(scores, cfg.first_cohort, cfg.cohort)


def day_updates(t: Tables, cfg: RunConfig) -> DataFrame:
    return ops.profile_updates(day_scores(t, cfg), t.profiles, cfg.application, cfg.include_pattern)


def valid_links(t: Tables, cfg: RunConfig) -> DataFrame:
    return ops.filter_valid_links(t.key_links, cfg.link_cutoff_day, cfg.min_key_chars_exclusive)


def day_candidates(t: Tables, cfg: RunConfig) -> DataFrame:
    return ops.attach_external_keys(day_updates(t, cfg), valid_links(t, cfg))


def day_identities(t: Tables, cfg: RunConfig) -> DataFrame:
    """The day's identities. The candidates feed three branches of the
    resolution (key span, newest update, join-back), so they are materialised
    once instead of scanning profiles and links three times."""
    return ops.resolve_identities(cut_lineage(day_candidates(t, cfg)))


def identities_by_cohort(scores: DataFrame, profiles: DataFrame, links: DataFrame,
                         cfg: RunConfig) -> dict[str, DataFrame]:
    """Updates, candidates and identities of every cohort present in ``scores``."""
    group = ["cohort"]
    updates = ops.profile_updates(scores, profiles, cfg.application, cfg.include_pattern, group)
    candidates = ops.attach_external_keys(
        updates, ops.filter_valid_links(links, cfg.link_cutoff_day, cfg.min_key_chars_exclusive), group)
    candidates = cut_lineage(candidates)
    identities = ops.resolve_identities(candidates, group)
    return {"updates": updates, "candidates": candidates, "identities": identities}


def stored_identities(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Resolve the day's identities, store them as a table and read it back.

    Later stages read the stored table, so the resolution runs once and its
    lineage ends there.
    """
    use_utc(spark)
    path = config_table(spark, "identities", base_dir, cfg).commit(day_identities(Tables(spark, base_dir), cfg))
    return spark.read.parquet(path)


# --- jobs --------------------------------------------------------------------

def daily_profile_updates(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Profiles of the tenant updated on the cohort day, with their newest
    qualifying update and creation time."""
    return day_updates(Tables(spark, base_dir), cfg)


def daily_key_candidates(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Links from the day's updated profiles to valid external keys."""
    return day_candidates(Tables(spark, base_dir), cfg)


def daily_identities(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each key active on the day resolved to its newest profile(s), stored as a table."""
    return stored_identities(spark, base_dir, cfg)


def forced_key_identities(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Daily identities with listed keys forced in whatever their day, tenant,
    length or link date. By default every key of at most 15 characters."""
    t = Tables(spark, base_dir)
    links = t.key_links
    if cfg.forced_keys is None:
        keys = links.where(F.char_length("external_key") <= cfg.min_key_chars_exclusive) \
            .select("external_key").distinct()
    else:
        keys = spark.createDataFrame([(k,) for k in cfg.forced_keys], "external_key string")
    forced = ops.forced_candidates(keys, links, t.scores, t.profiles)
    return ops.resolve_identities(cut_lineage(ops.force_include_keys(day_candidates(t, cfg), forced)))


def dropped_profile_reasons(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """For each profile updated on the day, the first rule that kept it out of
    the extract, or ``kept``."""
    t = Tables(spark, base_dir)
    universe = ops.filter_namespace(ops.filter_cohort(t.scores, cfg.cohort), cfg.include_pattern) \
        .select("profile_id").distinct()
    # Each lookup is first reduced to the day's profiles, so no whole table is shuffled.
    mine = universe.select("profile_id")
    profiles = (t.profiles.join(mine, "profile_id", "left_semi")
                .select("profile_id", (F.col("application") == F.lit(cfg.application)).alias("_same"))
                .groupBy("profile_id").agg(F.max(F.coalesce("_same", F.lit(False))).alias("same_app")))
    linked = (t.key_links.join(mine, "profile_id", "left_semi").select("profile_id").distinct()
              .withColumn("has_link", F.lit(True)))
    valid = (valid_links(t, cfg).join(mine, "profile_id", "left_semi").select("profile_id").distinct()
             .withColumn("has_valid", F.lit(True)))
    kept = day_identities(t, cfg).select("profile_id").distinct().withColumn("kept", F.lit(True))
    flags = (universe.join(profiles, "profile_id", "left").join(linked, "profile_id", "left")
             .join(valid, "profile_id", "left").join(kept, "profile_id", "left"))
    reason = (F.when(F.col("same_app").isNull(), "no_profile_row")
              .when(~F.col("same_app"), "other_application")
              .when(F.col("has_link").isNull(), "no_link")
              .when(F.col("has_valid").isNull(), "no_valid_link")
              .when(F.col("kept").isNull(), "lost_to_newer")
              .otherwise("kept"))
    return flags.select("profile_id", reason.alias("reason"))


def daily_run_counts(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per cohort day: qualifying profiles, candidate links, keys and identities."""
    t = Tables(spark, base_dir)
    scores = t.scores
    parts = identities_by_cohort(scores, t.profiles, t.key_links, cfg)
    days = scores.select("cohort").distinct()
    profiles = parts["updates"].groupBy("cohort").agg(F.count("*").alias("profiles"))
    candidates = parts["candidates"].groupBy("cohort").agg(F.count("*").alias("candidates"))
    identities = parts["identities"].groupBy("cohort").agg(
        F.count_distinct("external_key").alias("keys"), F.count("*").alias("identities"))
    out = (days.join(profiles, "cohort", "left").join(candidates, "cohort", "left")
           .join(identities, "cohort", "left"))
    return out.select("cohort", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                  for c in ("profiles", "candidates", "keys", "identities")])


def key_profile_ties(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Keys that resolve to several profiles on a day because their newest updates tie."""
    t = Tables(spark, base_dir)
    identities = identities_by_cohort(t.scores, t.profiles, t.key_links, cfg)["identities"]
    keys = ["cohort", "external_key"]
    tied = (identities.groupBy(*keys).agg(F.count("*").alias("profiles"), F.max("update_ms").alias("update_ms"))
            .where(F.col("profiles") >= 2))
    # Arrays are built only for the tied keys, which are the report itself.
    arrays = (identities.join(tied.select(*keys), keys, "left_semi").groupBy(*keys)
              .agg(F.array_sort(F.collect_list("profile_id")).alias("profile_ids")))
    return tied.join(arrays, keys).select(*keys, "profiles", "update_ms", "profile_ids")
