"""The daily wide extract and the reports built on it.

For each identity of the day, every score at its chosen update is pivoted into
one column per layout attribute, and each brand's latest vote at or before
that update into one column per vote column; the two halves are joined on the
external key and forced into the layout's columns and order.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.config import DEFAULT, RunConfig
from cohortline.functions.sqltext import ident
from cohortline.operators import reshape, snapshot
from cohortline.plans.identity import IDENTITIES_CTE, stored_identities
from cohortline.plans.monitoring import new_score_store, store_scores, store_votes, stored_votes_as_of
from cohortline.session import dataset_tag, fresh_dir, use_utc
from cohortline.sources.store import config_table
from cohortline.sources.tables import Tables

SNAPSHOT_CTE = IDENTITIES_CTE + """,
snapshot AS (
  SELECT i.external_key, i.profile_id,
         strftime(make_timestamp(i.created_ms * 1000), '%Y-%m-%d %H:%M:%S') AS created_at,
         strftime(make_timestamp(i.update_ms * 1000), '%Y-%m-%d %H:%M:%S') AS last_update,
         s.parent_name || ':' || s.name AS attribute,
         CASE WHEN isnan(s.value) THEN NULL ELSE s.value END AS value
  FROM identities i JOIN scores s ON s.profile_id = i.profile_id AND s.update_ms = i.update_ms
  WHERE s.parent_name IS NOT NULL AND s.name IS NOT NULL AND NOT (s.parent_name ILIKE 'tags_int%'))"""

SCORE_SNAPSHOT_SQL = ("WITH" + SNAPSHOT_CTE +
                      "\nSELECT external_key, profile_id, created_at, last_update, attribute, value FROM snapshot")

VOTES_CTE = SNAPSHOT_CTE + """,
as_of AS (SELECT DISTINCT profile_id, update_ms AS as_of_ms FROM identities),
eligible AS (
  SELECT v.profile_id, v.brand_id, v.update_ms, CASE WHEN isnan(v.vote) THEN NULL ELSE v.vote END AS vote
  FROM votes v JOIN as_of a USING (profile_id) WHERE v.update_ms <= a.as_of_ms),
latest AS (SELECT profile_id, brand_id, max(update_ms) AS update_ms FROM eligible GROUP BY 1, 2),
votes_as_of AS (
  SELECT e.profile_id, e.brand_id, e.update_ms AS vote_ms, e.vote
  FROM eligible e JOIN latest l USING (profile_id, brand_id, update_ms)),
shop_brands AS (
  SELECT DISTINCT brand_id, name, 'votes:' || lower(name) AS vote_column FROM brands WHERE application = 'shop'),
labelled AS (
  SELECT i.external_key, b.vote_column AS attribute, v.vote
  FROM votes_as_of v JOIN identities i USING (profile_id) JOIN shop_brands b USING (brand_id))"""

VOTES_AS_OF_UPDATE_SQL = "WITH" + VOTES_CTE + "\nSELECT profile_id, brand_id, vote_ms, vote FROM votes_as_of"
SHOP_BRAND_NAMES_SQL = (
    "SELECT DISTINCT brand_id, name, 'votes:' || lower(name) AS vote_column FROM brands WHERE application = 'shop'")
LABELLED_VOTES_SQL = "WITH" + VOTES_CTE + "\nSELECT external_key, attribute, vote FROM labelled"

UNLISTED_ATTRIBUTES_SQL = "WITH" + SNAPSHOT_CTE + """
SELECT attribute, count(*) AS rows, count(DISTINCT (external_key, profile_id)) AS identities
FROM snapshot
WHERE value IS NOT NULL AND attribute NOT IN (SELECT column_name FROM extract_layout)
GROUP BY attribute"""

EXTRACT_FILL_RATES_SQL = "WITH" + VOTES_CTE + """,
rows_out AS (
  SELECT DISTINCT external_key, profile_id FROM snapshot
  WHERE value IS NOT NULL AND created_at IS NOT NULL),
cells AS (
  SELECT DISTINCT external_key, profile_id, attribute FROM snapshot
  WHERE value IS NOT NULL AND created_at IS NOT NULL
  UNION
  SELECT r.external_key, r.profile_id, l.attribute
  FROM rows_out r JOIN labelled l USING (external_key) WHERE l.vote IS NOT NULL)
SELECT x.position, x.column_name, count(c.attribute) AS filled,
       (SELECT count(*) FROM rows_out) AS rows,
       CASE WHEN (SELECT count(*) FROM rows_out) = 0 THEN NULL
            ELSE count(c.attribute) / (SELECT count(*) FROM rows_out) END AS share
FROM extract_layout x LEFT JOIN cells c ON c.attribute = x.column_name
WHERE x.position >= 5
GROUP BY x.position, x.column_name"""

PROFILE_SNAPSHOT_AS_OF_SQL = """
WITH newest AS (
  SELECT profile_id, max(update_ms) AS update_ms FROM scores WHERE update_ms <= 1719705600000 GROUP BY profile_id)
SELECT s.profile_id, s.update_ms, s.parent_name || ':' || s.name AS attribute, avg(s.value) AS value
FROM scores s JOIN newest n USING (profile_id, update_ms)
WHERE s.parent_name IS NOT NULL AND s.name IS NOT NULL AND NOT (s.parent_name ILIKE 'tags_int%')
  AND s.value IS NOT NULL AND NOT isnan(s.value)
GROUP BY 1, 2, 3"""

VOTES_AS_OF_TIME_SQL = """
WITH eligible AS (SELECT * FROM votes WHERE update_ms <= 1719705600000),
latest AS (SELECT profile_id, brand_id, max(update_ms) AS update_ms FROM eligible GROUP BY 1, 2)
SELECT e.profile_id, e.brand_id, e.update_ms AS vote_ms, CASE WHEN isnan(e.vote) THEN NULL ELSE e.vote END AS vote
FROM eligible e JOIN latest USING (profile_id, brand_id, update_ms)"""

BRAND_NAME_CONFLICTS_SQL = """
WITH b AS (SELECT DISTINCT application, brand_id, name FROM brands)
SELECT application, 'id_with_two_names' AS kind, CAST(brand_id AS VARCHAR) AS subject,
       list_sort(list(DISTINCT name)) AS names
FROM b GROUP BY application, brand_id HAVING count(DISTINCT name) >= 2
UNION ALL
SELECT application, 'column_with_two_ids', 'votes:' || lower(name),
       list_sort(list(DISTINCT name))
FROM b GROUP BY application, 'votes:' || lower(name) HAVING count(DISTINCT brand_id) >= 2"""


# --- building blocks -----------------------------------------------------------

def layout_columns(layout: DataFrame) -> list[str]:
    """The layout's column names in position order."""
    rows = layout.select("position", "column_name").collect()
    return [r["column_name"] for r in sorted(rows, key=lambda r: r["position"])]


def split_layout(columns: list[str]) -> tuple[list[str], list[str], list[str]]:
    """Key columns (the first four), score attributes and vote columns."""
    keys, measures = columns[:4], columns[4:]
    votes = [c for c in measures if c.startswith("votes:")]
    scores = [c for c in measures if not c.startswith("votes:")]
    return keys, scores, votes


def day_snapshot(t: Tables, cfg: RunConfig, identities: DataFrame) -> DataFrame:
    """Scores at the identities' chosen updates, from any cohort.

    With a score store, only the cohorts listed for those updates in its index
    are read; otherwise the whole score table is joined.
    """
    if cfg.score_store:
        stored = t.spark.read.parquet(f"{cfg.score_store}/scores")
        index = t.spark.read.parquet(f"{cfg.score_store}/update_index")
        return snapshot.snapshot_scores_indexed(identities, stored, index, cfg.exclude_pattern)
    return snapshot.snapshot_scores(identities, t.scores, cfg.exclude_pattern)


def day_votes_as_of(t: Tables, cfg: RunConfig, identities: DataFrame) -> DataFrame:
    """Votes at the identities' chosen updates; with a vote store, from its starting point on."""
    if cfg.vote_store:
        return stored_votes_as_of(identities, cfg.vote_store)
    return snapshot.votes_as_of(identities, t.votes)


def day_labelled_votes(t: Tables, cfg: RunConfig, identities: DataFrame) -> DataFrame:
    brands = snapshot.distinct_brands(t.brands, cfg.application)
    return snapshot.label_votes(day_votes_as_of(t, cfg, identities), identities, brands)


def build_extract(t: Tables, cfg: RunConfig, identities: DataFrame, columns: list[str]) -> DataFrame:
    """The wide extract of ``identities`` in the given layout."""
    keys, score_cols, vote_cols = split_layout(columns)
    wide = reshape.pivot_scores(day_snapshot(t, cfg, identities), score_cols)
    if vote_cols:
        wide_votes = reshape.pivot_votes(day_labelled_votes(t, cfg, identities), vote_cols)
        wide = snapshot.attach_votes(wide, wide_votes)
    return reshape.conform_to_layout(wide, columns, keys)


def stored_extract(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Build the day's wide extract, write it and read it back."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    identities = stored_identities(spark, base_dir, cfg)
    columns = layout_columns(t.extract_layout)
    path = config_table(spark, "extract", base_dir, cfg).commit(build_extract(t, cfg, identities, columns))
    return spark.read.parquet(path).selectExpr(*[ident(c) for c in columns])


# --- jobs ------------------------------------------------------------------------

def score_snapshot(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every score of each identity's profile at exactly its chosen update, as long rows."""
    return day_snapshot(Tables(spark, base_dir), cfg, stored_identities(spark, base_dir, cfg))


def votes_as_of_update(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each identified profile's latest vote per brand at or before its chosen update."""
    return day_votes_as_of(Tables(spark, base_dir), cfg, stored_identities(spark, base_dir, cfg))


def incremental_votes_as_of_update(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT,
                                   days_before: int = 7) -> DataFrame:
    """:func:`votes_as_of_update` from everyone's latest votes some days before the run date, and later votes.

    Both are stored from the vote table first. Daily runs that share such a store (``vote_store``) don't read the
    history again.
    """
    use_utc(spark)
    start = dt.datetime.combine(cfg.run_date - dt.timedelta(days=days_before), dt.time(), dt.timezone.utc)
    path = fresh_dir(spark, "votes_by_month", dataset_tag(base_dir))
    store_votes(Tables(spark, base_dir).votes, path, int(start.timestamp() * 1000))
    return stored_votes_as_of(stored_identities(spark, base_dir, cfg), path)


def shop_brand_names(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The tenant's distinct brands and their vote columns; fails on an id with two names."""
    return snapshot.distinct_brands(Tables(spark, base_dir).brands, cfg.application)


def labelled_votes(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """As-of votes with each identity's external key and the brand's vote column."""
    return day_labelled_votes(Tables(spark, base_dir), cfg, stored_identities(spark, base_dir, cfg))


def daily_extract(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The day's wide extract: one row per identity with a scored value, layout columns in order."""
    return stored_extract(spark, base_dir, cfg)


def unlisted_attributes(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Snapshot attributes with values that no layout column carries, so dropped data is seen."""
    t = Tables(spark, base_dir)
    snap = day_snapshot(t, cfg, stored_identities(spark, base_dir, cfg)).where(F.col("value").isNotNull())
    listed = t.extract_layout.select(F.col("column_name").alias("attribute"))
    return (snap.join(listed, "attribute", "left_anti")
            .groupBy("attribute").agg(
                F.count("*").alias("rows"),
                F.count_distinct("external_key", "profile_id").alias("identities")))


def extract_fill_rates(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per layout column from position 5, how many extract rows carry a value."""
    extract = stored_extract(spark, base_dir, cfg)
    layout = Tables(spark, base_dir).extract_layout
    columns = layout_columns(layout)
    counts = reshape.column_fill_counts(extract, columns[4:]).drop("position")
    out = counts.join(layout.where(F.col("position") >= 5).select("position", "column_name"), "column_name")
    share = F.when(F.col("rows") == 0, F.lit(None).cast("double")).otherwise(F.col("filled") / F.col("rows"))
    return out.select("position", "column_name", "filled", "rows", share.alias("share"))


def profile_snapshot_as_of(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every profile's scores at its newest update at or before the instant: the audience as it stood."""
    out = snapshot.scores_as_of(Tables(spark, base_dir).scores, cfg.as_of_ms, cfg.exclude_pattern)
    return out.select("profile_id", "update_ms", "attribute", "value")


def votes_as_of_time(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every profile's latest vote per brand at or before the instant."""
    return snapshot.votes_as_of_instant(Tables(spark, base_dir).votes, cfg.as_of_ms)


def brand_name_conflicts(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Brand rows that would break or blur vote columns: ids with two names and
    vote columns reached by two ids, per tenant."""
    b = Tables(spark, base_dir).brands.select("application", "brand_id", "name").distinct()
    ids = (b.groupBy("application", "brand_id")
           .agg(F.array_sort(F.collect_set("name")).alias("names"))
           .where(F.size("names") >= 2)
           .select("application", F.lit("id_with_two_names").alias("kind"),
                   F.col("brand_id").cast("string").alias("subject"), "names"))
    columns = (b.withColumn("subject", F.concat(F.lit("votes:"), F.lower("name")))
               .groupBy("application", "subject")
               .agg(F.count_distinct("brand_id").alias("ids"), F.array_sort(F.collect_set("name")).alias("names"))
               .where(F.col("ids") >= 2)
               .select("application", F.lit("column_with_two_ids").alias("kind"), "subject", "names"))
    return ids.unionByName(columns)




def indexed_score_snapshot(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """:func:`score_snapshot` read through the cohort-partitioned score store.

    The store (scores by cohort plus the update index) is written from the
    score table first; the day's updates then come from one cohort partition
    and the snapshot reads only the cohorts its updates landed in.
    """
    path = new_score_store(spark, base_dir)
    store_scores(Tables(spark, base_dir).scores, path)
    return score_snapshot(spark, base_dir, dataclasses.replace(cfg, score_store=path))
