"""Audience planning: lookalikes of a brand's fans, brand recommendations, reach plans and label accuracy.

The SQL constants state each expected result over the source tables with the default parameters; the tests compare
the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.config import DEFAULT, RunConfig
from cohortline.operators import classify, state
from cohortline.plans.extract import PROFILE_SNAPSHOT_AS_OF_SQL, VOTES_AS_OF_TIME_SQL, profile_snapshot_as_of, \
    votes_as_of_time
from cohortline.plans.labels import DEMOGRAPHIC_LABELS_SQL
from cohortline.sources.scratch import Scratch
from cohortline.sources.store import cut_lineage
from cohortline.sources.tables import Tables

_OPINIONS_CTE = f"""
votes_then AS ({VOTES_AS_OF_TIME_SQL}),
opinions AS (
  SELECT profile_id, brand_id, coalesce(avg(vote) > 0, false) AS likes FROM votes_then
  WHERE brand_id IN (SELECT brand_id FROM brands WHERE application = 'shop') GROUP BY profile_id, brand_id)"""

BRAND_RECOMMENDATIONS_SQL = "WITH" + _OPINIONS_CTE + """,
likes AS (SELECT profile_id, brand_id FROM opinions WHERE likes),
fans AS (SELECT brand_id, count(*) AS n FROM likes GROUP BY brand_id),
likeness AS (
  SELECT x.brand_id AS a, y.brand_id AS b, count(*) / sqrt(min(fx.n) * min(fy.n)) AS w
  FROM likes x JOIN likes y ON x.profile_id = y.profile_id AND x.brand_id <> y.brand_id
  JOIN fans fx ON fx.brand_id = x.brand_id JOIN fans fy ON fy.brand_id = y.brand_id
  GROUP BY 1, 2),
scored AS (
  SELECT l.profile_id, k.b AS brand_id, round(sum(k.w), 9) AS score
  FROM likes l JOIN likeness k ON k.a = l.brand_id
  WHERE NOT EXISTS (SELECT 1 FROM opinions o WHERE o.profile_id = l.profile_id AND o.brand_id = k.b)
  GROUP BY 1, 2),
ranked AS (
  SELECT profile_id, row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, brand_id)::INTEGER AS rank,
         brand_id, score
  FROM scored WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 5"""

LOOKALIKE_AUDIENCE_SQL = "WITH" + _OPINIONS_CTE + f""",
snapshot AS ({PROFILE_SNAPSHOT_AS_OF_SQL}),
people AS (SELECT DISTINCT profile_id FROM snapshot),
fans AS (SELECT profile_id, brand_id FROM opinions JOIN people USING (profile_id) WHERE likes),
chosen AS (SELECT brand_id FROM fans GROUP BY brand_id ORDER BY count(*) DESC, brand_id LIMIT 1),
target AS (SELECT profile_id FROM fans JOIN chosen USING (brand_id)),
lift AS (
  SELECT attribute,
         coalesce(sum(value) FILTER (profile_id IN (SELECT profile_id FROM target)), 0)
           / (SELECT count(*) FROM target)
         - sum(value) / (SELECT count(*) FROM people) AS lift
  FROM snapshot GROUP BY attribute)
SELECT c.brand_id, s.profile_id, sum(l.lift * s.value) / sqrt(sum(s.value * s.value)) AS score
FROM snapshot s JOIN lift l USING (attribute), chosen c
WHERE s.profile_id NOT IN (SELECT profile_id FROM target)
GROUP BY c.brand_id, s.profile_id HAVING sum(s.value * s.value) > 0"""

DEMOGRAPHIC_LABEL_ACCURACY_SQL = DEMOGRAPHIC_LABELS_SQL.replace("coded_extract", "panel_extract").replace(
    "SELECT * FROM demographic_labels", "").rstrip() + r""",
given AS (
  SELECT user_id, category, subcategory AS given FROM demographic_labels
  QUALIFY row_number() OVER (PARTITION BY user_id, category ORDER BY
    regexp_extract(file_name, '(\d{14})\D+(\d{14})', 2) DESC, file_name DESC) = 1),
said AS (SELECT DISTINCT user_id, category, subcategory AS said FROM panel_labels),
pairs AS (SELECT category, said, given, count(*) AS users FROM said JOIN given USING (user_id, category) GROUP BY ALL),
said_totals AS (SELECT category, said, count(*) AS said_users FROM said GROUP BY ALL),
given_totals AS (SELECT category, given, sum(users)::BIGINT AS given_users FROM pairs GROUP BY ALL)
SELECT category, said, given, users, said_users, given_users, users / said_users, users / given_users
FROM pairs JOIN said_totals USING (category, said) JOIN given_totals USING (category, given)"""


def brand_opinions(votes: DataFrame, brands: DataFrame, application: str) -> DataFrame:
    """``(profile_id, brand_id, likes)`` for every brand of the tenant that a profile has voted on.

    A profile likes a brand if its votes for it are above 0 on average; NULL votes tell nothing.
    """
    listed = brands.where(F.col("application") == application).select("brand_id").distinct()
    return (votes.join(listed, "brand_id").groupBy("profile_id", "brand_id")
            .agg(F.coalesce(F.avg("vote") > 0, F.lit(False)).alias("likes")))


def brand_likeness(likes: DataFrame) -> DataFrame:
    """``(brand_id, other, likeness)``: the cosine between the fans of two brands that share some.

    Each profile's brands, at most the catalogue, form one row, and its pairs are counted before they are exchanged.
    """
    fans = likes.groupBy("brand_id").agg(F.count("*").alias("fans"))
    liked = likes.groupBy("profile_id").agg(F.collect_list("brand_id").alias("liked"))
    pairs = (liked.select("liked", F.explode("liked").alias("brand_id"))
             .select("brand_id", F.explode("liked").alias("other")).where("brand_id <> other")
             .groupBy("brand_id", "other").agg(F.count("*").alias("both")))
    others = fans.select(F.col("brand_id").alias("other"), F.col("fans").alias("other_fans"))
    return pairs.join(fans, "brand_id").join(others, "other").select(
        "brand_id", "other", (F.col("both") / F.sqrt(F.col("fans") * F.col("other_fans"))).alias("likeness"))


#: How many scores of a profile for a brand one task of the recommendations adds up, about.
SCORES_PER_TASK = 1_000_000


def brand_recommendations(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT, count: int = 5) -> DataFrame:
    """For each profile, the brands it hasn't voted on that are liked most by those who like the same brands.

    Profiles are dealt out to as many tasks as their scores need, not their votes, and are scored and ranked there.
    """
    opinions = cut_lineage(brand_opinions(votes_as_of_time(spark, base_dir, cfg), Tables(spark, base_dir).brands,
                                          cfg.application))
    likes = opinions.where("likes").select("profile_id", "brand_id")
    likeness = Scratch(spark, "brand_likeness").keep(brand_likeness(likes))  # once stored, its size tells how to join it
    scores = likes.groupBy("brand_id").agg(F.count("*").alias("fans")).join(likeness, "brand_id").agg(F.sum("fans")).first()[0]
    voted = F.when(F.col("profile_id").isNotNull(), F.col("brand_id"))  # votes of nobody known exclude nothing
    tastes = (opinions.repartition((scores or 0) // SCORES_PER_TASK + 1, "profile_id").groupBy("profile_id")
              .agg(F.collect_list(voted).alias("known"), F.collect_list(F.when(F.col("likes"), F.col("brand_id"))).alias("liked")))
    scored = (tastes.select("profile_id", "known", F.explode("liked").alias("brand_id")).join(likeness, "brand_id")
              .where(~F.array_contains("known", F.col("other")))
              .groupBy("profile_id", F.col("other").alias("brand_id")).agg(F.round(F.sum("likeness"), 9).alias("score")))
    best_first = Window.partitionBy("profile_id").orderBy(F.desc("score"), "brand_id")
    return (scored.where("score > 0").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)
            .select("profile_id", "rank", "brand_id", "score"))


def lookalikes(people: DataFrame, fans: DataFrame) -> DataFrame:
    """Score everyone in ``people`` (profile_id, attribute, value) who is not among ``fans`` by likeness to them.

    An attribute counts by how much higher its mean is among the fans than among all; a profile's score is the sum of
    its values so weighted, over the length of its values. Profiles with no value other than 0 have no score.
    """
    marked = cut_lineage(people.select("profile_id", "attribute", "value")
                         .join(fans.select("profile_id", F.lit(True).alias("fan")).distinct(), "profile_id", "left")
                         .withColumn("fan", F.coalesce("fan", F.lit(False))))
    sizes = marked.select("profile_id", "fan").distinct().agg(
        F.count("*").alias("everyone"), F.count_if("fan").alias("fans")).first()
    if not sizes["fans"]:
        return marked.select("profile_id", F.col("value").alias("score")).limit(0)
    among_fans = F.sum(F.when(F.col("fan"), F.col("value")).otherwise(0.0)) / sizes["fans"]
    lift = marked.groupBy("attribute").agg((among_fans - F.sum("value") / sizes["everyone"]).alias("lift"))
    return (marked.where(~F.col("fan")).join(lift, "attribute").groupBy("profile_id")
            .agg(F.sum(F.col("lift") * F.col("value")).alias("total"), F.sum(F.col("value") ** 2).alias("square"))
            .where("square > 0").select("profile_id", (F.col("total") / F.sqrt("square")).alias("score")))


def lookalike_audience(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT,
                       brand_id: int | None = None) -> DataFrame:
    """Score everyone who isn't yet a fan of a brand by how much they resemble its fans.

    Without ``brand_id``, the tenant's brand with the most fans is taken, on a tie the one with the smallest id.
    """
    t = Tables(spark, base_dir)
    people, votes = profile_snapshot_as_of(spark, base_dir, cfg), votes_as_of_time(spark, base_dir, cfg)
    if brand_id is None:
        fans = (brand_opinions(votes, t.brands, cfg.application).where("likes")
                .join(people.select("profile_id").distinct(), "profile_id", "left_semi"))
        top = fans.groupBy("brand_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "brand_id").first()
        brand_id = top["brand_id"] if top else None
    fans = votes.where(F.col("brand_id") == F.lit(brand_id)).groupBy("profile_id").agg(F.avg("vote").alias("vote")) \
        .where("vote > 0")
    return lookalikes(people, fans).select(F.lit(brand_id).cast("long").alias("brand_id"), "profile_id", "score")


def plan_reach(interests: DataFrame) -> list[tuple]:
    """The steps of :func:`reach_plan` for rows of ``(user_id, category, subcategory)``.

    Users with the same segments are counted together once. Each step then reads only the groups not yet reached, and
    one row of it comes to the driver; there are at most as many steps as segments.
    """
    segment = F.struct("category", "subcategory")
    groups = cut_lineage(interests.groupBy("user_id").agg(F.array_sort(F.collect_set(segment)).alias("segments"))
                         .groupBy("segments").agg(F.count("*").alias("users")))
    total = groups.agg(F.sum("users")).first()[0] or 0
    each = groups.select("users", F.explode("segments").alias("s")).groupBy("s").agg(F.sum("users").alias("users"))
    sizes = {tuple(r["s"]): r["users"] for r in each.collect()}
    steps, reached, left = [], 0, groups
    while reached < total:
        best = (left.select("users", F.explode("segments").alias("s")).groupBy("s").agg(F.sum("users").alias("added"))
                .orderBy(F.desc("added"), "s").first())
        category, subcategory = best["s"]
        reached += best["added"]
        steps.append((len(steps) + 1, category, subcategory, sizes[category, subcategory], best["added"], reached,
                      reached / total))
        left = left.where(~F.exists("segments", lambda s: (s.category == category) & (s.subcategory == subcategory)))
    return steps


def reach_plan(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """In which order to book interest segments so that each one adds the most people not yet reached.

    Ties go to the smaller category, then subcategory. The plan ends when everyone is reached.
    """
    return spark.createDataFrame(
        plan_reach(Tables(spark, base_dir).user_interests),
        "step int, category string, subcategory string, users long, added long, reached long, share double")


def label_agreement(said: DataFrame, given: DataFrame) -> DataFrame:
    """How often each said label (user_id, category, subcategory) meets each given one, with both labels' totals."""
    said = said.select("user_id", "category", F.col("subcategory").alias("said")).distinct()
    given = given.select("user_id", "category", F.col("subcategory").alias("given"))
    pairs = said.join(given, ["user_id", "category"]).groupBy("category", "said", "given").agg(
        F.count("*").alias("users"))
    said_users = said.groupBy("category", "said").agg(F.count("*").alias("said_users"))
    given_users = F.sum("users").over(Window.partitionBy("category", "given"))  # over pairs of labels, not users
    return pairs.withColumn("given_users", given_users).join(said_users, ["category", "said"]).select(
        "category", "said", "given", "users", "said_users", "given_users",
        (F.col("users") / F.col("said_users")).alias("said_share"),
        (F.col("users") / F.col("given_users")).alias("given_share"))


def demographic_label_accuracy(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """How often the label taken from the highest score agrees with what panel members said, and what is confused."""
    t = Tables(spark, base_dir)
    labels = state.with_file_order(classify.demographic_labels(t.panel_extract, t.variable_dictionary))
    newest = labels.groupBy("user_id", "category").agg(
        F.max(F.struct("window_end", "file_name", "subcategory")).alias("last"))
    return label_agreement(t.panel_labels, newest.select("user_id", "category", "last.subcategory"))
