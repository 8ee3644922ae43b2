"""Label jobs: decode coded extracts, classify users and merge the label states.

Demographics: per file, user and category, the top-scoring subcategory; the
newest file's label is upserted into the state. Interests: every kept code
scoring at least the threshold; each labelled user's rows are replaced by
those of their newest labelled file. States are written as new versions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.config import DEFAULT, RunConfig
from cohortline.operators import classify, reshape, state
from cohortline.session import dataset_tag, work_dir
from cohortline.sources import files
from cohortline.sources.store import VersionedTable
from cohortline.sources.tables import Tables, nan_to_null

_LONG = r"""
long AS (
  UNPIVOT coded_extract ON COLUMNS(* EXCLUDE (file_name, user_id, created_at, last_update))
  INTO NAME variable VALUE value)"""

DECODED_LONG_SCORES_SQL = "WITH" + _LONG + """
SELECT l.file_name, l.user_id, l.variable, d.category, d.subcategory, l.value
FROM long l JOIN variable_dictionary d USING (variable)
WHERE NOT isnan(l.value)"""

_DEMOGRAPHIC_CTE = r"""
dlong AS (
  UNPIVOT (SELECT file_name, user_id, COLUMNS('^D') FROM coded_extract) ON COLUMNS('^D')
  INTO NAME variable VALUE value),
positions AS (
  SELECT column_name AS variable, ordinal_position AS position
  FROM information_schema.columns WHERE table_name = 'coded_extract'),
dlab AS (
  SELECT l.file_name, l.user_id, d.category, d.subcategory, l.value, p.position
  FROM dlong l JOIN variable_dictionary d USING (variable) JOIN positions p USING (variable)
  WHERE l.user_id IS NOT NULL AND NOT isnan(l.value)),
dtop AS (SELECT file_name, user_id, category, max(value) AS value FROM dlab GROUP BY ALL),
dfirst AS (
  SELECT file_name, user_id, category, min(position) AS position
  FROM dlab JOIN dtop USING (file_name, user_id, category, value) GROUP BY ALL),
demographic_labels AS (
  SELECT DISTINCT file_name, user_id, category, subcategory
  FROM dlab JOIN dfirst USING (file_name, user_id, category, position))"""

_INTEREST_CTE = _LONG + """,
interest_labels AS (
  SELECT l.file_name, l.user_id, d.category, d.subcategory
  FROM long l JOIN interest_keep_list k ON k.code = l.variable JOIN variable_dictionary d USING (variable)
  WHERE l.user_id IS NOT NULL AND NOT isnan(l.value) AND l.value >= 0.1)"""

_WINDOW_END = r"regexp_extract(file_name, '(\d{14})\D+(\d{14})', 2)"

DEMOGRAPHIC_LABELS_SQL = "WITH" + _DEMOGRAPHIC_CTE + "\nSELECT * FROM demographic_labels"

INTEREST_LABELS_SQL = "WITH" + _INTEREST_CTE + "\nSELECT * FROM interest_labels"

CLASSIFY_DEMOGRAPHICS_SQL = "WITH" + _DEMOGRAPHIC_CTE + f""",
ranked AS (
  SELECT user_id, category, subcategory,
         row_number() OVER (PARTITION BY user_id, category
                            ORDER BY {_WINDOW_END} DESC, file_name DESC) AS rn
  FROM demographic_labels),
batch AS (SELECT user_id, category, subcategory FROM ranked WHERE rn = 1)
SELECT s.* FROM (SELECT DISTINCT user_id, category, subcategory FROM user_demographics) s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.user_id = s.user_id AND b.category = s.category)
UNION ALL SELECT * FROM batch"""

DEMOGRAPHIC_LABEL_HISTORY_SQL = "WITH" + _DEMOGRAPHIC_CTE + f""",
steps AS (
  SELECT user_id, category, subcategory, NULL AS valid_from, NULL AS file_name FROM user_demographics
  UNION ALL
  SELECT user_id, category, subcategory, {_WINDOW_END}, file_name FROM demographic_labels),
marked AS (
  SELECT *, CASE WHEN subcategory = lag(subcategory) OVER w THEN 0 ELSE 1 END AS begins FROM steps
  WINDOW w AS (PARTITION BY user_id, category ORDER BY valid_from NULLS FIRST, file_name)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id, category ORDER BY valid_from NULLS FIRST, file_name) AS period
  FROM marked),
began AS (SELECT user_id, category, period, subcategory, valid_from FROM numbered WHERE begins = 1)
SELECT b.user_id, b.category, b.period::INTEGER AS period, b.subcategory, b.valid_from,
       (SELECT n.valid_from FROM began n
        WHERE n.user_id = b.user_id AND n.category = b.category AND n.period = b.period + 1) AS valid_to,
       (SELECT count(x.file_name) FROM numbered x
        WHERE x.user_id = b.user_id AND x.category = b.category AND x.period = b.period) AS files
FROM began b"""

CLASSIFY_INTERESTS_SQL = "WITH" + _INTEREST_CTE + f""",
files AS (SELECT DISTINCT user_id, file_name FROM interest_labels),
latest AS (
  SELECT user_id, file_name FROM (
    SELECT user_id, file_name,
           row_number() OVER (PARTITION BY user_id ORDER BY {_WINDOW_END} DESC, file_name DESC) AS rn
    FROM files) WHERE rn = 1)
SELECT user_id, category, subcategory FROM user_interests
WHERE user_id NOT IN (SELECT user_id FROM latest)
UNION ALL
SELECT i.user_id, i.category, i.subcategory FROM interest_labels i JOIN latest USING (user_id, file_name)"""

REPLACE_INTERESTS_ALL_BATCH_USERS_SQL = "WITH" + _INTEREST_CTE + f""",
files AS (SELECT DISTINCT user_id, file_name FROM coded_extract WHERE user_id IS NOT NULL),
latest AS (
  SELECT user_id, file_name FROM (
    SELECT user_id, file_name,
           row_number() OVER (PARTITION BY user_id ORDER BY {_WINDOW_END} DESC, file_name DESC) AS rn
    FROM files) WHERE rn = 1)
SELECT user_id, category, subcategory FROM user_interests
WHERE user_id NOT IN (SELECT user_id FROM latest)
UNION ALL
SELECT i.user_id, i.category, i.subcategory FROM interest_labels i JOIN latest USING (user_id, file_name)"""

STALE_INTEREST_USERS_SQL = "WITH" + _INTEREST_CTE + """
SELECT s.user_id, s.state_rows, f.files
FROM (SELECT user_id, count(*) AS state_rows FROM user_interests GROUP BY user_id) s
JOIN (SELECT user_id, count(DISTINCT file_name) AS files FROM coded_extract
      WHERE user_id IS NOT NULL GROUP BY user_id) f USING (user_id)
WHERE s.user_id NOT IN (SELECT user_id FROM interest_labels)"""

AUDIENCE_SIZE_BY_SEGMENT_SQL = """
SELECT 'demographic' AS kind, category, subcategory, count(DISTINCT user_id) AS users
FROM user_demographics GROUP BY category, subcategory
UNION ALL
SELECT 'interest', category, subcategory, count(DISTINCT user_id) FROM user_interests GROUP BY category, subcategory"""

DEMOGRAPHIC_STATE_BY_FILE_SQL = "WITH" + _DEMOGRAPHIC_CTE + f""",
steps AS (
  SELECT file_name, row_number() OVER (ORDER BY {_WINDOW_END}, file_name) AS step
  FROM (SELECT DISTINCT file_name FROM coded_extract)),
events AS (
  SELECT user_id, category, subcategory, 0 AS step FROM (SELECT DISTINCT * FROM user_demographics)
  UNION ALL
  SELECT l.user_id, l.category, l.subcategory, s.step FROM demographic_labels l JOIN steps s USING (file_name)),
judged AS (
  SELECT step, subcategory,
         lag(subcategory) OVER (PARTITION BY user_id, category ORDER BY step) AS before
  FROM events),
per_step AS (
  SELECT step, count(*) AS labels,
         count(*) FILTER (WHERE before IS NULL) AS inserted,
         count(*) FILTER (WHERE before IS NOT NULL AND before <> subcategory) AS changed,
         count(*) FILTER (WHERE before = subcategory) AS unchanged
  FROM judged WHERE step > 0 GROUP BY step)
SELECT s.step, s.file_name, coalesce(p.labels, 0) AS labels, coalesce(p.inserted, 0) AS inserted,
       coalesce(p.changed, 0) AS changed, coalesce(p.unchanged, 0) AS unchanged,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM user_demographics))
         + sum(coalesce(p.inserted, 0)) OVER (ORDER BY s.step) AS state_rows
FROM steps s LEFT JOIN per_step p USING (step)"""

INTEREST_STATE_BY_FILE_SQL = "WITH" + _INTEREST_CTE + f""",
steps AS (
  SELECT file_name, row_number() OVER (ORDER BY {_WINDOW_END}, file_name) AS step
  FROM (SELECT DISTINCT file_name FROM coded_extract)),
events AS (
  SELECT user_id, 0 AS step, count(*) AS n FROM user_interests GROUP BY user_id
  UNION ALL
  SELECT l.user_id, s.step, count(*) FROM interest_labels l JOIN steps s USING (file_name) GROUP BY ALL),
judged AS (
  SELECT step, n, coalesce(lag(n) OVER (PARTITION BY user_id ORDER BY step), 0) AS before FROM events),
per_step AS (
  SELECT step, count(*) AS users, sum(before) AS deleted, sum(n) AS added
  FROM judged WHERE step > 0 GROUP BY step)
SELECT s.step, s.file_name, coalesce(p.users, 0) AS users, coalesce(p.deleted, 0) AS deleted,
       coalesce(p.added, 0) AS added,
       (SELECT count(*) FROM user_interests)
         + sum(coalesce(p.added, 0) - coalesce(p.deleted, 0)) OVER (ORDER BY s.step) AS state_rows
FROM steps s LEFT JOIN per_step p USING (step)"""

EMPTY_EXTRACT_COLUMNS_SQL = """
WITH counts AS (
  SELECT count(CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (file_name, user_id, created_at, last_update)))
                    THEN 1 END)
  FROM coded_extract),
filled AS (UNPIVOT counts ON COLUMNS(*) INTO NAME variable VALUE n)
SELECT f.variable AS column_name, c.ordinal_position AS position
FROM filled f JOIN information_schema.columns c
  ON c.table_name = 'coded_extract' AND c.column_name = f.variable
WHERE f.n = 0"""


INTEREST_INDEX_BY_DEMOGRAPHIC_SQL = """
WITH audience AS (SELECT user_id FROM user_demographics INTERSECT SELECT user_id FROM user_interests),
d AS (SELECT DISTINCT user_id, category, subcategory FROM user_demographics SEMI JOIN audience USING (user_id)),
i AS (SELECT DISTINCT user_id, category AS interest_category, subcategory AS interest_subcategory
      FROM user_interests SEMI JOIN audience USING (user_id)),
ds AS (SELECT category, subcategory, count(*) AS segment_users FROM d GROUP BY ALL),
ins AS (SELECT interest_category, interest_subcategory, count(*) AS interest_users FROM i GROUP BY ALL),
b AS (SELECT category, subcategory, interest_category, interest_subcategory, count(*) AS users
      FROM d JOIN i USING (user_id) GROUP BY ALL)
SELECT category, subcategory, interest_category, interest_subcategory, users, segment_users, interest_users,
       100.0 * (users / segment_users) / (interest_users / (SELECT count(*) FROM audience)) AS index
FROM b JOIN ds USING (category, subcategory) JOIN ins USING (interest_category, interest_subcategory)"""


# --- building blocks -----------------------------------------------------------

def keep_codes(keep_list: DataFrame) -> list[str]:
    """Interest codes to label (each is a column of the extract)."""
    return [r["code"] for r in keep_list.select("code").collect()]


def coded_demographic_labels(coded: DataFrame, dictionary: DataFrame) -> DataFrame:
    return classify.demographic_labels(coded, dictionary)


def coded_interest_labels(coded: DataFrame, dictionary: DataFrame, keep_list: DataFrame,
                          cfg: RunConfig) -> DataFrame:
    return classify.interest_labels(coded, dictionary, keep_codes(keep_list), cfg.interest_threshold)


def state_table(spark: SparkSession, base_dir: str, name: str) -> VersionedTable:
    return VersionedTable(spark, work_dir(spark, "state", dataset_tag(base_dir), name))


def commit_state(spark: SparkSession, base_dir: str, name: str, df: DataFrame, tag: str = "") -> DataFrame:
    """Write ``df`` as the next version of state ``name`` and read that version back."""
    path = state_table(spark, base_dir, name).commit(df, tag=tag)
    return spark.read.parquet(path)


def step_numbers(coded: DataFrame) -> DataFrame:
    """``(file_name, step)``: files numbered in window-end then name order.

    The window spans the list of distinct files only, one row per file.
    """
    files = state.with_file_order(coded.select("file_name").distinct())
    return files.select("file_name", F.row_number().over(
        Window.orderBy("window_end", "file_name")).alias("step"))


# --- jobs ------------------------------------------------------------------------

def decoded_long_scores(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Coded extract rows as one row per user and code with a value, decoded."""
    t = Tables(spark, base_dir)
    return classify.decode_long(t.coded_extract, t.variable_dictionary).select(
        "file_name", "user_id", "variable", "category", "subcategory", "value")


def demographic_labels(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per extract file, user and demographic category, the top-scoring subcategory."""
    t = Tables(spark, base_dir)
    return coded_demographic_labels(t.coded_extract, t.variable_dictionary)


def interest_labels(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per extract file and user, every kept interest scoring at least the threshold."""
    t = Tables(spark, base_dir)
    return coded_interest_labels(t.coded_extract, t.variable_dictionary, t.interest_keep_list, cfg)


def classify_demographics(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Merge the newest demographic label per user and category into the state,
    written as a new version."""
    t = Tables(spark, base_dir)
    labels = coded_demographic_labels(t.coded_extract, t.variable_dictionary)
    merged = state.merge_demographics(t.user_demographics, labels)
    return commit_state(spark, base_dir, "user_demographics", merged)


def classify_interests(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Replace each labelled user's interests with their newest labelled file's,
    written as a new version."""
    t = Tables(spark, base_dir)
    labels = coded_interest_labels(t.coded_extract, t.variable_dictionary, t.interest_keep_list, cfg)
    merged = state.merge_interests(t.user_interests, labels)
    return commit_state(spark, base_dir, "user_interests", merged)


def demographic_label_history(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """From when to when each user had each demographic label, which the state itself overwrites."""
    t = Tables(spark, base_dir)
    return state.label_periods(t.user_demographics, coded_demographic_labels(t.coded_extract, t.variable_dictionary))


#: How delivered files spell the headers of the two times.
DELIVERED_HEADERS = {"Created.timestamp": "created_at", "Last.Update": "last_update"}


def label_files(spark: SparkSession, base_dir: str, folder: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Label users from all delivered extract files in ``folder`` and merge the labels into both states.

    Each file's columns are found by its header; of tied demographic scores the column that comes first there wins. A
    file without one of the interests to keep fails the job. Both states are written as new versions; all their rows
    are returned, tagged by ``kind``.
    """
    t = Tables(spark, base_dir)
    interests = keep_codes(t.interest_keep_list)
    codes = {r["variable"] for r in t.variable_dictionary.select("variable").collect()}
    frames = files.read_extracts_by_header(
        spark, folder, files.coded_schema(sorted(codes.union(interests))), ["user_id", *interests],
        glob=f"{cfg.file_prefix}_*.csv", header_names=DELIVERED_HEADERS)

    def merged(name: str, merge, label) -> DataFrame:
        labels = [label(nan_to_null(frame)) for frame in frames]  # one table for each header
        before = getattr(t, name)
        after = merge(before, reduce(DataFrame.unionByName, labels)) if labels else before
        return commit_state(spark, base_dir, f"{name}_from_files", after)

    dictionary = t.variable_dictionary
    demographics = merged("user_demographics", state.merge_demographics,
                          lambda frame: classify.demographic_labels(frame, dictionary))
    kept = merged("user_interests", state.merge_interests,
                  lambda frame: classify.interest_labels(frame, dictionary, interests, cfg.interest_threshold))
    return (demographics.withColumn("kind", F.lit("demographic")).unionByName(kept.withColumn("kind", F.lit("interest")))
            .select("kind", "user_id", "category", "subcategory"))


def replace_interests_all_batch_users(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Interest merge that also clears stale rows: every user present in a file
    gets exactly the labels of the latest file they appear in."""
    t = Tables(spark, base_dir)
    coded = t.coded_extract
    labels = coded_interest_labels(coded, t.variable_dictionary, t.interest_keep_list, cfg)
    merged = state.merge_interests_all_present(t.user_interests, labels, coded.select("user_id", "file_name"))
    return commit_state(spark, base_dir, "user_interests_all_present", merged)


def stale_interest_users(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Users seen in extract files without any qualifying interest, who keep older rows."""
    t = Tables(spark, base_dir)
    coded = t.coded_extract
    labels = coded_interest_labels(coded, t.variable_dictionary, t.interest_keep_list, cfg)
    rows = t.user_interests.groupBy("user_id").agg(F.count("*").alias("state_rows"))
    seen = (coded.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count_distinct("file_name").alias("files")))
    return (rows.join(seen, "user_id").join(labels.select("user_id").distinct(), "user_id", "left_anti")
            .select("user_id", "state_rows", "files"))


def empty_extract_columns(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Coded extract value columns that hold no value at all."""
    coded = Tables(spark, base_dir).coded_extract
    return reshape.empty_columns(coded, classify.value_columns(coded))


def audience_size_by_segment(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Distinct users per demographic and interest label in the current label tables."""
    return _audience(spark, base_dir, F.count_distinct("user_id"))


def approx_audience_size_by_segment(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Approximate distinct users per label (HyperLogLog++, 1% relative standard
    deviation), without the per-user shuffle an exact count needs."""
    return _audience(spark, base_dir, F.approx_count_distinct("user_id", rsd=0.01))


def _audience(spark: SparkSession, base_dir: str, users) -> DataFrame:
    t = Tables(spark, base_dir)
    labels = (t.user_demographics.withColumn("kind", F.lit("demographic"))
              .unionByName(t.user_interests.withColumn("kind", F.lit("interest"))))
    return labels.groupBy("kind", "category", "subcategory").agg(users.cast("long").alias("users"))


def demographic_state_by_file(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Replay extract files in order onto the demographic state, reporting each file's changes.

    Each label is compared with the previous label of its (user, category),
    from an earlier file or the starting state, through a window over that
    pair's few labels; the state size is the starting size plus the running
    count of insertions.
    """
    t = Tables(spark, base_dir)
    coded = t.coded_extract
    steps = step_numbers(coded)
    start = t.user_demographics.distinct()
    labels = coded_demographic_labels(coded, t.variable_dictionary).join(steps, "file_name")
    events = (start.withColumn("step", F.lit(0))
              .unionByName(labels.select("user_id", "category", "subcategory", "step")))
    before = F.lag("subcategory").over(Window.partitionBy("user_id", "category").orderBy("step"))
    judged = events.withColumn("before", before).where(F.col("step") > 0)
    per_step = judged.groupBy("step").agg(
        F.count("*").alias("labels"),
        F.count(F.when(F.col("before").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("before").isNotNull() & (F.col("before") != F.col("subcategory")), 1)).alias("changed"),
        F.count(F.when(F.col("before") == F.col("subcategory"), 1)).alias("unchanged"))
    zero = start.agg(F.lit(0).alias("step"), F.count("*").alias("inserted"))
    report = steps.join(per_step, "step", "left").na.fill(0, ["labels", "inserted", "changed", "unchanged"])
    with_start = report.unionByName(zero, allowMissingColumns=True)
    # One row per file plus the start: the running total spans the file list only.
    running = F.sum("inserted").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    return (with_start.withColumn("state_rows", running).where(F.col("step") > 0)
            .select(F.col("step").cast("int"), "file_name", *[F.col(c).cast("long") for c in
                    ("labels", "inserted", "changed", "unchanged", "state_rows")]))


def interest_state_by_file(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Replay extract files in order onto the interest state, reporting rows
    deleted and added per file.

    A labelled user's rows before a step are those of their previous labelled
    file, or their starting rows; a window over the user's few labelled files
    finds them.
    """
    t = Tables(spark, base_dir)
    coded = t.coded_extract
    steps = step_numbers(coded)
    start = t.user_interests
    labels = coded_interest_labels(coded, t.variable_dictionary, t.interest_keep_list, cfg).join(steps, "file_name")
    events = (start.groupBy("user_id").agg(F.count("*").alias("n")).withColumn("step", F.lit(0))
              .unionByName(labels.groupBy("user_id", "step").agg(F.count("*").alias("n"))))
    before = F.coalesce(F.lag("n").over(Window.partitionBy("user_id").orderBy("step")), F.lit(0))
    judged = events.withColumn("before", before).where(F.col("step") > 0)
    per_step = judged.groupBy("step").agg(
        F.count("*").alias("users"), F.sum("before").alias("deleted"), F.sum("n").alias("added"))
    zero = start.agg(F.lit(0).alias("step"), F.count("*").alias("added"), F.lit(0).cast("long").alias("deleted"))
    report = steps.join(per_step, "step", "left").na.fill(0, ["users", "deleted", "added"])
    with_start = report.unionByName(zero, allowMissingColumns=True)
    # One row per file plus the start: the running total spans the file list only.
    running = F.sum(F.col("added") - F.col("deleted")).over(
        Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    return (with_start.withColumn("state_rows", running).where(F.col("step") > 0)
            .select(F.col("step").cast("int"), "file_name", *[F.col(c).cast("long") for c in
                    ("users", "deleted", "added", "state_rows")]))


def impute_missing_demographics(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Predicted subcategory and its probability for each user and demographic
    category that the user's newest extract row leaves empty, from a naive Bayes
    model trained on the known labels."""
    from cohortline.operators.impute import impute_demographics

    t = Tables(spark, base_dir)
    return impute_demographics(t.coded_extract, t.variable_dictionary, t.user_demographics)


def interest_index_by_demographic(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """How much more often each demographic segment has each interest than the whole audience; 100 is average.

    The audience is everyone with labels of both kinds.
    """
    t = Tables(spark, base_dir)
    segment, interest = ["category", "subcategory"], ["interest_category", "interest_subcategory"]
    people = t.user_demographics.select("user_id", *segment).distinct()
    likes = t.user_interests.select("user_id", *[F.col(c).alias(i) for c, i in zip(segment, interest, strict=True)]).distinct()
    people, likes = people.join(likes, "user_id", "left_semi"), likes.join(people, "user_id", "left_semi")
    audience = people.select("user_id").distinct().count()
    return (people.join(likes, "user_id").groupBy(*segment, *interest).agg(F.count("*").alias("users"))
            .join(people.groupBy(*segment).agg(F.count("*").alias("segment_users")), segment)
            .join(likes.groupBy(*interest).agg(F.count("*").alias("interest_users")), interest)
            .select(*segment, *interest, "users", "segment_users", "interest_users",
                    (100 * (F.col("users") / F.col("segment_users")) / (F.col("interest_users") / F.lit(audience)))
                    .alias("index")))
