"""Persons behind keys and profiles: groups of linked ids, and the erasure of customers from every table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.config import DEFAULT, RunConfig
from cohortline.functions import attribute_name
from cohortline.operators import identity, snapshot
from cohortline.session import dataset_tag, work_dir
from cohortline.sources.scratch import Scratch
from cohortline.sources.store import VersionedTable
from cohortline.sources.tables import Tables, table_path

#: Tables with customer data and the column that holds a profile's id.
CUSTOMER_TABLES = {
    "key_links": "profile_id", "profiles": "profile_id", "scores": "profile_id", "votes": "profile_id",
    "coded_extract": "user_id", "user_demographics": "user_id", "user_interests": "user_id",
}

ERASE_CUSTOMERS_SQL = """
WITH erased AS (SELECT DISTINCT profile_id FROM key_links WHERE length(external_key) <= 15),
counts AS (""" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(e.profile_id) AS rows_erased "
    f"FROM {name} t LEFT JOIN erased e ON t.{column} = e.profile_id" for name, column in CUSTOMER_TABLES.items()) + """)
SELECT table_name, rows_before, rows_erased, rows_before - rows_erased AS rows_after FROM counts"""


def identity_groups(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every customer key and profile with the group of ids that any chain of links connects it with."""
    with Scratch(spark, "groups") as scratch:
        groups = identity.identity_groups(Tables(spark, base_dir).key_links, scratch)
        return Scratch(spark, "identity_groups").keep(groups)


@dataclass
class Erasure:
    """Where the tables without the erased customers lie, named as the source tables are, and what was removed."""

    folder: str
    counts: DataFrame


def erased_tables(spark: SparkSession, base_dir: str) -> VersionedTable:
    """The versions that erasures from the tables of ``base_dir`` have left; each holds all tables."""
    return VersionedTable(spark, work_dir(spark, "erased", dataset_tag(base_dir)))


def erase(spark: SparkSession, base_dir: str, keys: DataFrame) -> Erasure:
    """Write all customer tables anew without the customers of ``keys`` (``external_key``).

    Every profile linked to one of the keys is erased, with all its links. Readers of the version log see all new
    tables at once, after the last one is written; a run that stops before leaves the earlier version in place.
    """
    def read(folder: str, name: str) -> DataFrame:
        return spark.read.parquet(table_path(folder, name))

    keys = keys.select("external_key").distinct()
    versions = erased_tables(spark, base_dir)
    version, folder = versions.allocate()
    with Scratch(spark, "erased_profiles") as scratch:
        profiles = scratch.keep(read(base_dir, "key_links").join(keys, "external_key", "left_semi")
                                .select("profile_id").distinct())
        for name, column in CUSTOMER_TABLES.items():
            rows = read(base_dir, name)
            rows.join(profiles, rows[column] == profiles["profile_id"], "left_anti").write.parquet(table_path(folder, name))
    versions.record(version, folder)
    counts = [(name, read(base_dir, name).count(), read(folder, name).count()) for name in CUSTOMER_TABLES]
    return Erasure(folder, spark.createDataFrame(
        [(name, before, before - after, after) for name, before, after in counts],
        "table_name string, rows_before long, rows_erased long, rows_after long"))


def erase_customers(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT,
                    keys: Sequence[str] | None = None) -> DataFrame:
    """Rows that the erasure of customers removes from each table; without ``keys``, of all whose key is too short."""
    if keys is None:
        short = F.char_length("external_key") <= cfg.min_key_chars_exclusive
        listed = Tables(spark, base_dir).key_links.where(short)
    else:
        listed = spark.createDataFrame([(k,) for k in keys], "external_key string")
    return erase(spark, base_dir, listed).counts


#: How many scores one task of the merged profiles holds, about.
SCORES_PER_TASK = 250_000


def person_profiles(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """One merged profile per person: each attribute's newest value over all profiles of one identity group.

    ``value`` is the mean at exactly ``update_ms``, the newest update with a score for the attribute; ``profiles`` counts
    the person's profiles that have one. A profile without links is a person of its own.
    """
    scores = Tables(spark, base_dir).scores
    tasks = scores.count() // SCORES_PER_TASK + 1
    groups = (identity_groups(spark, base_dir, cfg).where("kind = 'profile'")
              .select(F.col("id").alias("profile_id"), "group_id").repartition(tasks, "profile_id"))
    # Dealt out by profile once: for its sums, its newest update of each attribute and its group.
    scored = (snapshot.exclude_namespace(scores, cfg.exclude_pattern).where("value IS NOT NULL")
              .select("profile_id", attribute_name("parent_name", "name").alias("attribute"), "update_ms", "value")
              .repartition(tasks, "profile_id"))
    per_update = scored.groupBy("profile_id", "attribute", "update_ms").agg(F.sum("value").alias("total"), F.count("*").alias("n"))
    # One row per profile and attribute: only the profile's newest update can be the person's.
    newest = (per_update.groupBy("profile_id", "attribute").agg(F.max(F.struct("update_ms", "total", "n")).alias("s"))
              .join(groups, "profile_id", "left")
              .select(F.coalesce("group_id", "profile_id").alias("person_id"), "attribute", "s.*")
              .repartition(tasks, "person_id", "attribute"))
    tied = newest.groupBy("person_id", "attribute", "update_ms").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"), F.count("*").alias("profiles"))
    return (tied.groupBy("person_id", "attribute")
            .agg(F.max(F.struct("update_ms", "total", "n")).alias("s"), F.sum("profiles").alias("profiles"))
            .select("person_id", "attribute", "s.update_ms", (F.col("s.total") / F.col("s.n")).alias("value"), "profiles"))
