"""Choosing the day's updated profiles and resolving them to customer keys.

The day's work starts from score rows of one cohort whose parent matches the
include pattern. Each profile's newest such update is joined to its tenant's
profile row, linked to valid external keys and, per key, resolved to the
newest profile(s). Every operator takes optional ``group`` columns (such as
``cohort``) so the same plan can resolve many days at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions import is_like
from cohortline.operators.common import rows_at_group_max
from cohortline.operators.components import connected_components
from cohortline.sources.scratch import Scratch


def filter_cohort(scores: DataFrame, day: int) -> DataFrame:
    """Rows of one cohort day; the predicate reaches the Parquet scan."""
    return scores.where(F.col("cohort") == F.lit(day))


def filter_cohort_range(scores: DataFrame, first: int, last: int) -> DataFrame:
    """Rows of an inclusive range of cohort days, for backfills."""
    return scores.where(F.col("cohort").between(first, last))


def filter_namespace(scores: DataFrame, pattern: str) -> DataFrame:
    """Rows whose parent matches ``pattern`` ignoring case; NULL parents drop."""
    return scores.where(is_like("parent_name", pattern))


def filter_application(df: DataFrame, application: str) -> DataFrame:
    """Rows of one tenant, compared exactly."""
    return df.where(F.col("application") == F.lit(application))


def filter_valid_links(links: DataFrame, after_day: int, longer_than: int = 15) -> DataFrame:
    """Links whose key has more than ``longer_than`` characters and whose link
    day is after ``after_day``; both bounds are strict and a NULL day fails.
    Repeated rows stay; callers de-duplicate after joining."""
    return (links
            .where((F.char_length("external_key") > longer_than) & (F.col("link_day") > after_day))
            .select("external_key", "profile_id"))


def latest_update(rows: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Newest update per profile (and group)."""
    return rows.groupBy(*group, "profile_id").agg(F.max("update_ms").alias("update_ms"))


def distinct_profiles(profiles: DataFrame, application: str | None = None) -> DataFrame:
    """``(profile_id, created_ms)`` of a tenant's profiles; repeated rows count once."""
    return tenant_profiles(profiles, application).distinct()


def tenant_profiles(profiles: DataFrame, application: str | None = None) -> DataFrame:
    """``(profile_id, created_ms)`` rows of a tenant, repeats kept."""
    if application is not None:
        profiles = filter_application(profiles, application)
    return profiles.select("profile_id", "created_ms")


def attach_profiles(updates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join that adds each profile's creation time; repeated profile rows
    count once. The join comes first, so only the day's profiles are de-duplicated."""
    return updates.join(profiles, "profile_id").distinct()


def profile_updates(scores: DataFrame, profiles: DataFrame, application: str,
                    include_pattern: str, group: Sequence[str] = ()) -> DataFrame:
    """Profiles of ``application`` with a qualifying row, their newest qualifying
    update and creation time. ``scores`` is already restricted to the day(s)."""
    updates = latest_update(filter_namespace(scores, include_pattern), group)
    return attach_profiles(updates, tenant_profiles(profiles, application)).select(
        *group, "profile_id", "update_ms", "created_ms")


def attach_external_keys(updates: DataFrame, valid_links: DataFrame,
                         group: Sequence[str] = ()) -> DataFrame:
    """One candidate per (key, profile): each update joined to its valid links,
    repeated links counted once."""
    return (updates.join(valid_links, "profile_id")
            .select(*group, "external_key", "profile_id", "update_ms", "created_ms")
            .distinct())


def key_span(candidates: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per key, the earliest creation and the newest update, taken independently."""
    return candidates.groupBy(*group, "external_key").agg(
        F.min("created_ms").alias("created_ms"), F.max("update_ms").alias("update_ms"))


def resolve_identities(candidates: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per key, every profile at the key's newest update, with the key's
    earliest creation time (which may come from a losing profile)."""
    group = list(group)
    span = key_span(candidates, group)
    winners = rows_at_group_max(candidates.select(*group, "external_key", "profile_id", "update_ms"),
                                [*group, "external_key"], "update_ms")
    return (winners.join(span.drop("update_ms"), [*group, "external_key"])
            .select(*group, "external_key", "profile_id", "created_ms", "update_ms"))


def forced_candidates(keys: DataFrame, links: DataFrame, scores: DataFrame,
                      profiles: DataFrame) -> DataFrame:
    """Candidates for listed keys, bypassing the day's filters.

    Each listed key is linked to every profile of any ``links`` row; the
    profile's update is its newest over all score rows and its creation time
    comes from its profile row of any tenant.
    """
    linked = links.join(keys.select("external_key").distinct(), "external_key") \
        .select("external_key", "profile_id").distinct()
    newest = (scores.join(linked.select("profile_id").distinct(), "profile_id", "left_semi")
              .groupBy("profile_id").agg(F.max("update_ms").alias("update_ms")))
    return attach_profiles(linked.join(newest, "profile_id"), tenant_profiles(profiles)).select(
        "external_key", "profile_id", "update_ms", "created_ms")


def force_include_keys(candidates: DataFrame, forced: DataFrame) -> DataFrame:
    """Distinct union of the day's candidates and forced ones."""
    cols = ["external_key", "profile_id", "update_ms", "created_ms"]
    return candidates.select(*cols).unionByName(forced.select(*cols)).distinct()


def identity_groups(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Every external key and profile (``kind``, ``id``) with the group that ``links`` connect it with.

    ``group_id`` is the group's smallest profile; ``keys`` and ``profiles`` count its members. A key's profiles are all
    linked to the smallest of them, so groups are found among profiles alone, and a key with one profile links nothing.
    """
    links = links.where("profile_id IS NOT NULL AND external_key IS NOT NULL").select("external_key", "profile_id")
    keys = scratch.keep(links.groupBy("external_key").agg(
        F.min("profile_id").alias("first"), F.max("profile_id").alias("last")))
    shared = keys.where("first <> last").select("external_key", "first")
    found = connected_components(
        links.join(shared, "external_key").select(F.col("profile_id").alias("a"), F.col("first").alias("b")), scratch)
    members = (keys.select(F.lit("key").alias("kind"), F.col("external_key").alias("id"), F.col("first").alias("node"))
               .union(links.select(F.lit("profile"), "profile_id", "profile_id").distinct()))
    grouped = members.join(found, "node", "left").select("kind", "id", F.coalesce("root", "node").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count_if(F.col("kind") == "key").alias("keys"),
                                            F.count_if(F.col("kind") == "profile").alias("profiles"))
    return grouped.join(sizes, "group_id").select("kind", "id", "group_id", "keys", "profiles")
