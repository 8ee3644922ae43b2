"""Point-in-time scores and votes of resolved identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions import attribute_name, format_epoch_ms, is_like, vote_name
from cohortline.functions.columns import epoch_ms_day
from cohortline.operators.common import rows_at_group_max


def exclude_namespace(scores: DataFrame, pattern: str) -> DataFrame:
    """Drop rows whose parent matches ``pattern`` ignoring case (``_`` matches
    any one character), and rows with a NULL parent or name."""
    return scores.where(F.col("parent_name").isNotNull() & F.col("name").isNotNull()
                        & ~is_like("parent_name", pattern))


def snapshot_scores(identities: DataFrame, scores: DataFrame, exclude_pattern: str) -> DataFrame:
    """Every score of each identity's profile at exactly its chosen update.

    The join is on (profile, update) with no cohort filter, because one update
    may land in several cohorts. Repeated rows and cells all stay.
    """
    rows = exclude_namespace(scores, exclude_pattern).select(
        "profile_id", "update_ms", attribute_name("parent_name", "name").alias("attribute"), "value")
    timed = identities.select("external_key", "profile_id", "update_ms", format_epoch_ms("created_ms").alias("created_at"),
                              format_epoch_ms("update_ms").alias("last_update"))
    return timed.join(rows, ["profile_id", "update_ms"]).select(
        "external_key", "profile_id", "created_at", "last_update", "attribute", "value")


def distinct_days(df: DataFrame, column: str) -> list[int]:
    """The days in ``column``, to be used as a partition filter; the calendar bounds their number."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def cohorts_of_updates(identities: DataFrame, index: DataFrame) -> list[int]:
    """Cohorts holding rows of the identities' chosen updates.

    Only the index partitions of the updates' days are read. The results are
    day numbers, a list bounded by the calendar, used as partition filters.
    """
    wanted = (identities.select("profile_id", "update_ms").distinct()
              .withColumn("update_day", epoch_ms_day("update_ms")))
    days = distinct_days(wanted, "update_day")
    if not days:
        return []
    listed = index.where(F.col("update_day").isin(days))
    return distinct_days(listed.join(wanted, ["update_day", "profile_id", "update_ms"]), "cohort")


def snapshot_scores_indexed(identities: DataFrame, stored: DataFrame, index: DataFrame,
                            exclude_pattern: str) -> DataFrame:
    """:func:`snapshot_scores` over cohort-partitioned scores, reading only the
    partitions of the cohorts the chosen updates landed in."""
    needed = stored.where(F.col("cohort").isin(cohorts_of_updates(identities, index)))
    return snapshot_scores(identities, needed, exclude_pattern)


def scores_as_of(scores: DataFrame, as_of_ms: int, exclude_pattern: str) -> DataFrame:
    """Each profile's scores at its newest update at or before ``as_of_ms``,
    averaged per attribute. The newest update is chosen over all rows; the
    exclusions apply to the rows of that update afterwards."""
    newest = rows_at_group_max(scores.where(F.col("update_ms") <= as_of_ms), ["profile_id"], "update_ms")
    rows = exclude_namespace(newest, exclude_pattern).where(F.col("value").isNotNull())
    return (rows.groupBy("profile_id", "update_ms", attribute_name("parent_name", "name").alias("attribute"))
            .agg(F.avg("value").alias("value")))


def votes_as_of(identities: DataFrame, votes: DataFrame) -> DataFrame:
    """Backward as-of join: per identified profile and brand, every vote row at
    the latest vote time at or before the profile's update.

    No look-back limit; ties, repeats and NULL votes stay; a vote exactly at
    the update counts. The rank is taken per pair of profile and brand: each
    task first cuts its rows down to the latest per pair, then these are dealt
    out by pair, so a profile with very many votes spreads over tasks.
    """
    as_of = identities.select("profile_id", F.col("update_ms").alias("as_of_ms")).distinct()
    eligible = (votes.join(as_of, "profile_id")
                .where(F.col("update_ms") <= F.col("as_of_ms"))
                .select("profile_id", "brand_id", "update_ms", "vote"))
    # As one column, the pair isn't taken to be dealt out already by the join on the profile alone.
    paired = eligible.withColumn("_pair", F.struct("profile_id", "brand_id"))
    return (rows_at_group_max(paired, ["_pair"], "update_ms")
            .select("profile_id", "brand_id", F.col("update_ms").alias("vote_ms"), "vote"))


def votes_as_of_since(identities: DataFrame, latest: DataFrame, later: DataFrame, earlier: DataFrame,
                      start_ms: int) -> DataFrame:
    """:func:`votes_as_of` from a stored starting point, where each profile has one update.

    ``latest`` has every profile's latest votes at ``start_ms``, ``later`` the votes after it. Only profiles whose
    update is older need the votes before it, ``earlier``; without such profiles these are not read.
    """
    known = latest.select("profile_id", "brand_id", F.col("vote_ms").alias("update_ms"), "vote")
    found = votes_as_of(identities.where(F.col("update_ms") >= start_ms),
                        known.unionByName(later.select(*known.columns)))
    older = identities.where(F.col("update_ms") < start_ms)
    return found if older.isEmpty() else found.unionByName(votes_as_of(older, earlier))


def votes_as_of_instant(votes: DataFrame, as_of_ms: int) -> DataFrame:
    """Per profile and brand, every vote row at the latest time at or before ``as_of_ms``."""
    eligible = votes.where(F.col("update_ms") <= as_of_ms)
    return (rows_at_group_max(eligible, ["profile_id", "brand_id"], "update_ms")
            .select("profile_id", "brand_id", F.col("update_ms").alias("vote_ms"), "vote"))


def distinct_brands(brands: DataFrame, application: str) -> DataFrame:
    """Distinct brands of a tenant with their vote column.

    A brand id with two names in the tenant makes the job fail, whichever
    columns are read: a filter raises inside Spark, so nothing is collected.
    """
    named = (brands.where(F.col("application") == F.lit(application))
             .select("brand_id", "name").distinct()
             .groupBy("brand_id")
             .agg(F.count("*").alias("names"), F.min("name").alias("name")))
    conflict = F.raise_error(F.concat(F.lit("brand id has two names: "), F.col("brand_id").cast("string")))
    return named.where(F.when(F.col("names") == 1, F.lit(True)).otherwise(conflict.cast("boolean"))).select(
        "brand_id", "name", vote_name("name").alias("vote_column"))


def label_votes(as_of: DataFrame, identities: DataFrame, brands: DataFrame) -> DataFrame:
    """As-of votes with each identity's external key and the brand's vote column.

    Unknown brands and other tenants' brands drop out; NULL votes stay.
    """
    keys = identities.select("profile_id", "external_key")
    return (as_of.join(keys, "profile_id")
            .join(brands.select("brand_id", "vote_column"), "brand_id")
            .select("external_key", F.col("vote_column").alias("attribute"), "vote"))


def attach_votes(wide_scores: DataFrame, wide_votes: DataFrame) -> DataFrame:
    """Left join on the external key; keys without votes stay."""
    return wide_scores.join(wide_votes, "external_key", "left")
