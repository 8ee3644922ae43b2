"""The whole daily run: extract, code, deliver and merge both label states."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.config import DEFAULT, RunConfig
from cohortline.operators import state
from cohortline.plans.delivery import package, read_delivery_files
from cohortline.plans.labels import coded_demographic_labels, coded_interest_labels, commit_state
from cohortline.sources.tables import Tables


@dataclass
class States:
    """The two label states, demographic and interest labels of users, and the delivery that led to them."""

    demographics: DataFrame
    interests: DataFrame
    delivery: dict | None = None

    def rows(self) -> DataFrame:
        """All rows of both, tagged by kind."""
        columns = ("user_id", "category", "subcategory")
        return (self.demographics.select(F.lit("demographic").alias("kind"), *columns)
                .unionByName(self.interests.select(F.lit("interest").alias("kind"), *columns)))


def source_states(spark: SparkSession, base_dir: str) -> States:
    """The states that the source tables hold."""
    t = Tables(spark, base_dir)
    return States(t.user_demographics, t.user_interests)


def run_day(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT, start: States | None = None) -> States:
    """Write the day's extract and coded files, then merge the labels of those
    files alone into new versions of both label states.

    The merge begins with the states ``start``, or else with the source
    tables, so that running a day again from the same states gives the same.
    """
    t = Tables(spark, base_dir)
    start = start or source_states(spark, base_dir)
    delivered = package(spark, base_dir, cfg, write_wide_shards=True)
    coded = read_delivery_files(spark, delivered["data"], delivered["codes"])
    dictionary = t.variable_dictionary
    demographics = state.merge_demographics(start.demographics, coded_demographic_labels(coded, dictionary))
    interests = state.merge_interests(
        start.interests, coded_interest_labels(coded, dictionary, t.interest_keep_list, cfg))
    tag = str(cfg.run_date)
    return States(commit_state(spark, base_dir, "daily_user_demographics", demographics, tag),
                  commit_state(spark, base_dir, "daily_user_interests", interests, tag), delivered)


def run_days(spark: SparkSession, base_dir: str, first: dt.date, last: dt.date, cfg: RunConfig = DEFAULT,
             start: States | None = None) -> States:
    """Run every date from ``first`` to ``last``, each from the states that the date before it left."""
    states = start or source_states(spark, base_dir)
    for n in range((last - first).days + 1):
        states = run_day(spark, base_dir, replace(cfg, run_date=first + dt.timedelta(days=n)), states)
    return states


def daily_extract_to_labels(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The new demographic and interest label states after the day's run, tagged by kind."""
    return run_day(spark, base_dir, cfg).rows()


def daily_labels_over_days(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT, days: int = 7) -> DataFrame:
    """Both label states after a week of daily runs that ends with the run date."""
    return run_days(spark, base_dir, cfg.run_date - dt.timedelta(days=days - 1), cfg.run_date, cfg).rows()
