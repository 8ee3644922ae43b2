"""A small hand-worked dataset in which each row exercises one rule.

All values are made up for the tests. The run processes cohort 20240102 for
tenant ``shop``; links must be after 20231231 and keys longer than 15
characters.
"""

from __future__ import annotations

import datetime as dt
import os

from cohortline.config import RunConfig

CONFIG = RunConfig(run_date=dt.date(2024, 1, 3))

PROFILES = [
    ("p1", 1700000000000, "shop"), ("p2", 1600000000000, "shop"), ("p3", 1650000000000, "shop"),
    ("p4", 1660000000000, "shop"), ("p5", 1700000000000, "other"), ("p6", 1700000000000, "shop"),
    ("p7", 1700000000000, "shop"), ("p8", 1500000000000, "shop"), ("p9", 1700000000999, "shop"),
]

KEY_LINKS = [
    ("KEY-A-0000000000", "p1", 20240101), ("KEY-A-0000000000", "p2", 20240101),
    ("KEY-A-0000000000", "p8", 20240101), ("KEY-B-0000000000", "p3", 20240101),
    ("KEY-B-0000000000", "p4", 20240101), ("KEY-C-0000000000", "p5", 20240101),
    ("KEY-D-000000000", "p6", 20240101), ("KEY-E-0000000000", "p7", 20231231),
    ("KEY-F-0000000000", "p9", 20240101),
]

SCORES = [
    ("p1", 1704157200000, 20240102, "demographics:gender", "female", 0.125),
    ("p1", 1704160800000, 20240102, "demographics:gender", "female", 0.5),
    ("p1", 1704160800000, 20240102, "demographics:gender", "female", 1.0),
    ("p1", 1704160800000, 20240102, "demographics:gender", "male", 0.25),
    ("p1", 1704160800000, 20240102, "tags:pets", "cats", 0.1),
    ("p1", 1704160800000, 20240102, "tagsXint:pets", "cats", 0.875),
    ("p1", 1704160800000, 20240102, "tags:unlisted", "thing", 0.5),
    ("p1", 1704164400000, 20240102, "tags:pets", "dogs", 0.875),
    ("p2", 1704157200000, 20240102, "demographics:gender", "male", 1.0),
    ("p3", 1704168000000, 20240102, "demographics:gender", "female", 0.5),
    ("p3", 1704168000000, 20240102, "demographics:gender", "male", 0.5),
    ("p3", 1704168000000, 20240102, "tags:pets", "dogs", 0.0625),
    ("p4", 1704168000000, 20240102, "demographics:gender", "male", 0.0),
    ("p5", 1704157200000, 20240102, "demographics:gender", "male", 1.0),
    ("p6", 1704157200000, 20240102, "demographics:gender", "male", 1.0),
    ("p7", 1704157200000, 20240102, "demographics:gender", "male", 1.0),
    ("p8", 1704070800000, 20240101, "demographics:gender", "male", 1.0),
    ("p9", 1704239999999, 20240102, "demographics:gender", "female", None),
    ("p9", 1704239999999, 20240102, "tags:pets", "dogs", 0.5),
]

BRANDS = [(1, "Acme", "shop"), (1, "Acme", "shop"), (2, "Bolt", "shop"), (3, "Cog", "other")]

VOTES = [
    ("p1", 1, 1704067200000, -1.0), ("p1", 1, 1704160800000, 1.0), ("p1", 1, 1704160800001, -1.0),
    ("p1", 3, 1704067200000, 1.0), ("p2", 2, 1704067200000, 1.0), ("p3", 2, 1704067200000, 1.0),
    ("p4", 2, 1704067200000, 0.0),
]

LAYOUT = ["external_key", "profile_id", "created_at", "last_update", "demographics:gender:female",
          "demographics:gender:male", "tags:pets:cats", "tags:pets:dogs", "tags:pets:birds",
          "votes:acme", "votes:bolt"]

DICTIONARY = [
    (1, "demographics:gender:female", "D01", "Gender", "Female"),
    (2, "demographics:gender:male", "D02", "Gender", "Male"),
    (3, "tags:pets:cats", "I01", "Pets", "Cats"),
    (4, "tags:pets:dogs", "I02", "Pets", "Dogs"),
    (5, "tags:pets:birds", "I03", "Pets", "Birds"),
]

KEEP = [("I01",), ("I02",), ("I03",)]

DEMOGRAPHICS_BEFORE = [("p1", "Gender", "Male"), ("p1", "Age", "18-20"), ("p9", "Gender", "Male")]
INTERESTS_BEFORE = [("p1", "Pets", "Dogs"), ("p1", "Travel", "Rail"), ("p3", "Pets", "Birds")]

EXPECTED_IDENTITIES = [
    ("KEY-A-0000000000", "p1", 1600000000000, 1704160800000),
    ("KEY-B-0000000000", "p3", 1650000000000, 1704168000000),
    ("KEY-B-0000000000", "p4", 1650000000000, 1704168000000),
    ("KEY-F-0000000000", "p9", 1700000000999, 1704239999999),
]

EXPECTED_EXTRACT = [
    ("KEY-A-0000000000", "p1", "2020-09-13 12:26:40", "2024-01-02 02:00:00", 0.75, 0.25, 0.1, None, None, 1.0, None),
    ("KEY-B-0000000000", "p3", "2022-04-15 05:20:00", "2024-01-02 04:00:00", 0.5, 0.5, None, 0.0625, None, None, 0.5),
    ("KEY-B-0000000000", "p4", "2022-04-15 05:20:00", "2024-01-02 04:00:00", None, 0.0, None, None, None, None, 0.5),
    ("KEY-F-0000000000", "p9", "2023-11-14 22:13:20", "2024-01-02 23:59:59", None, None, None, 0.5, None, None, None),
]

EXPECTED_DEMOGRAPHICS = [
    ("p1", "Age", "18-20"), ("p1", "Gender", "Female"), ("p3", "Gender", "Female"),
    ("p4", "Gender", "Male"), ("p9", "Gender", "Male"),
]

EXPECTED_INTERESTS = [("p1", "Pets", "Cats"), ("p3", "Pets", "Birds"), ("p9", "Pets", "Dogs")]


def write_tables(spark, folder: str) -> str:
    """Write the dataset as ``<folder>/<table>.parquet`` and return ``folder``."""
    tables = {
        "profiles": (PROFILES, "profile_id string, created_ms long, application string"),
        "key_links": (KEY_LINKS, "external_key string, profile_id string, link_day int"),
        "scores": (SCORES, "profile_id string, update_ms long, cohort int, parent_name string, name string, "
                           "value double"),
        "brands": (BRANDS, "brand_id long, name string, application string"),
        "votes": (VOTES, "profile_id string, brand_id long, update_ms long, vote double"),
        "extract_layout": ([(i + 1, c) for i, c in enumerate(LAYOUT)], "position int, column_name string"),
        "variable_dictionary": (DICTIONARY, "position int, attribute string, variable string, category string, "
                                            "subcategory string"),
        "interest_keep_list": (KEEP, "code string"),
        "user_demographics": (DEMOGRAPHICS_BEFORE, "user_id string, category string, subcategory string"),
        "user_interests": (INTERESTS_BEFORE, "user_id string, category string, subcategory string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
