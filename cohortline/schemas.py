"""Explicit schemas of the source and result tables."""

from pyspark.sql import types as T

PROFILES = T.StructType([
    T.StructField("profile_id", T.StringType()),
    T.StructField("created_ms", T.LongType()),
    T.StructField("application", T.StringType()),
])

KEY_LINKS = T.StructType([
    T.StructField("external_key", T.StringType()),
    T.StructField("profile_id", T.StringType()),
    T.StructField("link_day", T.IntegerType()),
])

SCORES = T.StructType([
    T.StructField("profile_id", T.StringType()),
    T.StructField("update_ms", T.LongType()),
    T.StructField("cohort", T.IntegerType()),
    T.StructField("parent_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

VOTES = T.StructType([
    T.StructField("profile_id", T.StringType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("update_ms", T.LongType()),
    T.StructField("vote", T.DoubleType()),
])

BRANDS = T.StructType([
    T.StructField("brand_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("application", T.StringType()),
])

LAYOUT = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
])

DICTIONARY = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("attribute", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
])

KEEP_LIST = T.StructType([T.StructField("code", T.StringType())])

LABELS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
])

IDENTITIES = T.StructType([
    T.StructField("external_key", T.StringType()),
    T.StructField("profile_id", T.StringType()),
    T.StructField("created_ms", T.LongType()),
    T.StructField("update_ms", T.LongType()),
])

# The coded extract's leading columns; every later column is a double score
# named by its variable code.
CODED_KEY_COLUMNS = ("file_name", "user_id", "created_at", "last_update")
# The wide extract's leading columns; every later column is a double measure.
WIDE_KEY_COLUMNS = ("external_key", "profile_id", "created_at", "last_update")

FIXED = {
    "profiles": PROFILES,
    "key_links": KEY_LINKS,
    "scores": SCORES,
    "votes": VOTES,
    "brands": BRANDS,
    "extract_layout": LAYOUT,
    "variable_dictionary": DICTIONARY,
    "interest_keep_list": KEEP_LIST,
    "user_demographics": LABELS,
    "user_interests": LABELS,
}
