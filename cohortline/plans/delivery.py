"""Packaging the day's extract for delivery.

The wide extract is cut into contiguous shards in key order, each shard is
named by its update window, coded (attributes renamed to variable codes) and
written as one ``;``-separated, fully quoted file. A manifest lists each
file's distinct users plus one and a line for the header file. Deliveries are
versioned folders: a rerun writes a complete new folder that then replaces
the previous one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.config import DEFAULT, RunConfig
from cohortline.functions import manifest_file_name
from cohortline.operators import delivery as ops
from cohortline.functions.sqltext import ident
from cohortline.operators.reshape import encode_columns
from cohortline.plans.extract import SNAPSHOT_CTE, VOTES_CTE, layout_columns, stored_extract
from cohortline.session import dataset_tag, fresh_dir, use_utc, work_dir
from cohortline.sources import files
from cohortline.sources.store import VersionedTable
from cohortline.sources.tables import Tables

KEYS = ["external_key", "profile_id"]

_SHARD_CTE = SNAPSHOT_CTE + """,
extract_rows AS (
  SELECT DISTINCT external_key, profile_id, last_update FROM snapshot
  WHERE value IS NOT NULL AND created_at IS NOT NULL),
plan AS (
  SELECT greatest(1, round(count(*) / 20000.0))::BIGINT AS shards, count(*) AS n FROM extract_rows),
ranked AS (
  SELECT e.*, row_number() OVER (ORDER BY external_key, profile_id) - 1 AS i FROM extract_rows e),
sharded AS (
  SELECT r.external_key, r.profile_id, r.last_update,
         least(floor(r.i / (p.n // p.shards)), p.shards - 1)::INTEGER AS shard
  FROM ranked r, plan p)"""

SHARD_ASSIGNMENT_SQL = "WITH" + _SHARD_CTE + "\nSELECT external_key, profile_id, shard FROM sharded"

SHARD_WINDOWS_SQL = "WITH" + _SHARD_CTE + """,
windows AS (
  SELECT shard, count(*) AS rows,
         replace(substr(min(last_update), 1, 10), '-', '') || '000000' AS window_start,
         replace(replace(replace(max(last_update), '-', ''), ':', ''), ' ', '') AS window_end
  FROM sharded GROUP BY shard),
named AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY window_start, window_end) > 1
                 THEN '_' || shard ELSE '' END AS sfx
  FROM windows)
SELECT shard, rows, window_start, window_end,
       'audx-profile-' || window_start || '-' || window_end || sfx || '.csv' AS shard_file,
       'AUDX_' || window_start || '_' || window_end || sfx || '.csv' AS extract_file
FROM named"""

DELIVERY_MANIFEST_SQL = r"""
SELECT replace(file_name, '.csv', '.enc') AS name,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) + 1 AS record_count
FROM coded_extract GROUP BY file_name
UNION ALL
SELECT 'AUDX_PROFILE_HEADER_' || min(regexp_extract(file_name, '(\d{14})\D+(\d{14})', 1)) || '_'
       || max(regexp_extract(file_name, '(\d{14})\D+(\d{14})', 2)) || '.enc', 1399
FROM coded_extract HAVING count(*) > 0"""

PACKAGE_DELIVERY_SQL = "WITH" + _SHARD_CTE + """,
windows AS (
  SELECT shard,
         replace(substr(min(last_update), 1, 10), '-', '') || '000000' AS window_start,
         replace(replace(replace(max(last_update), '-', ''), ':', ''), ' ', '') AS window_end
  FROM sharded GROUP BY shard),
files AS (
  SELECT shard, window_start, window_end,
         'AUDX_' || window_start || '_' || window_end
         || CASE WHEN count(*) OVER (PARTITION BY window_start, window_end) > 1
                 THEN '_' || shard ELSE '' END || '.csv' AS extract_file
  FROM windows)
SELECT replace(f.extract_file, '.csv', '.enc') AS name, count(DISTINCT s.profile_id) + 1 AS record_count
FROM sharded s JOIN files f USING (shard) GROUP BY f.extract_file
UNION ALL
SELECT 'AUDX_PROFILE_HEADER_' || min(window_start) || '_' || max(window_end) || '.enc', 1399
FROM files HAVING count(*) > 0"""

FIRST_DELIVERY_SQL = ("WITH" + VOTES_CTE + _SHARD_CTE.removeprefix(SNAPSHOT_CTE) + """,
windows AS (
  SELECT shard, replace(substr(min(last_update), 1, 10), '-', '') || '000000' AS window_start,
         replace(replace(replace(max(last_update), '-', ''), ':', ''), ' ', '') AS window_end
  FROM sharded GROUP BY shard),
files AS (
  SELECT shard, 'AUDX_' || window_start || '_' || window_end
         || CASE WHEN count(*) OVER (PARTITION BY window_start, window_end) > 1
                 THEN '_' || shard ELSE '' END || '.csv' AS extract_file
  FROM windows),
cells AS (
  SELECT external_key, profile_id, attribute FROM snapshot WHERE value IS NOT NULL AND created_at IS NOT NULL
  UNION
  SELECT r.external_key, r.profile_id, l.attribute
  FROM extract_rows r JOIN labelled l USING (external_key) WHERE l.vote IS NOT NULL),
created AS (SELECT DISTINCT external_key, profile_id, created_at FROM snapshot)
SELECT s.external_key, s.profile_id, c.created_at, s.last_update, f.extract_file,
       (SELECT count(*) FROM cells x JOIN extract_layout l ON l.column_name = x.attribute AND l.position >= 5
        WHERE x.external_key = s.external_key AND x.profile_id = s.profile_id)::INTEGER AS filled
FROM sharded s JOIN files f USING (shard) JOIN created c USING (external_key, profile_id)""").replace(
    "cohort = 20240615", "cohort BETWEEN 20240501 AND 20240623")

#: A first delivery of all customers updated from 1 May to 23 June 2024.
FIRST_DELIVERY = replace(DEFAULT, run_date=dt.date(2024, 6, 24), first_cohort=20240501)


# --- building blocks -------------------------------------------------------------

def dictionary_codes(dictionary: DataFrame) -> list[tuple[str, str]]:
    """``(attribute, variable)`` pairs in dictionary position order."""
    rows = dictionary.select("position", "attribute", "variable").collect()
    return [(r["attribute"], r["variable"]) for r in sorted(rows, key=lambda r: r["position"])]


def shard_extract(extract: DataFrame, cfg: RunConfig) -> DataFrame:
    """The extract with each row's ``shard``; rows are range-partitioned in key order."""
    return ops.assign_shards(extract, KEYS, cfg.shard_target)


def name_shards(sharded: DataFrame, cfg: RunConfig) -> DataFrame:
    return ops.shard_windows(sharded, cfg.file_prefix, cfg.shard_prefix)


def coded_rows(sharded: DataFrame, windows: DataFrame, codes: list[tuple[str, str]]) -> DataFrame:
    """Coded extract rows tagged with their delivery file, keys kept for ordering."""
    names = windows.select("shard", F.col("extract_file").alias("file_name"))
    with_names = sharded.join(names, "shard")
    return encode_columns(with_names, codes, id_col="profile_id", extra_cols=["file_name", *KEYS])


def write_delivery_files(coded: DataFrame, data_dir: str) -> None:
    """One fully quoted ``;``-separated file per delivery file name, rows in key order.

    Rows of one file share a task (hash-partitioned by name) and are sorted by
    name and key before the keys are dropped, so the writer needs no sort of its own.
    """
    parts = max(1, int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (coded.repartition(parts, "file_name")
               .sortWithinPartitions("file_name", *KEYS)
               .drop(*KEYS))
    files.write_quoted_csv(ordered, data_dir, name_by="file_name")


def read_delivery_files(spark: SparkSession, data_dir: str, codes: list[str]) -> DataFrame:
    """Coded extract rows read back from delivered files, with their file name."""
    df = (spark.read.schema(files.coded_schema(codes))
          .option("sep", ";").option("header", True).option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("mode", "FAILFAST").csv(data_dir))
    return df.selectExpr("_metadata.file_name", *[ident(c) for c in df.columns])


def write_manifest(manifest_rows: DataFrame, path: str) -> None:
    """``name;count`` lines, each ending in a newline, as the plain text file ``path``."""
    files.write_text_file(ops.manifest_lines(manifest_rows), path)


def delivery_store(spark: SparkSession, base_dir: str, cfg: RunConfig) -> VersionedTable:
    run = f"run={cfg.run_date}" if cfg.first_cohort is None else f"run={cfg.run_date}-from={cfg.first_cohort}"
    return VersionedTable(spark, work_dir(spark, "delivery", dataset_tag(base_dir), run))


def write_wide_shards_csv(sharded: DataFrame, windows: DataFrame, path: str) -> None:
    """The wide extract as one comma-separated file per shard, named by the
    shard's file name, rows in key order."""
    names = windows.select("shard", "shard_file")
    parts = max(1, int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (sharded.join(names, "shard").drop("shard").repartition(parts, "shard_file")
               .sortWithinPartitions("shard_file", *KEYS))
    files.write_wide_csv(ordered, path, name_by="shard_file")


def package(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT, write_wide_shards: bool = False) -> dict:
    """Write the day's delivery into a fresh folder and make it current.

    The raw wide shards are written beside the coded files only if asked for.
    Returns the folder, its data and manifest paths, the variable codes, and the wide extract's rows with the
    ``extract_file`` that holds each.
    """
    use_utc(spark)
    t = Tables(spark, base_dir)
    extract = stored_extract(spark, base_dir, cfg)
    sharded = shard_extract(extract, cfg)
    # One row per shard, used by both file writers: computed once.
    windows = name_shards(sharded, cfg).persist()
    try:
        codes = dictionary_codes(t.variable_dictionary)
        store = delivery_store(spark, base_dir, cfg)
        version, folder = store.allocate()
        data_dir = f"{folder}/data"
        if write_wide_shards:
            write_wide_shards_csv(sharded, windows, f"{folder}/shards")
        write_delivery_files(coded_rows(sharded, windows, codes), data_dir)
    finally:
        windows.unpersist()
    written = read_delivery_files(spark, data_dir, [c for _, c in codes])
    rows = ops.manifest(written, cfg.file_prefix, cfg.header_count)
    manifest_path = f"{folder}/{manifest_file_name(cfg.file_prefix, cfg.previous_day_text)}"
    write_manifest(rows, manifest_path)
    store.record(version, folder, tag=str(cfg.run_date))
    return {"folder": folder, "data": data_dir, "manifest": manifest_path,
            "codes": [c for _, c in codes],
            "rows": sharded.join(windows.select("shard", "extract_file"), "shard")}


def encrypt_delivery(spark: SparkSession, data_dir: str, key_table: str, key_id: str) -> DataFrame:
    """Every line of the delivered data files, header included, encrypted; lines are numbered from 0 (the header)."""
    lines = files.numbered_lines(spark, data_dir, glob="*.csv").withColumn(
        "file_name", F.replace("file_name", F.lit(".csv"), F.lit(".enc")))
    out = ops.encrypt_lines(lines, spark.read.parquet(key_table), F.lit(key_id))
    return out.select("file_name", "line_no", "payload")


# --- jobs ----------------------------------------------------------------------------

def shard_assignment(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The day's extract rows cut into contiguous shards of about the target size."""
    return shard_extract(stored_extract(spark, base_dir, cfg), cfg).select(*KEYS, "shard")


def shard_windows(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per shard: row count, update window and delivery file names."""
    return name_shards(shard_extract(stored_extract(spark, base_dir, cfg), cfg), cfg)


def delivery_manifest(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The control manifest of the coded extract files, also written as text lines."""
    use_utc(spark)
    coded = Tables(spark, base_dir).coded_extract.select("file_name", "user_id")
    rows = ops.manifest(coded, cfg.file_prefix, cfg.header_count)
    write_manifest(rows, f"{fresh_dir(spark, 'manifest')}/{manifest_file_name(cfg.file_prefix, cfg.previous_day_text)}")
    return rows.select("name", "record_count")


def package_delivery(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Write the day's sharded, coded, quoted files and their manifest; return the manifest."""
    out = package(spark, base_dir, cfg)
    lines = spark.read.text(out["manifest"])
    parts = F.split("value", ";")
    return lines.select(parts[0].alias("name"), parts[1].cast("long").alias("record_count"))


def first_delivery(spark: SparkSession, base_dir: str, cfg: RunConfig = FIRST_DELIVERY) -> DataFrame:
    """Deliver every customer updated in a range of days once, at their newest update, as a daily delivery would.

    The whole range is resolved in one plan and becomes one set of files with one manifest. Returns each extract row's
    keys and times, the file that holds it and how many of the layout's values are ``filled``.
    """
    rows = package(spark, base_dir, cfg)["rows"]
    values = layout_columns(Tables(spark, base_dir).extract_layout)[4:]
    filled = F.size(F.array_compact(F.array(*[F.col(ident(c)) for c in values])))
    return rows.select(*KEYS, "created_at", "last_update", "extract_file", filled.alias("filled"))


def encode_extract_columns(spark: SparkSession, base_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The day's coded extract rows: each extract row renamed to variable codes,
    tagged with the delivery file of its shard."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    sharded = shard_extract(stored_extract(spark, base_dir, cfg), cfg)
    coded = coded_rows(sharded, name_shards(sharded, cfg), dictionary_codes(t.variable_dictionary))
    return coded.drop(*KEYS)
