"""Cutting the extract into shards and describing the delivered files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions import delivery_name, header_file_name, parse_window, window_end, window_start
from cohortline.sources.store import cut_lineage

_LOW_BITS = (1 << 33) - 1


def shard_count_and_size(n: int, target: int) -> tuple[int, int]:
    """count = max(1, n / target rounded half up); size = n div count."""
    count = max(1, (2 * n + target) // (2 * target))
    return count, n // count


def row_index(df: DataFrame, order_cols: Sequence[str], num_partitions: int | None = None
              ) -> tuple[DataFrame, int]:
    """Zero-based rank ``_i`` of every row in ``order_cols`` order, and the row count.

    Rows are range-partitioned on the order, sorted within partitions and given
    Spark's monotonically increasing id (partition index in the high bits, the
    row's place in its partition in the low bits). The ids are fixed by a
    checkpoint; only the per-partition row counts, one number per partition,
    reach the driver to turn partition indices into offsets. No step gathers the
    rows in one task.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_row_id", F.monotonically_increasing_id()))
    ordered = cut_lineage(ordered)
    counts = sorted((r["_part"], r["n"]) for r in
                    ordered.groupBy(F.shiftright("_row_id", 33).alias("_part"))
                    .agg(F.count("*").alias("n")).collect())
    if not counts:
        return ordered.withColumn("_i", F.lit(None).cast("long")).drop("_row_id"), 0
    sizes, offsets, total = dict(counts), [], 0
    for part in range(counts[-1][0] + 1):  # an array, so that a row finds its partition's offset at once
        offsets.append(total)
        total += sizes.get(part, 0)
    start = F.lit(offsets)[F.shiftright("_row_id", 33).cast("int")]
    index = start.cast("long") + F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS))
    return ordered.withColumn("_i", index).drop("_row_id"), total


def assign_shards(df: DataFrame, order_cols: Sequence[str], target: int,
                  num_partitions: int | None = None) -> DataFrame:
    """Cut rows into contiguous shards of about ``target`` rows, the last taking
    the remainder: shard = min(rank div size, count - 1).

    The order columns must tell rows apart: only they are ranked, and the other
    columns, which may be many, are joined back.
    """
    indexed, n = row_index(df.select(*order_cols), order_cols, num_partitions)
    count, size = shard_count_and_size(n, target)
    shard = F.least(F.floor(F.col("_i") / F.lit(max(size, 1))), F.lit(count - 1)).cast("int")
    return df.join(indexed.select(*order_cols, shard.alias("shard")), list(order_cols))


def shard_windows(sharded: DataFrame, prefix: str, shard_prefix: str) -> DataFrame:
    """Per shard: row count, update window and the shard and extract file names.

    When two shards share both window values each name gets ``_<shard>`` before
    its extension, so names never repeat.
    """
    per = sharded.groupBy("shard").agg(
        F.count("*").alias("rows"), F.min("last_update").alias("first"), F.max("last_update").alias("last"))
    per = per.select("shard", "rows", window_start("first").alias("window_start"),
                     window_end("last").alias("window_end"))
    # One row per shard: this window spans only the shard list.
    same = Window.partitionBy("window_start", "window_end")
    suffix = F.when(F.count("*").over(same) > 1, F.concat(F.lit("_"), F.col("shard").cast("string"))) \
        .otherwise(F.lit(""))
    per = per.withColumn("_suffix", suffix)
    return per.select(
        "shard", "rows", "window_start", "window_end",
        delivery_name("shard", shard_prefix, F.col("window_start"), F.col("window_end"), F.col("_suffix"))
        .alias("shard_file"),
        delivery_name("extract", prefix, F.col("window_start"), F.col("window_end"), F.col("_suffix"))
        .alias("extract_file"))


def manifest_counts(coded: DataFrame) -> DataFrame:
    """Per file, its distinct user ids plus one (the header line); NULL counts as one id."""
    return coded.groupBy("file_name").agg(
        (F.count_distinct("user_id") + F.max(F.col("user_id").isNull().cast("long")) + F.lit(1))
        .alias("record_count"))


def manifest(coded: DataFrame, prefix: str, header_count: int) -> DataFrame:
    """Manifest rows: one per data file (``.csv`` named ``.enc``), then one for the
    header file spanning the earliest window start and the latest window end."""
    counts = manifest_counts(coded)
    files = counts.select(F.replace("file_name", F.lit(".csv"), F.lit(".enc")).alias("name"),
                          F.col("record_count").cast("long"), F.lit(0).alias("_order"))
    start, end = parse_window(F.col("file_name"))
    span = counts.agg(F.min(start).alias("s"), F.max(end).alias("e"), F.count("*").alias("n"))
    header = span.where(F.col("n") > 0).select(
        header_file_name(prefix, F.col("s"), F.col("e")).alias("name"),
        F.lit(header_count).cast("long").alias("record_count"), F.lit(1).alias("_order"))
    return files.unionByName(header)


def manifest_lines(manifest_rows: DataFrame) -> DataFrame:
    """``name;count`` text lines, data files by name and the header line last."""
    return (manifest_rows.repartition(1).sortWithinPartitions("_order", "name")
            .select(F.concat_ws(";", "name", F.col("record_count").cast("string")).alias("value")))


def encrypt_lines(lines: DataFrame, keys: DataFrame, key_id: Column) -> DataFrame:
    """AES-256-CBC encryption of each line's UTF-8 text under the key ``key_id``
    of the one-row-per-key table ``keys(key_id, key)``; every payload gets a
    fresh random IV. The key is joined in from the table, so it never appears
    as a literal in the plan. A line whose key is missing makes the job fail."""
    tagged = lines.withColumn("key_id", key_id)
    missing = F.raise_error(F.concat(F.lit("no encryption key "), F.col("key_id"))).cast("boolean")
    return (tagged.join(keys.select("key_id", "key"), "key_id", "left")
            .where(F.when(F.col("key").isNotNull(), F.lit(True)).otherwise(missing))
            .withColumn("payload", F.aes_encrypt(F.encode(F.col("line"), "UTF-8"), F.col("key"),
                                                 F.lit("CBC"), F.lit("PKCS")))
            .drop("key", "key_id", "line"))
