"""Delimited extract files: reading, scanning file sets and writing.

Delivered extracts are ``;``-separated with every field quoted and quotes
doubled; wide shards are comma-separated with minimal quoting. Values are
compared, not bytes: Spark prints ``1.0E-5`` where other writers print
``1e-05``.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline import schemas

QUOTED_WRITE = {
    "sep": ";", "quoteAll": True, "quote": '"', "escape": '"', "header": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "nullValue": "", "emptyValue": "", "lineSep": "\n",
}


def coded_schema(codes: list[str]) -> T.StructType:
    """Schema of a coded extract file: user, two times, then one double per code."""
    fields = [T.StructField(c, T.StringType()) for c in ("user_id", "created_at", "last_update")]
    fields += [T.StructField(c, T.DoubleType()) for c in codes]
    return T.StructType(fields)


def read_layout_csv(spark: SparkSession, path: str) -> DataFrame:
    """Turn a header-only layout CSV into ``(position, column_name)`` rows."""
    header = spark.read.option("header", True).csv(path)
    names = header.columns
    rows = [(i + 1, n) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, schemas.LAYOUT)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path in its terms."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, of which no more than a buffer is read; None if the file is empty."""
    fs, hadoop_path = _file_system(spark, path)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def file_headers(spark: SparkSession, path: str, glob: str | None = None) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the column names in their first line."""
    reader = spark.read.format("binaryFile")  # lists files; their content is not read, as no one selects it
    listed = (reader.option("pathGlobFilter", glob) if glob else reader).load(path).select("path").collect()
    found: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(r["path"] for r in listed):
        if header := first_line(spark, file):
            found.setdefault(tuple(next(csv.reader([header.removeprefix("\ufeff")], delimiter=";"))), []).append(file)
    return found


def read_extracts(spark: SparkSession, path: str, schema: T.StructType,
                  skip_leading_spaces: bool = False, glob: str | None = None,
                  header_names: dict[str, str] | None = None) -> DataFrame:
    """Scan ``;``-separated, fully quoted extract files with a header.

    Each file's columns are found by its own header, so files may list them in
    any order and have further ones; a file that lacks one of the schema's
    fails the read. ``header_names`` gives the schema's name for headers that
    other tools write differently. Fields may hold line breaks. Each row keeps
    the name of its file in ``file_name``.
    """
    parts = read_extracts_by_header(spark, path, schema, schema.names, skip_leading_spaces, glob, header_names)
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField("file_name", T.StringType()), *schema.fields]))
    return reduce(DataFrame.unionByName, parts).select("file_name", *[F.col(f"`{n}`") for n in schema.names])


def read_extracts_by_header(spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str],
                            skip_leading_spaces: bool = False, glob: str | None = None,
                            header_names: dict[str, str] | None = None) -> list[DataFrame]:
    """The same, one table for all files with the same header, its columns in that header's order.

    Only the ``required`` columns must be in every file.
    """
    wanted = {f.name: f for f in schema.fields}
    parts = []
    for header, paths in file_headers(spark, path, glob).items():
        names = [(header_names or {}).get(h, h) for h in header]
        if missing := [n for n in required if n not in names]:
            raise ValueError(f"extract files lack columns {missing}: {paths[0]}")
        own = T.StructType([wanted.get(n) or T.StructField(f"_{i}", T.StringType()) for i, n in enumerate(names)])
        df = (spark.read.schema(own).option("sep", ";").option("header", True).option("quote", '"').option("escape", '"')
              .option("enforceSchema", True).option("multiLine", True).option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", skip_leading_spaces).option("ignoreTrailingWhiteSpace", False)
              .csv(paths))
        parts.append(df.select(F.col("_metadata.file_name").alias("file_name"), *[F.col(f"`{n}`") for n in names if n in wanted]))
    return parts


def write_quoted_csv(df: DataFrame, path: str, name_by: str | None = None) -> None:
    """Write ``;``-separated CSV with every field quoted; NULL is an empty quoted field.

    With ``name_by``, each value of that column names the one file that holds its rows.
    """
    if name_by:
        _write_named(df, path, name_by, QUOTED_WRITE)
    else:
        df.write.mode("overwrite").options(**QUOTED_WRITE).csv(path)


def write_wide_csv(df: DataFrame, path: str, name_by: str = "shard") -> None:
    """Write comma-separated shards: one header, minimal quoting, ``\\n`` line ends."""
    _write_named(df, path, name_by, {"header": True, "lineSep": "\n", "escape": '"',
                                     "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False})


def _write_named(df: DataFrame, path: str, name_by: str, options: dict) -> None:
    """Plain files named by a column in the new folder ``path``. All rows of a name must be in one task.

    Spark names its files itself, so they are written to a folder for each name and then moved.
    """
    spark, staged = df.sparkSession, f"{path}/_staged"
    df.write.partitionBy(name_by).options(**options).csv(staged)
    fs, folder = _file_system(spark, staged)
    for entry in fs.listStatus(folder):
        if entry.isDirectory():
            name = unquote(entry.getPath().getName().split("=", 1)[1])
            _move_only_file(spark, f"{staged}/{entry.getPath().getName()}", f"{path}/{name}")
    fs.delete(folder, True)


def _move_only_file(spark: SparkSession, folder: str, path: str) -> None:
    """Move the one data file in ``folder`` to ``path``."""
    fs, source = _file_system(spark, folder)
    parts = [f.getPath() for f in fs.listStatus(source) if f.getPath().getName().startswith("part-")]
    if len(parts) != 1 or not fs.rename(parts[0], _file_system(spark, path)[1]):
        raise OSError(f"{len(parts)} files in {folder}, to be moved to {path}")


def write_text_file(lines: DataFrame, path: str) -> None:
    """Write a table of one text column, all in one task, as the plain file ``path``, each line ending in a newline."""
    spark = lines.sparkSession
    staged = f"{path}.staged"
    lines.write.option("lineSep", "\n").text(staged)
    _move_only_file(spark, staged, path)
    fs, folder = _file_system(spark, staged)
    fs.delete(folder, True)


def numbered_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every ``line`` of the text files under ``path`` with its ``file_name`` and its ``line_no`` from 0.

    Files are read in splits. A line's number is its place in its split, by Spark's monotonically increasing id, after
    the lines of all splits before; only one row per split is gathered for that.
    """
    reader = spark.read.option("lineSep", "\n")
    split = ["file_name", "file_block_start"]
    lines = ((reader.option("pathGlobFilter", glob) if glob else reader).text(path)
             .select(*[F.col(f"_metadata.{c}") for c in split], F.col("value").alias("line"),
                     F.monotonically_increasing_id().alias("_id")))
    sizes = lines.groupBy(*split).agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("file_name").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*split, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lines.join(starts, split).select("file_name", (F.col("_id") + F.col("_shift")).alias("line_no"), "line")


def concat_extracts(frames: list[DataFrame]) -> DataFrame:
    """All rows of several extracts under one header; repeats stay.

    Frames are aligned by column name, and a frame whose columns differ from the
    first one's is rejected rather than silently misaligned.
    """
    first = frames[0]
    for other in frames[1:]:
        if sorted(other.columns) != sorted(first.columns):
            raise ValueError("extracts have different headers")
    out = first
    for other in frames[1:]:
        out = out.unionByName(other)
    return out
