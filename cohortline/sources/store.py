"""Versioned tables and partitioned writes.

A state table is never changed in place. Each merge writes a complete new
version folder; only after that write has committed is the version recorded in
the table's log, so readers keep seeing the previous version until the new one
is whole, and a run that stops half-way leaves no trace readers can see.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.config import RunConfig
from cohortline.session import checkpoint_root, dataset_tag, work_dir

LOG_SCHEMA = "version long, path string, tag string, committed_ms long"


class VersionedTable:
    """A table stored as numbered, immutable versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:  # no version committed yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def latest(self) -> tuple[int, str] | None:
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.desc("version")).select("version", "path").first()
        return (row["version"], row["path"]) if row else None

    def version_for_tag(self, tag: str) -> str | None:
        """Path of the version committed under ``tag``, if any."""
        log = self._log()
        if log is None:
            return None
        row = log.where(F.col("tag") == tag).orderBy(F.desc("version")).select("path").first()
        return row["path"] if row else None

    def read(self) -> DataFrame:
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(latest[1])

    def allocate(self) -> tuple[int, str]:
        """A fresh folder for the next version; nothing reads it until :meth:`record`."""
        latest = self.latest()
        version = 1 if latest is None else latest[0] + 1
        return version, f"{self.root}/version={version:08d}-{uuid.uuid4().hex[:8]}"

    def record(self, version: int, path: str, tag: str = "") -> None:
        """Make a completely written version the current one."""
        entry = self.spark.createDataFrame(
            [(version, path, tag, int(time.time() * 1000))], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)

    def commit(self, df: DataFrame, tag: str = "", partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version and record it; returns its path."""
        version, path = self.allocate()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.record(version, path, tag)
        return path


class BucketedTable:
    """A state table cut into buckets by the hash of a key, so that a merge rewrites only those that it changes.

    A version is a list of the buckets' folders, itself a small versioned table. A merge writes new folders first and
    then makes the list that names them current; all other buckets keep the files that they had. The number of buckets
    is fixed by a table's first version. Rows with a NULL key share a bucket.
    """

    COLUMN = "key_bucket"

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType, buckets: int = 32):
        self.spark, self.root, self.key, self.schema = spark, root.rstrip("/"), key, schema
        self.versions = VersionedTable(spark, f"{self.root}/versions")
        if self.exists():
            buckets = self.versions.read().agg(F.max("buckets")).first()[0]
        self.buckets = buckets

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def folders(self) -> dict[int, str]:
        """Where each bucket's rows are; one that never had any has no folder."""
        rows = self.versions.read().where(F.col("folder").isNotNull()).select("bucket", "folder").collect()
        return {r["bucket"]: r["folder"] for r in rows}

    def read(self) -> DataFrame:
        return self._read(self.folders().values())

    def create(self, rows: DataFrame, tag: str = "") -> None:
        """Write the table's first version."""
        self._commit(self._write(rows), tag)

    def merge(self, batch: DataFrame, step: Callable[[DataFrame, DataFrame], DataFrame], tag: str = "") -> None:
        """Replace the buckets that ``batch`` has keys of by ``step(their rows, batch)``.

        The step must treat each key by itself, and leave those that the batch lacks as they are.
        """
        batch = cut_lineage(batch)  # read for its buckets, then to be merged
        touched = {r[0] for r in batch.select(self._bucket()).distinct().collect()}
        before = self.folders()
        current = self._read(folder for bucket, folder in before.items() if bucket in touched)
        kept = {bucket: folder for bucket, folder in before.items() if bucket not in touched}
        self._commit(kept | self._write(step(current, batch)), tag)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias(self.COLUMN)

    def _read(self, folders) -> DataFrame:
        folders = sorted(folders)
        return self.spark.read.schema(self.schema).parquet(*folders) if folders \
            else self.spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame) -> dict[int, str]:
        """Write rows to new folders, one for each bucket that has any."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        (rows.select(*self.schema.names, self._bucket()).hint("rebalance", self.COLUMN)
         .write.partitionBy(self.COLUMN).parquet(folder))
        written = self.spark.read.schema(T.StructType([T.StructField(self.COLUMN, T.IntegerType())])).parquet(folder)
        return {r[0]: f"{folder}/{self.COLUMN}={r[0]}" for r in written.distinct().collect()}

    def _commit(self, folders: dict[int, str], tag: str) -> None:
        entries = [(bucket, folder, self.buckets) for bucket, folder in folders.items()] or [(None, None, self.buckets)]
        listed = self.spark.createDataFrame(entries, "bucket int, folder string, buckets int")
        self.versions.commit(listed.coalesce(1), tag)


def config_table(spark: SparkSession, name: str, base_dir: str, cfg: RunConfig) -> VersionedTable:
    """The versions of a job's table for one set of source tables and one configuration.

    A later run, with the same or another configuration, leaves what earlier
    runs have returned as it was.
    """
    return VersionedTable(spark, work_dir(spark, name, dataset_tag(base_dir), cfg.tag))


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Later stages then read finished data instead of recomputing a long plan,
    which also bounds the work lost when an executor disappears.
    """
    checkpoint_root(df.sparkSession)
    # Computed once into the cache, then written from it; the cached copy is
    # released once the checkpoint files exist.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
