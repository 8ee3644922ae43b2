"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock formatting, adaptive execution
# (runtime broadcast choice, partition coalescing and skew-join splitting) and
# no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Times are stored as UTC epoch milliseconds and formatted as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Most bytes in a batch of rows for Python, but for its last row.
BATCH_BYTES = 8_000_000


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand whole texts to Python in batches of bounded size, not of 10,000 rows however long they are.

    A limit that the session already has stays.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local session
    without the setting gets a fresh private folder, as tests do.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="cohortline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Version of the layout of the jobs' own tables and stream checkpoints. A
# stream checkpoint only fits the sink layout it was made with, so a layout
# change moves everything to new folders instead of resuming old state.
LAYOUT_VERSION = "layout-3"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for the jobs' own tables."""
    return "/".join([checkpoint_root(spark), "cohortline", LAYOUT_VERSION, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A folder no earlier run has used."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def dataset_tag(base_dir: str) -> str:
    """A short, stable folder name for the tables under ``base_dir``."""
    import hashlib

    return hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
