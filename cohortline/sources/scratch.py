"""Intermediate tables of a run, written to the shared working folder and removed when no longer needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.session import fresh_dir


class Scratch:
    """Writes tables under one new folder. As a context manager it removes that folder at the end."""

    def __init__(self, spark: SparkSession, name: str = "scratch"):
        self.spark = spark
        self.root = fresh_dir(spark, name)
        self.n = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read from there, so that later steps don't compute it again."""
        self.n += 1
        path = f"{self.root}/{self.n}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
