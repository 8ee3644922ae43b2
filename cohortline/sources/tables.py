"""Source tables, read with explicit schemas.

Each table is one Parquet dataset named ``<base_dir>/<name>.parquet``; a JDBC
source can stand in through :func:`read_jdbc`. Doubles are normalised on read:
NaN is a missing value, so it becomes NULL and every later step can treat
"no value" one way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortline import schemas
from cohortline.functions.sqltext import ident


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    doubles = {f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not doubles:
        return df
    return df.selectExpr(*[
        f"nanvl({ident(c)}, CAST(NULL AS DOUBLE)) AS {ident(c)}" if c in doubles else ident(c)
        for c in df.columns])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a source table; known tables get their fixed schema."""
    reader = spark.read
    schema = schemas.FIXED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return nan_to_null(reader.parquet(table_path(base_dir, name)))


def read_coded_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coded extract rows: four key columns, then one double per code."""
    df = spark.read.parquet(table_path(base_dir, "coded_extract"))
    return nan_to_null(df)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a relational source table in parallel ranges of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return nan_to_null(reader.load())


class Tables:
    """Lazy access to the tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name == "coded_extract":
            return read_coded_extract(self.spark, self.base_dir)
        return read_table(self.spark, self.base_dir, name)
