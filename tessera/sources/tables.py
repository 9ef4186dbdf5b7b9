"""Versioned Parquet tables on any Hadoop filesystem.

A table is a folder; each write adds a complete version ``v=<n>`` beside the earlier ones and
readers take the newest version whose ``_SUCCESS`` marker exists, so a half-written version is
never read and a job can overwrite a table that its own plan reads. This is the whole storage
layer: one writer per table, no log, no compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION_PREFIX = "v="


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def table_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Committed versions of a table, oldest first."""
    fs, jpath = filesystem(spark, table_path)
    if not fs.exists(jpath):
        return []
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            marker = status.getPath().suffix("/_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(versions)


def version_path(table_path: str, version: int) -> str:
    return f"{table_path}/{_VERSION_PREFIX}{version:08d}"


def write_version(df: DataFrame, table_path: str, version: int | None = None) -> int:
    """Write ``df`` as the table's next complete version (data and schema) and return its number.

    An explicit ``version`` that already exists is left as it is, so replaying a micro-batch
    that already committed changes nothing.
    """
    spark = df.sparkSession
    existing = table_versions(spark, table_path)
    if version is None:
        version = (existing[-1] + 1) if existing else 1
    elif version in existing:
        return version
    df.write.mode("overwrite").parquet(version_path(table_path, version))
    return version


def read_version(spark: SparkSession, table_path: str, version: int | None = None,
                 schema: T.StructType | str | None = None) -> DataFrame:
    """Read the newest committed version (or a given one)."""
    if version is None:
        versions = table_versions(spark, table_path)
        if not versions:
            raise FileNotFoundError(f"table {table_path} has no committed version")
        version = versions[-1]
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(table_path, version))


def ensure_table(spark: SparkSession, table_path: str, schema: T.StructType | str) -> int:
    """Create an empty table with ``schema`` when it has no version yet; return the newest version."""
    versions = table_versions(spark, table_path)
    if versions:
        return versions[-1]
    empty = spark.createDataFrame([], schema)
    return write_version(empty, table_path, 0)


def overwrite_table(df: DataFrame, table_path: str) -> int:
    """Replace a table's data and schema with ``df`` (as a new version)."""
    return write_version(df, table_path)


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables with the same columns hold the same rows, each as often, in any order.

    Compares counts and sums of row hashes, so nothing is shuffled but one row per task.
    """
    from pyspark.sql import functions as F

    def summary(df: DataFrame):
        columns = sorted(one.columns)
        row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])  # a hash alone skips nulls
        return df.agg(F.count("*"), F.sum(row.cast("decimal(38,0)"))).first()

    return summary(one) == summary(other)


def inspect_table(df: DataFrame, order_by: str | list[str], n: int = 10,
                  show_schema: bool = True) -> DataFrame:
    """Row count plus the first ``n`` rows in a total order, as checked after every load and merge.

    Prints the schema, counts the table once, and returns the first rows with ``total_rows``.
    """
    from pyspark.sql import functions as F

    if show_schema:
        df.printSchema()
    total = df.count()
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*keys).limit(n).withColumn("total_rows", F.lit(total).cast("bigint"))
