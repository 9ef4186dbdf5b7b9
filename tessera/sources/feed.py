"""Change feed storage: Parquet partitioned by ``_commit_version``.

Each commit version is written whole beside the feed and then moved into it as one folder, so its
rows become visible together and a job that stops half-way leaves nothing that readers see. A
version that the feed already has stays as it is, so a job can be run again after a crash; other
rows under the same version are an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import CHANGE_COLUMNS, CHANGE_DDL
from tessera.sources.tables import filesystem, path_exists, same_rows


def append_changes(changes: DataFrame, feed_path: str) -> None:
    """Add change rows (one or more whole versions) to the feed.

    Raises ``ValueError`` if the feed has one of the versions with other rows; commit times may differ.
    """
    spark = changes.sparkSession
    staged = f"{feed_path}/_staged/{uuid.uuid4().hex}"  # readers skip names that begin with _
    changes.select(*CHANGE_COLUMNS).write.partitionBy("_commit_version").parquet(staged)
    fs, folder = filesystem(spark, staged)
    for status in fs.listStatus(folder):
        version = status.getPath()
        target = filesystem(spark, f"{feed_path}/{version.getName()}")[1]
        if not status.isDirectory():
            continue
        if fs.exists(target):
            kept, new = (spark.read.parquet(p.toString()).drop("_commit_timestamp") for p in (target, version))
            if not same_rows(kept, new):
                raise ValueError(f"the change feed already has {version.getName()} with other rows")
        elif not fs.rename(version, target) and not fs.exists(target):
            raise OSError(f"could not move {version} into the change feed")


def ensure_feed(spark: SparkSession, feed_path: str, schema: str = CHANGE_DDL) -> None:
    """Create an empty feed folder so readers and streams can start before the first commit."""
    if not path_exists(spark, feed_path):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(
            "_commit_version").parquet(feed_path)


def read_changes(spark: SparkSession, feed_path: str, starting_version: int = 0,
                 schema: str = CHANGE_DDL) -> DataFrame:
    """Change rows from ``starting_version`` on, inclusive; only those partitions are read."""
    return (spark.read.schema(schema).parquet(feed_path)
            .where(F.col("_commit_version") >= F.lit(starting_version))
            .select(*CHANGE_COLUMNS))
