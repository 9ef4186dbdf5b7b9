"""JSON-lines staging: bounded UTF-8 files written and read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jsonl(df: DataFrame, path: str, batch_size: int = 10000) -> None:
    """Write ``df`` as UTF-8 JSON lines, at most ``batch_size`` rows per file.

    Earlier files in ``path`` are replaced, and NULL fields are written explicitly so a reader
    sees every column of every row.
    """
    (df.write.mode("overwrite")
       .option("maxRecordsPerFile", batch_size)
       .option("ignoreNullFields", "false")
       .option("encoding", "UTF-8")
       .json(path))


def read_jsonl(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a JSON-lines folder with a declared schema; nothing is inferred."""
    return (spark.read.schema(schema)
            .option("mode", "FAILFAST")
            .option("encoding", "UTF-8")
            .json(path))
