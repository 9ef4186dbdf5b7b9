"""The article change feed as a stream, and the cleaned table maintained from it.

Both jobs run with ``trigger(availableNow=True)``: each run takes every pending file, stops when
caught up, and the checkpoint makes the next run resume after the last committed batch. Output
versions are named by batch id, so a batch replayed after a failure finds its version already
written and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.changes import apply_cleaned_changes
from tessera.operators.merge import distinct_changes, newest_changes
from tessera.schemas import CHANGE_COLUMNS, CHANGE_DDL, CLEANED_DDL
from tessera.sources.feed import ensure_feed
from tessera.sources.tables import ensure_table, path_exists, read_version, table_versions, write_version

APPLIED_DDL = "page_id bigint, _commit_version bigint"


def stream_changes(spark: SparkSession, feed_path: str, starting_version: int = 0) -> DataFrame:
    """Streaming DataFrame of change rows from ``starting_version`` on (declared schema)."""
    ensure_feed(spark, feed_path)
    return (spark.readStream.schema(CHANGE_DDL).parquet(feed_path)
            .where(F.col("_commit_version") >= F.lit(starting_version))
            .select(*CHANGE_COLUMNS))


def deliver_changes(spark: SparkSession, feed_path: str, sink_path: str, checkpoint: str,
                    starting_version: int = 0) -> int:
    """Copy newly landed change rows to ``sink_path`` (Parquet), each distinct row once.

    Repeats are dropped inside each micro-batch and against the rows of the same versions that
    earlier batches delivered. Returns rows delivered this run.
    """
    delivered = []

    def _batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink_path}/batch={batch_id:010d}"
        if table_versions(spark, target):
            return
        rows = distinct_changes(batch)
        if path_exists(spark, sink_path):
            keys = ["page_id", "_commit_version", "_change_type"]
            rows = rows.join(read_delivered(spark, sink_path).select(*keys), keys, "left_anti").select(*CHANGE_COLUMNS)
        write_version(rows, target, 1)
        delivered.append(spark.read.parquet(f"{target}/v=00000001").count())

    query = (stream_changes(spark, feed_path, starting_version).writeStream
             .foreachBatch(_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return sum(delivered)


def read_delivered(spark: SparkSession, sink_path: str) -> DataFrame:
    """Everything a :func:`deliver_changes` sink holds."""
    return spark.read.schema(CHANGE_DDL).parquet(f"{sink_path}/batch=*/v=*").select(*CHANGE_COLUMNS)


def maintain_cleaned(spark: SparkSession, feed_path: str, cleaned_path: str,
                     checkpoint: str) -> int:
    """Bring the cleaned article table up to date with the feed; return rows processed this run.

    Each micro-batch ignores preimages, keeps the last change per page if it is newer than the one
    applied before, strips markup from the survivors only and applies them: version ``batch_id + 1``
    of the cleaned table is built from version ``batch_id``. A table beside it records the newest
    version applied to each page, deleted pages included, so the outcome does not depend on how the
    feed is cut into batches.
    """
    applied_path = f"{cleaned_path}_applied"
    ensure_table(spark, cleaned_path, CLEANED_DDL)
    ensure_table(spark, applied_path, APPLIED_DDL)
    processed = []

    def _batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id + 1 in table_versions(spark, cleaned_path):
            return
        rows = distinct_changes(batch).persist()
        try:
            current = read_version(spark, cleaned_path, batch_id)
            newer, record = newest_changes(rows, read_version(spark, applied_path, batch_id))
            write_version(record, applied_path, batch_id + 1)
            write_version(apply_cleaned_changes(current, newer), cleaned_path, batch_id + 1)
            processed.append(rows.count())
        finally:
            rows.unpersist()

    query = (stream_changes(spark, feed_path).writeStream
             .foreachBatch(_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    total = sum(processed)
    print(f"cleaned articles: processed {total} change rows in {len(processed)} batches")
    return total
