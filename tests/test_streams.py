"""The change streams give the same tables however the feed is cut into batches."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.changes import apply_cleaned_changes
from tessera.schemas import CHANGE_COLUMNS, CHANGE_DDL, CLEANED_COLUMNS, CLEANED_DDL
from tessera.sources.feed import append_changes, read_changes
from tessera.sources.tables import read_version
from tessera.streaming.feed import deliver_changes, maintain_cleaned, read_delivered


def _feed(spark):
    """Invented changes: pages edited, deleted and brought back over six commits, some landed twice."""
    rows = []
    for page in range(1, 13):
        for version in range(1 + page % 3, 7, 1 + page % 2):
            kind = "delete" if (page + version) % 4 == 0 else "insert" if version < 3 else "update_postimage"
            rows.append((page, f"t{page}", version, "2024-01-01T00:00:00Z", 1, "c", f"''text'' {page} {version}", 9, "", kind, version, None))
    return spark.createDataFrame(rows + rows[::3], CHANGE_DDL)


CUTS = {"hash": "pmod(xxhash64(page_id, _commit_version), 3)", "newest first": "6 - _commit_version", "repeats later": "0"}


@pytest.mark.parametrize("cut", CUTS)
def test_streams_do_not_depend_on_batches(spark, scratch, cut):
    feed = _feed(spark)
    parts = feed.withColumn("part", F.expr(CUTS[cut]))
    numbers = sorted(r[0] for r in parts.select("part").distinct().collect())
    batches = [parts.where(F.col("part") == n).select(*CHANGE_COLUMNS) for n in numbers]
    if cut == "repeats later":
        batches.append(feed.limit(5))
    for batch in batches:
        batch.write.mode("append").partitionBy("_commit_version").parquet(f"{scratch}/feed")
        maintain_cleaned(spark, f"{scratch}/feed", f"{scratch}/cleaned", f"{scratch}/checkpoint")
        deliver_changes(spark, f"{scratch}/feed", f"{scratch}/sink", f"{scratch}/delivery")
    want = apply_cleaned_changes(spark.createDataFrame([], CLEANED_DDL), feed.distinct()).select(*CLEANED_COLUMNS)
    got = read_version(spark, f"{scratch}/cleaned").select(*CLEANED_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    delivered = read_delivered(spark, f"{scratch}/sink")
    assert delivered.count() == feed.distinct().count() == delivered.distinct().count()


def test_a_feed_version_lands_whole_and_once(spark, scratch):
    feed = _feed(spark).distinct()
    path = f"{scratch}/feed"
    append_changes(feed.where("_commit_version <= 2"), path)
    # a job that stopped half-way leaves its files beside the feed only
    feed.where("_commit_version = 3").write.partitionBy("_commit_version").parquet(f"{path}/_staged/stopped")
    assert read_changes(spark, path).count() == feed.where("_commit_version <= 2").count()
    append_changes(feed, path)  # run again after the crash
    assert read_changes(spark, path).count() == feed.count()


def test_a_feed_version_cannot_change(spark, scratch):
    feed = _feed(spark).distinct()
    path = f"{scratch}/feed"
    append_changes(feed, path)
    append_changes(feed.withColumn("_commit_timestamp", F.current_timestamp()), path)  # a later run of the same commit
    assert read_changes(spark, path).count() == feed.count()
    with pytest.raises(ValueError, match="_commit_version=2 with other rows"):
        append_changes(feed.withColumn("title", F.when(F.col("_commit_version") == 2, "other").otherwise(F.col("title"))), path)
