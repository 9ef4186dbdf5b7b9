import pytest
from pyspark.sql import functions as F

from tessera.operators.merge import apply_changes, merge_outcomes, merge_snapshot, snapshot_changes
from tessera.plans.corpus import dump_pages, refresh_articles_latest
from tessera.sources.feed import read_changes
from tessera.sources.tables import read_version, same_rows

DDL = "page_id bigint, title string, revision_id bigint"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_table(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30), (4, "d", None), (5, "e", 50)], DDL)
    source = spark.createDataFrame([(1, "a2", 9), (3, "c-renamed", 30), (4, "d2", 41), (5, "e", 50), (6, "f", 60)], DDL)
    merged = _rows(merge_snapshot(target, source))
    # 1: lower revision still replaces; 2: deleted; 3: same revision keeps the target row;
    # 4: NULL revision keeps the target row; 6: inserted
    assert merged == [(1, "a2", 9), (3, "c", 30), (4, "d", None), (5, "e", 50), (6, "f", 60)]
    ch = snapshot_changes(target, source, commit_version=7, commit_ts=F.current_timestamp())
    kinds = sorted((r.page_id, r._change_type) for r in ch.collect())
    assert kinds == [(1, "update_postimage"), (1, "update_preimage"), (2, "delete"), (6, "insert")]
    counts = merge_outcomes(target, source).collect()[0].asDict()
    assert counts == {"inserted": 1, "deleted": 1, "updated": 1, "kept": 3}
    assert merge_snapshot(target, spark.createDataFrame([], DDL)).count() == 0


def test_replaying_changes_equals_merge(spark):
    target = spark.createDataFrame([(i, f"t{i}", i * 10) for i in range(20)], DDL)
    source = spark.createDataFrame([(i, f"s{i}", i * 10 + (i % 3 == 0)) for i in range(5, 30)], DDL)
    ch = snapshot_changes(target, source, commit_version=1)
    replayed = apply_changes(target, ch)
    assert _rows(replayed) == _rows(merge_snapshot(target, source))
    # merging the same snapshot twice changes nothing
    once = merge_snapshot(target, source)
    assert _rows(merge_snapshot(once, source)) == _rows(once)


def test_apply_changes_last_change_wins(spark):
    cdd = DDL + ", _change_type string, _commit_version bigint"
    changes = spark.createDataFrame([
        (1, "new", 1, "insert", 1), (1, "new", 1, "update_preimage", 2), (1, "upd", 2, "update_postimage", 2),
        (2, "x", 1, "insert", 1), (2, "x", 1, "delete", 2),
        (3, "old", 1, "delete", 1), (3, "back", 2, "insert", 2),
        (3, "back", 2, "insert", 2),
    ], cdd)
    empty = spark.createDataFrame([], DDL)
    assert _rows(apply_changes(empty, changes)) == [(1, "upd", 2), (3, "back", 2)]


def test_same_rows_sees_repeats_and_moved_nulls(spark):
    one = spark.createDataFrame([(1, None), (None, 2), (3, 3)], "a int, b int")
    assert same_rows(one, one.orderBy("a").select("b", "a"))
    assert not same_rows(one, one.union(one.limit(1)))
    assert not same_rows(one, spark.createDataFrame([(1, None), (2, None), (3, 3)], "a int, b int"))
    assert same_rows(one.limit(0), one.limit(0))


def test_refresh_runs_again_but_not_over_a_changed_snapshot(spark, data_dir, scratch):
    pages = dump_pages(spark, f"{data_dir}/sf0.001")
    table, feed = refresh_articles_latest(spark, pages, scratch, (1, 2))
    state, changes = read_version(spark, table).collect(), read_changes(spark, feed).count()
    refresh_articles_latest(spark, pages, scratch, (1, 2))
    assert sorted(state) == sorted(read_version(spark, table).collect()) and read_changes(spark, feed).count() == changes
    with pytest.raises(ValueError, match="snapshot 2 has changed"):
        refresh_articles_latest(spark, pages.where("snapshot = 1 or id % 2 = 1"), scratch, (1, 2))
