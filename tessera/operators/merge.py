"""Keyed snapshot merges and change feeds without a transactional table format.

``merge_snapshot`` and ``snapshot_changes`` share one full outer join on the key; every outcome
is decided per key from presence flags (NULL keys never match) and the two version columns:

=========  =========  ============================  ==========================================
target     source     versions                      result / change rows
=========  =========  ============================  ==========================================
no         yes        any                           source row / ``insert``
yes        no         any                           removed / ``delete``
yes        yes        both non-NULL and different   source row / ``update_preimage`` + ``_postimage``
yes        yes        equal, or either NULL         target row unchanged / none
=========  =========  ============================  ==========================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, DELETE = "insert", "delete"
PRE, POST = "update_preimage", "update_postimage"


def merge_join(target: DataFrame, source: DataFrame, key: str = "page_id",
               version: str = "revision_id") -> DataFrame:
    """The merge's full outer join: target image ``t``, source image ``s`` and ``_outcome``
    (inserted, deleted, updated or kept) per key. Write it once and derive both the next state
    (:func:`state_of`) and the change rows (:func:`changes_of`) from it, so the join shuffles
    once per refresh."""
    return _joined(target, source, key, version)


def state_of(joined: DataFrame) -> DataFrame:
    """The merged state from a :func:`merge_join` result."""
    row = F.when(F.col("_outcome").isin("inserted", "updated"), F.col("s")).otherwise(F.col("t"))
    return joined.where(F.col("_outcome") != "deleted").select(row.alias("r")).select("r.*")


def changes_of(joined: DataFrame, commit_version: int | Column = 1,
               commit_ts: Column | None = None) -> DataFrame:
    """The change rows from a :func:`merge_join` result, tagged with the commit."""
    tag = lambda img, kind: F.struct(F.col(img).alias("img"), F.lit(kind).alias("kind"))
    images = (F.when(F.col("_outcome") == "inserted", F.array(tag("s", INSERT)))
               .when(F.col("_outcome") == "deleted", F.array(tag("t", DELETE)))
               .when(F.col("_outcome") == "updated", F.array(tag("t", PRE), tag("s", POST))))
    commit_ts = commit_ts if commit_ts is not None else F.current_timestamp()
    cv = commit_version if isinstance(commit_version, Column) else F.lit(commit_version)
    return (joined.where(F.col("_outcome") != "kept")
            .select(F.explode(images).alias("c"))
            .select("c.img.*",
                    F.col("c.kind").alias("_change_type"),
                    cv.cast("bigint").alias("_commit_version"),
                    commit_ts.cast("timestamp").alias("_commit_timestamp")))


def _joined(target: DataFrame, source: DataFrame, key: str, version: str) -> DataFrame:
    cols = [c for c in source.columns]
    t = target.select(F.struct(*[F.col(c) for c in cols]).alias("t"),
                      F.col(key).alias("_k"), F.lit(True).alias("_in_t"))
    s = source.select(F.struct(*[F.col(c) for c in cols]).alias("s"),
                      F.col(key).alias("_k"), F.lit(True).alias("_in_s"))
    j = t.join(s, on="_k", how="full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    tv, sv = F.col(f"t.{version}"), F.col(f"s.{version}")
    outcome = (F.when(in_s & ~in_t, F.lit("inserted"))
               .when(in_t & ~in_s, F.lit("deleted"))
               .when(tv.isNotNull() & sv.isNotNull() & (tv != sv), F.lit("updated"))
               .otherwise(F.lit("kept")))
    return j.select("t", "s", outcome.alias("_outcome"))


def merge_snapshot(target: DataFrame, source: DataFrame, key: str = "page_id",
                   version: str = "revision_id") -> DataFrame:
    """The next state of ``target`` after merging ``source`` (see the module table)."""
    return state_of(_joined(target, source, key, version))


def snapshot_changes(target: DataFrame, source: DataFrame, key: str = "page_id",
                     version: str = "revision_id", commit_version: int | Column = 1,
                     commit_ts: Column | None = None) -> DataFrame:
    """Change rows of the merge: insert, delete, and update pre/post images, tagged with the commit."""
    return changes_of(_joined(target, source, key, version), commit_version, commit_ts)


def merge_outcomes(target: DataFrame, source: DataFrame, key: str = "page_id",
                   version: str = "revision_id") -> DataFrame:
    """One row with the number of keys inserted, deleted, updated and kept by the merge."""
    j = _joined(target, source, key, version)
    return j.agg(*[F.count_if(F.col("_outcome") == o).alias(o)
                   for o in ("inserted", "deleted", "updated", "kept")])


def distinct_changes(changes: DataFrame,
                     keys=("page_id", "_commit_version", "_change_type")) -> DataFrame:
    """Drop verbatim repeats of change rows; the key identifies a row."""
    return changes.dropDuplicates(list(keys))


def last_change_per_key(changes: DataFrame, key: str = "page_id") -> DataFrame:
    """For each key, its change with the highest ``_commit_version``, preimages ignored.

    ``max_by`` is a declarative aggregate, so map-side partial aggregation shrinks a hot key's
    rows before the shuffle; a page has at most one non-preimage change per version.
    """
    cols = changes.columns
    return (changes.where(F.col("_change_type") != PRE)
            .groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("_commit_version")).alias("c"))
            .select("c.*"))


def apply_changes(target: DataFrame, changes: DataFrame, key: str = "page_id") -> DataFrame:
    """Apply change rows to ``target``: last change per key wins; deletes remove the key,
    inserts and postimages set the row. Returns the new state with ``target``'s columns."""
    cols = target.columns
    last = last_change_per_key(changes, key)
    survivors = target.join(last.select(key), on=key, how="left_anti")
    upserts = last.where(F.col("_change_type") != DELETE).select(*cols)
    return survivors.select(*cols).unionByName(upserts)


def changes_between(old: DataFrame, new: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Change rows turning ``old`` into ``new`` when any of ``compare`` differs (NULL equals NULL).

    Used for derived tables (chunks, index) whose rows have no version column.
    """
    cols = new.columns
    o = old.select(F.col(key).alias("_k"), F.struct(*cols).alias("t"), F.lit(True).alias("_in_t"))
    n = new.select(F.col(key).alias("_k"), F.struct(*cols).alias("s"), F.lit(True).alias("_in_s"))
    j = o.join(n, "_k", "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    tag = lambda img, kind: F.struct(F.col(img).alias("img"), F.lit(kind).alias("kind"))
    images = (F.when(in_s & ~in_t, F.array(tag("s", INSERT)))
               .when(in_t & ~in_s, F.array(tag("t", DELETE)))
               .when(~same, F.array(tag("t", PRE), tag("s", POST))))
    return (j.where(images.isNotNull())
             .select(F.explode(images).alias("c"))
             .select("c.img.*", F.col("c.kind").alias("_change_type")))


def newest_changes(changes: DataFrame, applied: DataFrame, key: str = "page_id") -> tuple[DataFrame, DataFrame]:
    """The last change per key that is newer than what was ``applied``, and the record after it.

    ``applied`` holds each key's newest ``_commit_version`` so far, of deleted keys too. With it, the
    state after all changes is the same however they were dealt into batches.
    """
    last = last_change_per_key(changes, key)
    known = applied.select(F.col(key).alias("_known"), F.col("_commit_version").alias("_applied"))
    newer = (last.join(known, F.col(key) == F.col("_known"), "left")
             .where(F.col("_applied").isNull() | (F.col("_commit_version") > F.col("_applied")))
             .select(*last.columns))
    record = (applied.select(key, "_commit_version").union(newer.select(key, "_commit_version"))
              .groupBy(key).agg(F.max("_commit_version").alias("_commit_version")))
    return newer, record


def version_history(changes: DataFrame, columns: list[str], key: str = "page_id") -> DataFrame:
    """Every state a key had, with the commits between which it held; an open end is null.

    Of several changes of a key in one commit, an update counts before an insert and that before a
    delete. A delete ends a period and starts none.
    """
    weight = F.array_position(F.array(F.lit(DELETE), F.lit(INSERT), F.lit(POST)), F.col("_change_type"))
    last = (changes.where(F.col("_change_type") != PRE).groupBy(key, "_commit_version")
            .agg(F.max_by(F.struct(*changes.columns), weight).alias("c")).select("c.*"))
    by_commit = Window.partitionBy(key).orderBy("_commit_version")
    return (last.withColumn("valid_to_version", F.lead("_commit_version").over(by_commit))
            .withColumn("valid_to", F.lead("_commit_timestamp").over(by_commit))
            .where(F.col("_change_type") != DELETE)
            .select(*columns, F.col("_commit_version").alias("valid_from_version"),
                    F.col("_commit_timestamp").alias("valid_from"), "valid_to_version", "valid_to"))
