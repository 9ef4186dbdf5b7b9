"""Corpus jobs: dump snapshots to articles, snapshot merges with a change feed, cleaning.

Each job takes a folder of landed tables (``<tables_dir>/<name>.parquet``) and writes its own
tables below a fresh work folder under the session's shared checkpoint folder, returning the
resulting DataFrame. Intermediate tables are written, not cached, so lineage stays short and a
lost executor costs a re-read rather than a recomputation.
"""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.articles import (article_stats, articles_from_dump, contributor_sketches, merged_contributors,
                                        page_filter_report)
from tessera.operators.changes import (apply_cleaned_changes, change_summary, clean_changes,
                                       cleaning_stats, compare_cleaned, non_empty_articles,
                                       sample_changes, top_markup_removed, updated_words)
from tessera.operators.links import article_links, link_rank, missing_links
from tessera.operators.merge import (INSERT, POST, apply_changes, changes_of, distinct_changes,
                                     merge_join, state_of, version_history)
from tessera.schemas import (ARTICLE_COLUMNS, ARTICLE_DDL, CHANGE_COLUMNS, CHANGE_DDL,
                             CLEANED_DDL, DUMP_PAGE_DDL)
from tessera.session import work_dir
from tessera.functions.infobox import infoboxes
from tessera.functions.markup import strip_markup
from tessera.sources.feed import append_changes, ensure_feed, read_changes
from tessera.sources.jsonl import read_jsonl, write_jsonl
from tessera.sources.landed import read_table
from tessera.sources.tables import (ensure_table, inspect_table, overwrite_table, read_version,
                                    same_rows, table_versions, write_version)
from tessera.streaming.feed import deliver_changes, maintain_cleaned, read_delivered

DUMP_SNAPSHOTS = (1, 2, 3)


# ---------------------------------------------------------------- dump snapshots -> articles

def dump_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_pages")


def snapshot_articles(pages: DataFrame, snapshot: int, pick: str = "first") -> DataFrame:
    """Article rows of one dump snapshot (the filter on ``snapshot`` reaches the Parquet scan)."""
    return articles_from_dump(pages.where(F.col("snapshot") == snapshot), pick)


def load_articles(spark: SparkSession, pages: DataFrame, snapshot: int, work: str) -> DataFrame:
    """Load one snapshot into the articles table: stage as JSON lines, read back, overwrite."""
    staging = f"{work}/staging/articles_jsonl"
    table = f"{work}/articles"
    write_jsonl(snapshot_articles(pages, snapshot), staging, batch_size=10000)
    staged = read_jsonl(spark, staging, ARTICLE_DDL)
    ensure_table(spark, table, ARTICLE_DDL)
    overwrite_table(staged, table)
    return read_version(spark, table)


def dump_ingest(spark: SparkSession, tables_dir: str, snapshot: int = 3) -> DataFrame:
    """Articles table loaded from one dump snapshot (first listed revision per page)."""
    return load_articles(spark, dump_pages(spark, tables_dir), snapshot,
                         work_dir(spark, "dump_ingest"))


def dump_page_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article listings of every dump with their revision counts."""
    return page_filter_report(dump_pages(spark, tables_dir))


def latest_revision_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump's article listings flattened to their newest revision."""
    return articles_from_dump(dump_pages(spark, tables_dir), pick="latest", keep=("snapshot",))


def table_inspection(spark: SparkSession, tables_dir: str, snapshot: int = 3,
                     n: int = 10) -> DataFrame:
    """Schema, row count and first rows of the loaded articles table."""
    return inspect_table(dump_ingest(spark, tables_dir, snapshot), "page_id", n)


def articles_stats_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article statistics of each dump snapshot's articles table."""
    arts = articles_from_dump(dump_pages(spark, tables_dir), keep=("snapshot",))
    return article_stats(arts, group_by=("snapshot",))


def contributors_across_snapshots(spark: SparkSession, tables_dir: str, sets: list[list[int]] | None = None) -> DataFrame:
    """Estimated distinct contributors over sets of dump snapshots, by default over all sets there are.

    Each snapshot is read once and leaves a summary of a few kilobytes, which answers every later question.
    """
    store = f"{work_dir(spark, 'contributors')}/sketches"
    for snapshot in DUMP_SNAPSHOTS:
        articles = articles_from_dump(dump_pages(spark, tables_dir).where(F.col("snapshot") == snapshot), keep=("snapshot",))
        contributor_sketches(articles).write.mode("append").parquet(store)
    sets = sets or [list(chosen) for n in range(len(DUMP_SNAPSHOTS)) for chosen in combinations(DUMP_SNAPSHOTS, n + 1)]
    return merged_contributors(spark.read.parquet(store), spark.createDataFrame([(s,) for s in sets], "snapshots array<int>"))


def linked_articles(spark: SparkSession, tables_dir: str, snapshot: int = 3) -> tuple[DataFrame, DataFrame]:
    """A dump's articles, and the links between them with redirects followed."""
    pages = dump_pages(spark, tables_dir).where(F.col("snapshot") == snapshot)
    articles = dump_ingest(spark, tables_dir, snapshot)
    redirects = pages.where((F.col("ns") == 0) & F.col("redirect._title").isNotNull()).select(
        F.col("id").alias("page_id"), "title", F.col("redirect._title").alias("target_title"))
    return articles, article_links(articles, redirects)


def article_link_rank(spark: SparkSession, tables_dir: str, snapshot: int = 3) -> DataFrame:
    """Every article of a dump ranked by the links between articles, redirects followed."""
    return link_rank(*linked_articles(spark, tables_dir, snapshot))


def missing_link_suggestions(spark: SparkSession, tables_dir: str, snapshot: int = 3) -> DataFrame:
    """Places where a dump's articles name another article without linking to it."""
    return missing_links(*linked_articles(spark, tables_dir, snapshot))


def article_infobox_facts(spark: SparkSession, tables_dir: str, snapshot: int = 3) -> DataFrame:
    """One row per fact in the infoboxes of a dump's articles, before cleaning removes them."""
    return dump_ingest(spark, tables_dir, snapshot).select("page_id", "title", F.inline(infoboxes(F.col("text"))))


def articles_jsonl_staging(spark: SparkSession, tables_dir: str, snapshot: int = 3) -> DataFrame:
    """Round trip of the snapshot's articles through bounded JSON-lines files."""
    staging = f"{work_dir(spark, 'articles_jsonl')}/staging"
    write_jsonl(snapshot_articles(dump_pages(spark, tables_dir), snapshot), staging, 10000)
    return read_jsonl(spark, staging, ARTICLE_DDL)


# ---------------------------------------------------------------- snapshot merges

def refresh_articles_latest(spark: SparkSession, pages: DataFrame, work: str,
                            snapshots=DUMP_SNAPSHOTS) -> tuple[str, str]:
    """Merge each snapshot in order into ``articles_latest``; return (table path, feed path).

    Per snapshot: the source is staged once, the merge join is written once, and from it the
    change rows are appended to the feed as commit version ``s`` and the merged state is written
    as the table's next complete version. A refresh can be run again in the same work folder after
    a crash, but raises ``ValueError`` if a snapshot has changed since it was staged there.
    """
    table, feed = f"{work}/articles_latest", f"{work}/articles_feed"
    ensure_table(spark, table, ARTICLE_DDL)
    ensure_feed(spark, feed, CHANGE_DDL)
    for s in snapshots:
        staged_path = f"{work}/staging/source_{s}"
        articles, again = snapshot_articles(pages, s), bool(table_versions(spark, staged_path))
        if not again:
            write_version(articles, staged_path, 1)
        source = read_version(spark, staged_path, 1)
        if again and not same_rows(source, articles):
            raise ValueError(f"snapshot {s} has changed since it was staged in {staged_path}")
        target = read_version(spark, table)
        joined_path = f"{work}/staging/merge_{s}"
        write_version(merge_join(target, source, "page_id", "revision_id"), joined_path, 1)
        joined = read_version(spark, joined_path, 1)
        commit_ts = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        append_changes(changes_of(joined, s, commit_ts), feed)
        write_version(state_of(joined).select(*ARTICLE_COLUMNS), table)
    return table, feed


def articles_latest_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``articles_latest`` after merging dump snapshots 1, 2, 3 in order."""
    table, _ = refresh_articles_latest(spark, dump_pages(spark, tables_dir),
                                       work_dir(spark, "articles_latest"))
    return read_version(spark, table)


def articles_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed those merges append, one commit version per snapshot."""
    _, feed = refresh_articles_latest(spark, dump_pages(spark, tables_dir),
                                      work_dir(spark, "articles_feed"))
    return read_changes(spark, feed, 0)


def merge_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, deleted, updated and kept pages per snapshot merge.

    Derived from the feed (one insert/delete row and one postimage per affected page) and the
    source sizes, so it costs two aggregations instead of re-running the joins.
    """
    pages = dump_pages(spark, tables_dir)
    _, feed = refresh_articles_latest(spark, pages, work_dir(spark, "merge_counts"))
    per_type = (read_changes(spark, feed).groupBy(F.col("_commit_version").cast("int").alias("snapshot"))
                .agg(F.count_if(F.col("_change_type") == INSERT).alias("inserted"),
                     F.count_if(F.col("_change_type") == "delete").alias("deleted"),
                     F.count_if(F.col("_change_type") == POST).alias("updated")))
    sizes = (articles_from_dump(pages.where(F.col("snapshot").isin(*DUMP_SNAPSHOTS)),
                                keep=("snapshot",))
             .groupBy("snapshot").agg(F.count(F.lit(1)).alias("source_rows")))
    snaps = spark.createDataFrame([(s,) for s in DUMP_SNAPSHOTS], "snapshot INT")
    j = snaps.join(sizes, "snapshot", "left").join(per_type, "snapshot", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return j.select("snapshot", z("inserted").alias("inserted"), z("deleted").alias("deleted"),
                    z("updated").alias("updated"),
                    (z("source_rows") - z("inserted") - z("updated")).alias("kept"))


# ---------------------------------------------------------------- change feed of page_changes

def page_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_changes").select(*CHANGE_COLUMNS)


def land_feed(spark: SparkSession, tables_dir: str, work: str, max_version: int | None = None,
              min_version: int | None = None) -> str:
    """Land page_changes into a feed folder partitioned by commit version; return its path."""
    feed = f"{work}/page_feed"
    ensure_feed(spark, feed)
    rows = page_changes(spark, tables_dir)
    if min_version is not None:
        rows = rows.where(F.col("_commit_version") >= min_version)
    if max_version is not None:
        rows = rows.where(F.col("_commit_version") <= max_version)
    append_changes(rows, feed)
    return feed


def distinct_page_changes(spark: SparkSession, tables_dir: str,
                          max_version: int | None = None) -> DataFrame:
    rows = page_changes(spark, tables_dir)
    if max_version is not None:
        rows = rows.where(F.col("_commit_version") <= max_version)
    return distinct_changes(rows)


def change_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per change type, largest first."""
    return change_summary(distinct_page_changes(spark, tables_dir))


def change_samples(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Up to five sample rows per change type with the type's total."""
    return sample_changes(distinct_page_changes(spark, tables_dir), n)


def changes_since_version(spark: SparkSession, tables_dir: str,
                          starting_version: int = 0) -> DataFrame:
    """Distinct feed rows from ``starting_version`` on; only those partitions are scanned."""
    feed = land_feed(spark, tables_dir, work_dir(spark, "changes_since"))
    return distinct_changes(read_changes(spark, feed, starting_version))


def change_feed_stream(spark: SparkSession, tables_dir: str, starting_version: int = 0) -> DataFrame:
    """Everything the change stream delivers from ``starting_version``, over two runs.

    The first run consumes versions landed so far; versions landed afterwards are picked up by
    the second run from the checkpoint, and nothing already delivered is delivered again.
    """
    work = work_dir(spark, "change_stream")
    feed = land_feed(spark, tables_dir, work, max_version=6)
    sink, ckpt = f"{work}/delivered", f"{work}/checkpoint"
    deliver_changes(spark, feed, sink, ckpt, starting_version)
    land_feed(spark, tables_dir, work, min_version=7)
    deliver_changes(spark, feed, sink, ckpt, starting_version)
    return read_delivered(spark, sink)


def markup_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text of every inserted or updated article image in the feed."""
    rows = distinct_page_changes(spark, tables_dir).where(F.col("_change_type").isin(INSERT, POST))
    return rows.select("page_id", "_commit_version", strip_markup(F.col("text")).alias("text_cleaned"))


def cleaned_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct change row with cleaned text for inserts and postimages."""
    return clean_changes(distinct_page_changes(spark, tables_dir))


def applied_articles(spark: SparkSession, tables_dir: str, max_version: int | None = None) -> DataFrame:
    """The article table the feed describes: its changes applied in batch to an empty table."""
    empty = spark.createDataFrame([], ARTICLE_DDL)
    return apply_changes(empty, distinct_page_changes(spark, tables_dir, max_version))


def apply_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole feed to an empty article table and write it as the next version."""
    table = f"{work_dir(spark, 'applied')}/articles"
    ensure_table(spark, table, ARTICLE_DDL)
    write_version(applied_articles(spark, tables_dir), table)
    return read_version(spark, table)


def article_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article image of the feed with its validity period, to read the table as of any commit."""
    return version_history(page_changes(spark, tables_dir), ARTICLE_COLUMNS)


def article_word_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that every article update in the feed removed and added."""
    return updated_words(page_changes(spark, tables_dir))


def cleaned_articles(spark: SparkSession, tables_dir: str, max_version: int | None = None) -> DataFrame:
    """The cleaned article table the feed describes, built in one batch.

    Equal to what :func:`cleaned_articles_stream` maintains, for any batching of the feed.
    """
    empty = spark.createDataFrame([], CLEANED_DDL)
    return apply_cleaned_changes(empty, distinct_page_changes(spark, tables_dir, max_version))


def cleaned_articles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``articles_cleaned`` maintained by the restartable stream over the feed, in two runs."""
    work = work_dir(spark, "cleaned_stream")
    table, ckpt = f"{work}/articles_cleaned", f"{work}/checkpoint"
    feed = land_feed(spark, tables_dir, work, max_version=6)
    maintain_cleaned(spark, feed, table, ckpt)
    land_feed(spark, tables_dir, work, min_version=7)
    maintain_cleaned(spark, feed, table, ckpt)
    return read_version(spark, table)


def chunkable_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned articles with non-empty text, in the five columns chunking needs."""
    return non_empty_articles(cleaned_articles(spark, tables_dir))


def cleaning_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original against cleaned text per page: lengths, markup removed, previews."""
    return compare_cleaned(applied_articles(spark, tables_dir), cleaned_articles(spark, tables_dir))


def top_markup_removed_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten articles that lose the most characters to cleaning."""
    return top_markup_removed(cleaning_comparison(spark, tables_dir), n)


def cleaning_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the cleaned article table."""
    return cleaning_stats(cleaned_articles(spark, tables_dir))
