"""Dump listings to article rows: filtering, flattening a revision, per-snapshot statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.schemas import ARTICLE_COLUMNS

_DUMP_TIME = "yyyy-MM-dd'T'HH:mm:ss'Z'"
_ARTICLE_TIME = "yyyy-MM-dd HH:mm:ss"


def filter_articles(pages: DataFrame, namespace: int = 0) -> DataFrame:
    """Pages of ``namespace`` that are not redirects (a NULL redirect struct is no redirect)."""
    return pages.where((F.col("ns") == namespace) & F.col("redirect._title").isNull())


def distinct_listings(pages: DataFrame, keys=("snapshot", "id")) -> DataFrame:
    """One row per listing: repeated listings in one dump are verbatim copies."""
    present = [k for k in keys if k in pages.columns]
    return pages.dropDuplicates(present)


def latest_revision(revisions: Column) -> Column:
    """The revision with the highest (timestamp, id); NULL times and ids rank lowest.

    Struct ordering compares fields left to right with NULL lowest, so one ``array_max`` over
    (timestamp, id, revision) picks it without exploding the array.
    """
    keyed = F.transform(revisions, lambda r: F.struct(
        r["timestamp"].alias("k_ts"), r["id"].alias("k_id"), r.alias("rev")))
    return F.array_max(keyed)["rev"]


def dump_time_to_article_time(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' rewritten as 'yyyy-MM-dd HH:mm:ss' (NULL stays NULL)."""
    return F.date_format(F.try_to_timestamp(ts, F.lit(_DUMP_TIME)), _ARTICLE_TIME)


def flatten_revision(pages: DataFrame, pick: str = "first", keep=()) -> DataFrame:
    """One nine-column article row per page from one revision.

    ``pick="first"`` takes the first revision as listed (what a dump's own order gives);
    ``pick="latest"`` takes the newest by time then id. Missing text becomes ``''`` with length
    0, a missing editor or time becomes NULL, and a page with no revision gives no row.
    ``keep`` names extra page columns (such as ``snapshot``) to carry along.
    """
    if pick == "first":
        rev = F.try_element_at(F.col("revision"), F.lit(1))
    elif pick == "latest":
        rev = latest_revision(F.col("revision"))
    else:
        raise ValueError("pick must be 'first' or 'latest'")
    with_rev = pages.where(F.size("revision") > 0).select(*keep, "id", "title", rev.alias("r"))
    text = F.coalesce(F.col("r.text._VALUE"), F.lit(""))
    return with_rev.select(
        *keep,
        F.col("id").alias("page_id"),
        F.col("title"),
        F.col("r.id").alias("revision_id"),
        dump_time_to_article_time(F.col("r.timestamp")).alias("timestamp"),
        F.col("r.contributor.id").alias("contributor_id"),
        F.coalesce(F.col("r.contributor.username"), F.col("r.contributor.ip")).alias(
            "contributor_name"),
        text.alias("text"),
        F.char_length(text).cast("int").alias("text_length"),
        F.col("r.comment").alias("comment"),
    )


def articles_from_dump(pages: DataFrame, pick: str = "first", keep=()) -> DataFrame:
    """Namespace-0, non-redirect listings flattened to article rows, each listing once."""
    listing_keys = tuple(keep) + ("id",)
    return flatten_revision(distinct_listings(filter_articles(pages), listing_keys), pick, keep)


def page_filter_report(pages: DataFrame) -> DataFrame:
    """Article listings with their revision counts: (snapshot, page_id, title, revision_count)."""
    kept = distinct_listings(filter_articles(pages))
    return kept.select(
        "snapshot",
        F.col("id").alias("page_id"),
        "title",
        F.size("revision").cast("int").alias("revision_count"),
    )


def article_stats(articles: DataFrame, group_by=()) -> DataFrame:
    """Count, distinct contributor names (exact), mean and longest text, edit time range."""
    aggs = [
        F.count(F.lit(1)).alias("total_articles"),
        F.count_distinct("contributor_name").alias("unique_contributors"),
        F.avg("text_length").cast("double").alias("avg_text_length"),
        F.max("text_length").alias("max_text_length"),
        F.min("timestamp").alias("earliest_edit"),
        F.max("timestamp").alias("latest_edit"),
    ]
    if group_by:
        return articles.groupBy(*group_by).agg(*aggs)
    return articles.agg(*aggs)


def contributor_sketches(articles: DataFrame, group_by: str = "snapshot", precision: int = 13) -> DataFrame:
    """One small summary of the contributor names per group, which can be merged (HyperLogLog).

    Its estimates are off by about ``1.04 / sqrt(2 ** precision)``.
    """
    return articles.groupBy(group_by).agg(F.hll_sketch_agg("contributor_name", precision).alias("sketch"))


def merged_contributors(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Estimated distinct contributors over each of the ``sets`` of ``snapshots``, from stored summaries alone."""
    wanted = sets.select("snapshots", F.explode("snapshots").alias("snapshot"))
    merged = (wanted.join(sketches, "snapshot").groupBy("snapshots")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("contributors")))
    return sets.select("snapshots").join(merged, "snapshots", "left").fillna(0.0, ["contributors"])


def select_articles(df: DataFrame) -> DataFrame:
    return df.select(*ARTICLE_COLUMNS)
