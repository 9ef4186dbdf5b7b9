"""Operators over the article change feed and the cleaned article table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.markup import strip_markup
from tessera.functions.text import code_point_prefix
from tessera.functions.words import word_changes
from tessera.operators.merge import DELETE, INSERT, POST, PRE, apply_changes, last_change_per_key
from tessera.schemas import CLEANED_COLUMNS

_CLEANED_TYPES = (INSERT, POST)


def clean_changes(changes: DataFrame) -> DataFrame:
    """Add ``text_cleaned`` and ``text_length_cleaned`` to change rows.

    Inserts and postimages get stripped markup; preimages and deletes get NULL. The argument of
    the cleaner is masked instead of the result, so no work is spent on rows that keep NULL.
    ``text_length`` becomes ``text_length_original``; change metadata is carried along.
    """
    wanted = F.col("_change_type").isin(*_CLEANED_TYPES)
    cleaned = F.when(wanted, strip_markup(F.col("text")))
    meta = [c for c in ("_change_type", "_commit_version", "_commit_timestamp") if c in changes.columns]
    return changes.select(
        "page_id", "title", "revision_id", "timestamp", "contributor_id", "contributor_name",
        cleaned.alias("text_cleaned"),
        F.col("text_length").alias("text_length_original"),
        F.char_length(cleaned).cast("int").alias("text_length_cleaned"),
        "comment", *meta,
    )


def cleaned_upserts(changes: DataFrame) -> DataFrame:
    """Reduce a batch of changes to one cleaned row (or delete marker) per page.

    Preimages are ignored and the last change per page wins; only the surviving rows are
    cleaned, so a page edited many times in one batch is cleaned once.
    """
    last = last_change_per_key(changes.where(F.col("_change_type") != PRE))
    return clean_changes(last)


def apply_cleaned_changes(cleaned: DataFrame, changes: DataFrame) -> DataFrame:
    """The next state of the cleaned article table after a batch of raw changes."""
    upserts = cleaned_upserts(changes)
    return apply_changes(cleaned.select(*CLEANED_COLUMNS), upserts, key="page_id")


def change_summary(changes: DataFrame) -> DataFrame:
    """Row count per change type, largest first (ties by type name)."""
    return (changes.groupBy("_change_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("_change_type")))


def sample_changes(changes: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` rows per change type, lowest (version, page) first, with the type's total.

    One pass: a per-type window gives both the rank and the total, and the literal rank bound
    lets Spark apply a per-group limit before the sort finishes.
    """
    w = Window.partitionBy("_change_type").orderBy("_commit_version", "page_id")
    wt = Window.partitionBy("_change_type")
    ranked = changes.select(
        "_change_type", "_commit_version", "_commit_timestamp", "page_id", "title",
        F.row_number().over(w).alias("_rn"),
    )
    totals = changes.groupBy("_change_type").agg(F.count(F.lit(1)).alias("type_total"))
    top = ranked.where(F.col("_rn") <= n).drop("_rn")
    return top.join(F.broadcast(totals), "_change_type").select(
        "_change_type", "_commit_version", "_commit_timestamp", "page_id", "title", "type_total")


def non_empty_articles(cleaned: DataFrame) -> DataFrame:
    """Cleaned articles that can be chunked, with the five columns chunking needs."""
    return (cleaned.where(F.col("text_cleaned").isNotNull() & (F.col("text_cleaned") != ""))
            .select("page_id", "title", "text_cleaned", "revision_id", "timestamp"))


def compare_cleaned(original: DataFrame, cleaned: DataFrame, width: int = 500) -> DataFrame:
    """Per page in both tables: lengths, characters removed and previews of both texts."""
    o = original.select("page_id", "title", F.col("text_length").alias("length_original"),
                        code_point_prefix(F.col("text"), width).alias("original_preview"))
    c = cleaned.select("page_id", F.col("text_length_cleaned").alias("length_cleaned"),
                       code_point_prefix(F.col("text_cleaned"), width).alias("cleaned_preview"))
    return o.join(c, "page_id", "inner").select(
        "page_id", "title", "length_original", "length_cleaned",
        (F.col("length_original") - F.col("length_cleaned")).cast("int").alias("markup_removed"),
        "original_preview", "cleaned_preview",
    )


def top_markup_removed(comparison: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pages that lost the most characters to cleaning, ranked 1..n."""
    w = Window.orderBy(F.col("markup_removed").desc(), F.col("page_id"))
    top = (comparison.where(F.col("markup_removed").isNotNull())
           .orderBy(F.col("markup_removed").desc(), F.col("page_id")).limit(n))
    # the window runs over at most n rows after the top-k limit
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *comparison.columns)


def cleaning_stats(cleaned: DataFrame) -> DataFrame:
    """Count, distinct contributors, mean lengths, mean markup removed and edit time range."""
    removed = F.col("text_length_original") - F.col("text_length_cleaned")
    return cleaned.agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.count_distinct("contributor_name").alias("unique_contributors"),
        F.avg("text_length_original").cast("double").alias("avg_original_length"),
        F.avg("text_length_cleaned").cast("double").alias("avg_cleaned_length"),
        F.avg(removed).cast("double").alias("avg_markup_removed"),
        F.min("timestamp").alias("earliest_edit"),
        F.max("timestamp").alias("latest_edit"),
    )


__all__ = [
    "DELETE", "INSERT", "POST", "PRE", "apply_cleaned_changes", "change_summary",
    "clean_changes", "cleaned_upserts", "cleaning_stats", "compare_cleaned", "non_empty_articles",
    "sample_changes", "top_markup_removed",
]


def updated_words(changes: DataFrame) -> DataFrame:
    """Which words each update removed and added, per ``page_id`` and ``_commit_version``.

    An update is a commit with both images of a page; images landed twice count once.
    """
    text = F.coalesce("text", F.lit(""))
    images = changes.where(F.col("_change_type").isin(PRE, POST)).groupBy("page_id", "_commit_version").agg(
        F.max(F.when(F.col("_change_type") == PRE, text)).alias("before"), F.max(F.when(F.col("_change_type") == POST, text)).alias("after"))
    return (images.where(F.col("before").isNotNull() & F.col("after").isNotNull())
            .withColumn("words", word_changes(strip_markup(F.col("before")), strip_markup(F.col("after"))))
            .select("page_id", "_commit_version", "words.*"))
