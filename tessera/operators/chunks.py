"""Chunk tables: one row per overlapping chunk of each article, with deterministic ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.split import (DEFAULT_CHUNK_OVERLAP, DEFAULT_CHUNK_SIZE,
                                     DEFAULT_SEPARATORS, split_stable, split_text)
from tessera.functions.text import code_point_prefix
from tessera.schemas import CHUNK_COLUMNS

# Fixed metadata values every chunk carries: the source name and the splitting rule's name.
SPLITTER_NAME = "RecursiveCharacterTextSplitter"


def chunk_id(parent_id: Column, chunk_index: Column) -> Column:
    """Lower-case hex MD5 of ``<parent_id>_<chunk_index>``: stable across rebuilds."""
    return F.md5(F.concat_ws("_", parent_id.cast("string"), chunk_index.cast("string")))


def explode_chunks(df: DataFrame, text_col: str, keep: list[str],
                   chunk_size: int = DEFAULT_CHUNK_SIZE,
                   chunk_overlap: int = DEFAULT_CHUNK_OVERLAP,
                   separators=DEFAULT_SEPARATORS) -> DataFrame:
    """``keep`` columns plus ``pos`` (0-based) and ``chunk_text``, one row per chunk.

    ``posexplode`` of the splitter keeps a single Python evaluation in the plan.
    """
    return df.select(*keep, F.posexplode(
        split_text(F.col(text_col), chunk_size, chunk_overlap, separators)).alias("pos", "chunk_text"))


def chunk_articles(articles: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE,
                   chunk_overlap: int = DEFAULT_CHUNK_OVERLAP, source: str = "wikipedia",
                   separators=DEFAULT_SEPARATORS) -> DataFrame:
    """Chunk rows of cleaned articles (``page_id, title, text_cleaned, revision_id, timestamp``).

    Articles whose cleaned text is NULL or empty give no chunk. ``chunk_index`` is a decimal
    string and ``metadata`` a JSON object of string values (source, chunk_size, splitter).
    """
    usable = articles.where(F.col("text_cleaned").isNotNull() & (F.col("text_cleaned") != ""))
    exploded = explode_chunks(usable, "text_cleaned",
                              ["page_id", "title", "revision_id", "timestamp"],
                              chunk_size, chunk_overlap, separators)
    idx = F.col("pos").cast("string")
    metadata = F.to_json(F.create_map(
        F.lit("source"), F.lit(source),
        F.lit("chunk_size"), F.char_length("chunk_text").cast("string"),
        F.lit("splitter"), F.lit(SPLITTER_NAME),
    ))
    return exploded.select(
        F.col("page_id").alias("parent_id"), "title", "chunk_text",
        idx.alias("chunk_index"), metadata.alias("metadata"), "revision_id", "timestamp",
        chunk_id(F.col("page_id"), idx).alias("chunk_id"),
    )


def chunk_lifetimes(versions: DataFrame) -> DataFrame:
    """Chunks of article versions that an edit leaves alone but for those around it, and how long each lived.

    ``versions`` has ``page_id``, ``text_cleaned``, ``valid_from_version`` and ``valid_to_version`` (null while
    current). A chunk's id comes from its text, so it is the same in every version that has the chunk.
    Returns one row per version and chunk: ``chunk_id, page_id, chunk_index, chunk_text``, the version's
    bounds, ``since_version`` (when the chunk last appeared) and ``removed`` (it ends with this version).
    """
    cut = versions.select("page_id", "valid_from_version", "valid_to_version",
                          F.posexplode(split_stable(F.col("text_cleaned"))).alias("chunk_index", "chunk"))
    named = cut.select(F.md5(F.concat_ws("_", "page_id", "chunk.repeat", "chunk.chunk_text")).alias("chunk_id"), "page_id",
                       "chunk_index", "chunk.chunk_text", "valid_from_version", "valid_to_version")
    lives = Window.partitionBy("page_id", "chunk_id").orderBy("valid_from_version")
    came = ~F.col("valid_from_version").eqNullSafe(F.lag("valid_to_version").over(lives))
    gone = F.col("valid_to_version").isNotNull() & ~F.col("valid_to_version").eqNullSafe(F.lead("valid_from_version").over(lives))
    return (named.withColumn("appeared", F.when(came, F.col("valid_from_version"))).withColumn("removed", gone)
            .withColumn("since_version", F.max("appeared").over(lives.rowsBetween(Window.unboundedPreceding, 0))).drop("appeared"))


def preview_chunks(chunks: DataFrame, n: int = 5, width: int = 100) -> DataFrame:
    """The first ``n`` chunks by (parent_id, integer chunk_index), with a ``width`` preview."""
    order = [F.col("parent_id"), F.col("chunk_index").cast("int")]
    return (chunks.orderBy(*order).limit(n)
            .select("chunk_id", "parent_id", "title", "chunk_index",
                    code_point_prefix(F.col("chunk_text"), width).alias("chunk_preview"),
                    "metadata"))


def select_chunks(df: DataFrame) -> DataFrame:
    return df.select(*CHUNK_COLUMNS)
