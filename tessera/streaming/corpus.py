"""Cleaned articles, chunks and the vector index kept current from the change feed as one
restartable stream.

Micro-batch ``b`` builds version ``b + 1`` of each table from version ``b``: the batch's pages
are re-cleaned (last change wins, preimages ignored), only those pages are re-chunked, and only
their chunks are synced into the index, so unchanged chunks keep their embeddings and only new
or changed chunks are embedded. Versions that already exist are skipped, so a replayed batch
changes nothing, and the checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.changes import apply_cleaned_changes, non_empty_articles
from tessera.operators.chunks import chunk_articles
from tessera.operators.merge import newest_changes
from tessera.operators.vectors import sync_index
from tessera.schemas import CHUNK_COLUMNS, CHUNK_DDL, CLEANED_DDL, INDEX_COLUMNS, INDEX_DDL
from tessera.sources.tables import ensure_table, read_version, table_versions, write_version
from tessera.streaming.feed import APPLIED_DDL, stream_changes


def corpus_tables(work: str) -> dict[str, str]:
    return {"cleaned": f"{work}/articles_cleaned", "chunks": f"{work}/chunks", "index": f"{work}/index",
            "applied": f"{work}/applied_changes"}


def advance_corpus(spark: SparkSession, changes: DataFrame, tables: dict[str, str], version: int,
                   previous: int, embedder=None) -> None:
    """Apply one batch of article changes to the cleaned, chunk and index tables."""
    rows, record = newest_changes(changes, read_version(spark, tables["applied"], previous))
    write_version(record, tables["applied"], version)
    touched = rows.select(F.col("page_id").alias("parent_id")).distinct()
    write_version(apply_cleaned_changes(read_version(spark, tables["cleaned"], previous), rows),
                  tables["cleaned"], version)
    cleaned = read_version(spark, tables["cleaned"], version)
    fresh = chunk_articles(non_empty_articles(
        cleaned.join(touched.withColumnRenamed("parent_id", "page_id"), "page_id", "left_semi")))
    old_chunks = read_version(spark, tables["chunks"], previous)
    write_version(old_chunks.join(touched, "parent_id", "left_anti").select(*CHUNK_COLUMNS)
                  .unionByName(fresh.select(*CHUNK_COLUMNS)), tables["chunks"], version)
    chunks = read_version(spark, tables["chunks"], version)
    old_index = read_version(spark, tables["index"], previous)
    synced = sync_index(old_index.join(touched, "parent_id", "left_semi"),
                        chunks.join(touched, "parent_id", "left_semi"), embedder)
    write_version(old_index.join(touched, "parent_id", "left_anti").select(*INDEX_COLUMNS)
                  .unionByName(synced.select(*INDEX_COLUMNS)), tables["index"], version)


def maintain_corpus(spark: SparkSession, feed_path: str, work: str, checkpoint: str,
                    embedder=None) -> int:
    """Run the corpus stream until caught up; return the change rows processed this run."""
    tables = corpus_tables(work)
    for name, ddl in (("cleaned", CLEANED_DDL), ("chunks", CHUNK_DDL), ("index", INDEX_DDL), ("applied", APPLIED_DDL)):
        ensure_table(spark, tables[name], ddl)
    processed = []

    def _batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id + 1 in table_versions(spark, tables["index"]):
            return
        rows = batch.persist()
        try:
            advance_corpus(spark, rows, tables, batch_id + 1, batch_id, embedder)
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
    print(f"corpus stream: processed {total} change rows in {len(processed)} batches")
    return total
