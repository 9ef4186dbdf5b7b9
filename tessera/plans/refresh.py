"""The whole corpus refresh as one scheduled job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.corpus import DUMP_SNAPSHOTS, dump_pages, refresh_articles_latest
from tessera.plans.retrieval import search_chunks
from tessera.session import work_dir
from tessera.sources.tables import read_version
from tessera.streaming.corpus import corpus_tables, maintain_corpus


def corpus_refresh(spark: SparkSession, pages: DataFrame, work: str, snapshots=DUMP_SNAPSHOTS,
                   k: int = 5) -> DataFrame:
    """Dump snapshots -> articles_latest and its change feed -> cleaned, chunk and index tables
    (the restartable corpus stream over that feed) -> a search check.

    The search check asks every current article's title and returns its top ``k`` chunks, so a
    reader can see at a glance whether articles retrieve their own text.
    """
    table, feed = refresh_articles_latest(spark, pages, work, snapshots)
    maintain_corpus(spark, feed, work, f"{work}/corpus_checkpoint")
    index = read_version(spark, corpus_tables(work)["index"]).withColumn("_pos", F.col("chunk_index").cast("int"))
    questions = read_version(spark, table).select(F.col("page_id").alias("item_id"), F.col("title").alias("text"))
    return search_chunks(index, questions, k)


def corpus_refresh_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole refresh over every dump snapshot and return the search check."""
    return corpus_refresh(spark, dump_pages(spark, tables_dir), work_dir(spark, "corpus_refresh"))
