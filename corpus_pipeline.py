"""Prepare ``documents`` for training a language model, stage by stage.

``STAGES`` lists (name, function) pairs. Each function takes ``(spark, docs, tables_dir)`` and
returns a DataFrame; every stage but the last returns the columns of ``documents``. ``run`` writes
each stage's result to the shared work folder and hands the stored table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import session
from tessera.llm import labelled, near_duplicates, packing, quality, toxicity
from tessera.llm.jobs import tokenizer_file
from tessera.sources.landed import read_table


def _kept(docs: DataFrame, score: Column, keep) -> DataFrame:
    """The rows of ``docs`` whose score satisfies ``keep``, with their own columns only."""
    name = "score"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, score).where(keep(F.col(name))).drop(name)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not likelier toxic than not."""
    known = labelled.labelled_texts(docs, read_table(spark, tables_dir, "labels"), "toxic")
    return _kept(docs, toxicity.train(docs, known).score(F.col("text")), lambda p: p < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are at least as likely good as not."""
    known = labelled.labelled_texts(docs, read_table(spark, tables_dir, "labels"), "quality", labelled.SAMPLE_ROWS)
    return _kept(docs, quality.train(docs, known).score(F.col("text")), lambda p: p >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows with the same id are one document. Rows without an id are compared as well, and come last.
    """
    given = "given_id"
    while given in docs.columns:
        given += "_"
    numbered = (docs.withColumn(given, F.col("doc_id"))
                .withColumn("doc_id", F.coalesce(F.col("doc_id"), F.lit(2 ** 63 - 1) - F.monotonically_increasing_id())))
    groups = near_duplicates.near_duplicates(numbered)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = numbered.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.withColumn("doc_id", F.col(given)).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents as pieces of training windows, with their token ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = session.work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
