"""The operators of this package applied to a folder of landed tables.

Each job takes ``(spark, tables_dir)`` and returns one row per document, vector, page, piece or
hit, with digests in place of bulky outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import session
from tessera.llm import (
    best_fit,
    bpe,
    hidden_markov,
    importance,
    labelled,
    near_duplicates,
    packing,
    quality,
    token_files,
    tokens,
    top_k,
    toxicity,
    urls,
    vector_groups,
    whitening,
)
from tessera.sources.landed import read_table


#: Verdicts for parts of the web, each for a host with its subdomains and the start of a path.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (by default the one ``TOKENIZER_DIR`` names)."""
    return tokens.tokenizer_text(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def _remainder(divisor: int) -> Column:
    """The fold of a document: crc32 of its id's decimal text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def _judged(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; documents of fold 1 of 3 are held out of training."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    known = labelled.labelled_texts(docs, labels.where(_remainder(3) != 1), "quality", labelled.SAMPLE_ROWS)
    return _judged(docs, quality.train(docs, known).score(F.col("text")), _remainder(3) == 1)


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; documents of fold 0 of 5 are held out of training."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    known = labelled.labelled_texts(docs, labels.where(_remainder(5) != 0), "toxic")
    return _judged(docs, toxicity.train(docs, known).score(F.col("text")), _remainder(5) == 0)


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and placed into training windows of at most 4,096 ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids written as compressed planes, then read back with their positions."""
    path = session.work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"))
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def automaton_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by the merge automaton and decoded again, as digests."""
    coded = bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies, on shingles of two words."""
    groups = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), width=2)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches, by inner product in fixed point, of every vector whose id is divisible by 50."""
    vectors = (read_table(spark, tables_dir, "embeddings")
               .select(F.col("vec_id").alias("id"), top_k.fixed_point(F.col("embedding")).alias("vector")))
    found = top_k.top_k(vectors.where("id % 50 = 0"), vectors, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its links and its group of near copies under the same label."""
    return (vector_groups.vector_groups(read_table(spark, tables_dir, "embeddings"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed page allowed or blocked by its url."""
    return urls.judge(read_table(spark, tables_dir, "pages"), URL_RULES)


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; documents of fold 2 of 7 are held out of training."""
    return hidden_markov.score_texts(read_table(spark, tables_dir, "documents"), _remainder(7) == 2)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector, in fixed point, on the 32 principal components of all vectors, with unit variance.

    ``deviation`` is null where the exact value needs more than 64 bits.
    """
    vectors = (read_table(spark, tables_dir, "embeddings")
               .select("vec_id", whitening.whole_numbers(F.col("embedding"), 64, 1_000_000).alias("vector")))
    return whitening.whiten(vectors, 32).withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark texts; a tenth of those with 20 words or more are drawn."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), longest=1)


def whole_document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed, whole where it fits, into as few sequences of 2,048 ids as possible."""
    pieces = best_fit.cut(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return best_fit.place(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
