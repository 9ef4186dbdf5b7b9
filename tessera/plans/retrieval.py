"""Chunking, vector index and search jobs over the cleaned corpus and stored vectors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import DEFAULT_DIM, hashed_embedding
from tessera.functions.markup import strip_markup
from tessera.operators.changes import apply_cleaned_changes, non_empty_articles
from tessera.operators.chunks import chunk_articles, chunk_id, chunk_lifetimes, explode_chunks, preview_chunks
from tessera.operators.merge import changes_between, distinct_changes
from tessera.operators.vectors import (build_index, calibrate_nprobe, cell_probe_top_k, exact_top_k, index_status,
                                       kmeans_cells, sync_index, valid_vectors)
from tessera.operators.tools import calls_of, str_arg, validate_calls
from tessera.plans.corpus import article_version_history, cleaned_articles, distinct_page_changes
from tessera.schemas import CHUNK_COLUMNS, CHUNK_DDL, CLEANED_DDL
from tessera.session import materialize, work_dir
from tessera.sources.landed import read_table
from tessera.sources.tables import ensure_table, read_version, write_version

CHUNK_CHANGE_DDL = CHUNK_DDL + ", _change_type STRING, _commit_version BIGINT"


# ---------------------------------------------------------------- chunks

def text_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document split into overlapping chunks of at most 1,000 characters."""
    docs = read_table(spark, tables_dir, "documents")
    return explode_chunks(docs, "text", ["doc_id"]).select(
        "doc_id", F.col("pos").cast("int").alias("chunk_index"), "chunk_text")


def chunks_of_feed(spark: SparkSession, tables_dir: str, max_version: int | None = None) -> DataFrame:
    """The chunk table of the cleaned articles the feed (up to ``max_version``) describes."""
    return chunk_articles(non_empty_articles(cleaned_articles(spark, tables_dir, max_version)))


def write_chunks(spark: SparkSession, chunks: DataFrame, work: str) -> DataFrame:
    """Overwrite the chunks table and record this run's chunk change rows."""
    table, feed = f"{work}/chunks", f"{work}/chunk_changes"
    ensure_table(spark, table, CHUNK_DDL)
    previous = read_version(spark, table)
    version = write_version(chunks.select(*CHUNK_COLUMNS), table)
    new = read_version(spark, table, version)
    (changes_between(previous, new, "chunk_id", CHUNK_COLUMNS)
     .withColumn("_commit_version", F.lit(version).cast("bigint"))
     .write.mode("append").partitionBy("_commit_version").parquet(feed))
    return new


def article_chunking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chunks table of every non-empty cleaned article."""
    return write_chunks(spark, chunks_of_feed(spark, tables_dir), work_dir(spark, "chunks"))


def chunk_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Identifiers, metadata and 100-character previews of the first chunks."""
    return preview_chunks(chunks_of_feed(spark, tables_dir), n)


def edit_stable_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current chunks of every article, cut so that an edit changes few of them, with the commit each dates from.

    Only versions in the feed are chunked, so an article is cut again when a commit changed it. What each
    commit adds and removes is written to a table below the work folder, for an index to follow.
    """
    versions = article_version_history(spark, tables_dir).withColumn("text_cleaned", strip_markup(F.col("text")))
    chunks = materialize(chunk_lifetimes(versions))
    added = chunks.where("since_version = valid_from_version").select(
        F.col("valid_from_version").alias("commit_version"), F.lit("add").alias("change"), "chunk_id", "page_id")
    removed = chunks.where("removed").select(
        F.col("valid_to_version").alias("commit_version"), F.lit("remove").alias("change"), "chunk_id", "page_id")
    write_version(added.unionByName(removed), f"{work_dir(spark, 'stable-chunks')}/chunk_id_changes")
    return chunks.where("valid_to_version IS NULL").select(
        "chunk_id", F.col("page_id").alias("parent_id"), "chunk_index", "chunk_text", "since_version")


def chunk_change_feed(spark: SparkSession, tables_dir: str, old_version: int = 11) -> DataFrame:
    """Chunk change rows between the chunking of the feed up to ``old_version`` and of all of it."""
    old = chunks_of_feed(spark, tables_dir, old_version)
    new = chunks_of_feed(spark, tables_dir)
    return changes_between(old, new, "chunk_id", CHUNK_COLUMNS).select(*CHUNK_COLUMNS, "_change_type")


def feed_versions(changes: DataFrame) -> list[int]:
    """Distinct commit versions (one small row per commit) in ascending order."""
    return sorted(r[0] for r in changes.select("_commit_version").distinct().collect())


def refresh_chunks_by_version(spark: SparkSession, tables_dir: str, work: str) -> list[tuple[int, str]]:
    """Keep cleaned and chunk tables current commit by commit.

    For each version only the pages changed in it are re-cleaned and re-chunked; their old
    chunks are replaced (a shortened article loses its trailing chunk ids, a deleted one all of
    them) and the version's chunk change rows are appended to the chunk feed. Returns the
    (version, chunk table path) pairs written.
    """
    changes = distinct_page_changes(spark, tables_dir)
    cleaned_t, chunks_t = f"{work}/articles_cleaned", f"{work}/chunks"
    chunk_feed = f"{work}/chunk_changes"
    ensure_table(spark, cleaned_t, CLEANED_DDL)
    ensure_table(spark, chunks_t, CHUNK_DDL)
    written = []
    for v in feed_versions(changes):
        batch = changes.where(F.col("_commit_version") == v)
        cleaned_prev = read_version(spark, cleaned_t)
        write_version(apply_cleaned_changes(cleaned_prev, batch), cleaned_t, v)
        cleaned_now = read_version(spark, cleaned_t, v)
        touched = batch.select(F.col("page_id").alias("parent_id")).distinct()
        old_all = read_version(spark, chunks_t)
        old_touched = old_all.join(touched, "parent_id", "left_semi")
        new_touched = chunk_articles(non_empty_articles(
            cleaned_now.join(touched.withColumnRenamed("parent_id", "page_id"), "page_id", "left_semi")))
        new_all = old_all.join(touched, "parent_id", "left_anti").select(*CHUNK_COLUMNS).unionByName(
            new_touched.select(*CHUNK_COLUMNS))
        write_version(new_all, chunks_t, v)
        (changes_between(old_touched.select(*CHUNK_COLUMNS),
                         read_version(spark, chunks_t, v).join(touched, "parent_id", "left_semi")
                         .select(*CHUNK_COLUMNS),
                         "chunk_id", CHUNK_COLUMNS)
         .withColumn("_commit_version", F.lit(v).cast("bigint"))
         .write.mode("append").partitionBy("_commit_version").parquet(chunk_feed))
        written.append((v, chunks_t))
    return written


def incremental_chunk_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chunk table after refreshing it version by version through the whole feed."""
    work = work_dir(spark, "chunk_refresh")
    refresh_chunks_by_version(spark, tables_dir, work)
    return read_version(spark, f"{work}/chunks")


# ---------------------------------------------------------------- vector index

def chunk_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rebuild of the vector index over the chunk table."""
    table = f"{work_dir(spark, 'chunk_index')}/index"
    write_version(build_index(chunks_of_feed(spark, tables_dir)), table)
    return read_version(spark, table)


def chunk_index_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vector index built at the first commit and synced after every later one.

    Each sync embeds only new or changed chunks; the index version number records the chunk
    version it reflects.
    """
    work = work_dir(spark, "index_sync")
    index_t = f"{work}/index"
    first = True
    for v, chunks_t in refresh_chunks_by_version(spark, tables_dir, work):
        chunks = read_version(spark, chunks_t, v)
        if first:
            write_version(build_index(chunks), index_t, v)
            first = False
        else:
            write_version(sync_index(read_version(spark, index_t), chunks), index_t, v)
    return read_version(spark, index_t)


def index_freshness(spark: SparkSession, tables_dir: str, index_version: int = 11) -> DataFrame:
    """Whether an index built at ``index_version`` is caught up with the current chunk table."""
    index = build_index(chunks_of_feed(spark, tables_dir, index_version))
    return index_status(index, chunks_of_feed(spark, tables_dir))


# ---------------------------------------------------------------- search

def text_feature_hashing(spark: SparkSession, tables_dir: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """A unit vector of hashed lower-case token counts per document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", hashed_embedding(F.col("text"), dim).alias("embedding"))


def document_chunk_index(spark: SparkSession, tables_dir: str, work: str, embedder=None,
                         dim: int = DEFAULT_DIM) -> DataFrame:
    """Chunks of every document with their embeddings, written once and read back."""
    docs = read_table(spark, tables_dir, "documents")
    chunks = explode_chunks(docs, "text", ["doc_id"]).select(
        F.col("doc_id").alias("parent_id"), F.col("pos").cast("string").alias("chunk_index"),
        "chunk_text", F.col("pos").cast("int").alias("_pos"))
    chunks = chunks.withColumn("chunk_id", chunk_id(F.col("parent_id"), F.col("chunk_index")))
    vec = hashed_embedding(F.col("chunk_text"), dim) if embedder is None else embedder(F.col("chunk_text"))
    table = f"{work}/document_chunks"
    write_version(chunks.withColumn("embedding", vec), table)
    return read_version(spark, table)


def search_chunks(index: DataFrame, questions: DataFrame, k: int = 5, embedder=None, dim: int = DEFAULT_DIM,
                  columns=("chunk_id", "parent_id", "chunk_index", "chunk_text")) -> DataFrame:
    """Top-``k`` chunks per question (``item_id, text``) by cosine similarity rounded to 6
    decimals; ties go to the lower parent id, then the lower chunk position. ``columns`` names the
    index columns to return between ``item_id, rank`` and ``score``."""
    vec = hashed_embedding(F.col("text"), dim) if embedder is None else embedder(F.col("text"))
    q = questions.select(F.col("item_id").alias("query_id"), vec.alias("qvec"))
    c = index.select(F.col("chunk_id").alias("cand_id"), F.col("embedding").alias("cvec"),
                     "parent_id", "_pos")
    hits = exact_top_k(q, c, k, metric="cosine", round_digits=6, tie_cols=["parent_id", "_pos"])
    detail = index.select(F.col("chunk_id").alias("cand_id"), F.struct(*columns).alias("chunk"))
    return hits.join(detail, "cand_id").select(
        F.col("query_id").alias("item_id"), "rank", *[F.col(f"chunk.{c}") for c in columns], "score")


def article_question_search(spark: SparkSession, tables_dir: str, k: int = 5,
                            columns=("chunk_id", "parent_id", "title", "chunk_text", "chunk_index")) -> DataFrame:
    """The most similar article chunks for the question of every valid logged web search.

    Each distinct question is searched once. Chunks that share nothing with it are left out.
    """
    index = chunk_index_build(spark, tables_dir).withColumn("_pos", F.col("chunk_index").cast("int"))
    calls = materialize(calls_of(validate_calls(read_table(spark, tables_dir, "tool_calls")), "web_search")
                        .where("valid").select("call_id", str_arg("query").alias("item_id")))
    questions = calls.select("item_id", F.col("item_id").alias("text")).distinct()
    hits = search_chunks(index, questions, k, columns=columns).where("score > 0")
    return calls.join(hits, "item_id").drop("item_id")


def corpus_similarity_search(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five most similar document chunks for every benchmark question."""
    index = document_chunk_index(spark, tables_dir, work_dir(spark, "similarity"))
    questions = read_table(spark, tables_dir, "benchmark")
    return search_chunks(index, questions, k)


def stored_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_vectors(read_table(spark, tables_dir, "embeddings"))


def vector_top_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Exact top-``k`` neighbours by dot product of every valid stored vector."""
    v = stored_vectors(spark, tables_dir)
    q = v.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("qvec"))
    c = v.select(F.col("vec_id").alias("cand_id"), F.col("embedding").alias("cvec"))
    hits = exact_top_k(q, c, k, metric="dot", tie_cols=["cand_id"])
    return hits.select("query_id", "rank", F.col("cand_id").alias("vec_id"), "score")


def embedding_kmeans_cells(spark: SparkSession, tables_dir: str, k: int = 16, seed: int = 42) -> DataFrame:
    """k-means cells of the stored vectors; the centroids are stored beside the cell table."""
    work = work_dir(spark, "kmeans")
    cells, centroids = kmeans_cells(stored_vectors(spark, tables_dir), k, seed)
    write_version(centroids, f"{work}/centroids")
    write_version(cells, f"{work}/cells")
    return read_version(spark, f"{work}/cells")


def approximate_vector_search(vectors: DataFrame, k: int = 5, target_recall: float = 0.95,
                              seed: int = 42, calibration_queries: int = 256) -> DataFrame:
    """Cell-probing top-``k`` with ``nprobe`` calibrated on a random sample of queries.

    The index has about sqrt(N) cells. ``nprobe`` is the smallest number of probed cells whose
    mean recall at ``k`` on a random sample of queries reaches ``target_recall``
    (:func:`calibrate_nprobe`); then every query runs with it.
    """
    spark = vectors.sparkSession
    work = work_dir(spark, "ivf")
    write_version(vectors.select("vec_id", "embedding"), f"{work}/vectors")
    v = read_version(spark, f"{work}/vectors")
    n = v.count()
    n_cells = max(1, int(round(math.sqrt(n))))
    cells, centroids = kmeans_cells(v, n_cells, seed, max_iter=20, verify=False)
    write_version(cells, f"{work}/cells")
    write_version(centroids, f"{work}/centroids")
    cells, centroids = read_version(spark, f"{work}/cells"), read_version(spark, f"{work}/centroids")
    q_all = v.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("qvec"))
    c_all = v.select(F.col("vec_id").alias("cand_id"), F.col("embedding").alias("cvec"))
    sample = q_all.sample(fraction=min(1.0, calibration_queries / max(n, 1)), seed=seed)
    nprobe = calibrate_nprobe(sample, c_all, cells, centroids, k, target_recall)
    hits = cell_probe_top_k(q_all, c_all, cells, centroids, k, nprobe)
    return hits.select("query_id", "rank", F.col("cand_id").alias("vec_id"), "score")


def approximate_chunk_search(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Approximate top-``k`` neighbours of every valid stored vector from the cell index."""
    return approximate_vector_search(stored_vectors(spark, tables_dir), k)


# ---------------------------------------------------------------- streaming index sync

def streaming_index_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vector index kept current by the restartable corpus stream, run twice as the feed
    lands (versions up to 6, then the rest)."""
    from tessera.plans.corpus import land_feed
    from tessera.streaming.corpus import corpus_tables, maintain_corpus

    work = work_dir(spark, "corpus_stream")
    ckpt = f"{work}/checkpoint"
    feed = land_feed(spark, tables_dir, work, max_version=6)
    maintain_corpus(spark, feed, work, ckpt)
    land_feed(spark, tables_dir, work, min_version=7)
    maintain_corpus(spark, feed, work, ckpt)
    return read_version(spark, corpus_tables(work)["index"])


# ---------------------------------------------------------------- search with a trained model

def tfidf_embedder(corpus_tokens: DataFrame, dim: int = 1024, min_doc_freq: int = 1):
    """Fit Spark ML ``HashingTF`` + ``IDF`` on a token column and return ``embed(df, tokens_col)``
    adding ``embedding`` (IDF-weighted term counts as ``array<float>``). Rare terms weigh more,
    so passages match the chunks they come from rather than chunks that share common words."""
    from pyspark.ml.feature import IDF, HashingTF
    from pyspark.ml.functions import vector_to_array

    tf = HashingTF(inputCol="tokens", outputCol="_tf", numFeatures=dim)
    idf = IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=min_doc_freq).fit(tf.transform(corpus_tokens.select("tokens")))

    def embed_df(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
        out = idf.transform(tf.setInputCol(tokens_col).transform(df))
        return out.withColumn("embedding", vector_to_array("_tfidf", "float32")).drop("_tf", "_tfidf")

    return embed_df


def model_embedding_search(spark: SparkSession, tables_dir: str, k: int = 5, embedder_factory=None) -> DataFrame:
    """Benchmark questions answered with embeddings from a model fitted on the document chunks.

    ``embedder_factory(chunks_with_tokens) -> embed(df, tokens_col)`` supplies the model; the
    default fits TF-IDF weights (:func:`tfidf_embedder`).
    """
    from tessera.functions.text import tokens as tokenize

    docs = read_table(spark, tables_dir, "documents")
    work = work_dir(spark, "model_search")
    chunks = explode_chunks(docs, "text", ["doc_id"]).select(
        F.col("doc_id").alias("parent_id"), F.col("pos").cast("string").alias("chunk_index"),
        F.col("pos").cast("int").alias("_pos"), "chunk_text")
    chunks = chunks.withColumn("chunk_id", chunk_id(F.col("parent_id"), F.col("chunk_index"))) \
        .withColumn("tokens", tokenize(F.col("chunk_text")))
    write_version(chunks, f"{work}/chunks")
    chunks = read_version(spark, f"{work}/chunks")
    embed_df = (embedder_factory or tfidf_embedder)(chunks)
    write_version(embed_df(chunks).drop("tokens"), f"{work}/index")
    index = read_version(spark, f"{work}/index")
    questions = read_table(spark, tables_dir, "benchmark").withColumn("tokens", tokenize(F.col("text")))
    q = embed_df(questions).select(F.col("item_id").alias("query_id"), F.col("embedding").alias("qvec"))
    c = index.select(F.col("chunk_id").alias("cand_id"), F.col("embedding").alias("cvec"), "parent_id", "_pos")
    hits = exact_top_k(q, c, k, metric="cosine", round_digits=6, tie_cols=["parent_id", "_pos"])
    detail = index.select(F.col("chunk_id").alias("cand_id"), "chunk_index", "chunk_text")
    return hits.join(detail, "cand_id").select(
        F.col("query_id").alias("item_id"), "rank", F.col("cand_id").alias("chunk_id"), "parent_id",
        "chunk_index", "chunk_text", "score")
