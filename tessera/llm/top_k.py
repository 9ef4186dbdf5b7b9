"""Exact top-k search by distributed histogram selection.

Queries and candidates are dealt into blocks, and every pair of blocks scores all its pairs as one
matrix product. The k-th highest score of each query is located by histograms: a first pass counts
scores in wide bins, the bin that holds the k-th score is narrowed down in further passes, and the
last pass returns the rows at or above it. Scores are whole numbers, so the search is exact.
A block only reports bins that can still hold one of its own k best, which bounds what is shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import stored

QUERY_BLOCK, CANDIDATE_BLOCK = 1_000, 4_000
SHIFTS = (16, 8, 0)  # widths of the histogram bins, as powers of two


def _scores(tile: pd.DataFrame, ours: pd.DataFrame) -> np.ndarray:
    """Scores of each query of the tile with each candidate; its own row scores below all others."""
    q, c = np.array(tile["vector"].tolist()), np.array(ours["vector"].tolist())
    largest = np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * q.shape[1]
    if largest < 2 ** 53:  # then double precision is exact, and much faster
        scores = (q.astype(np.float64) @ c.T.astype(np.float64)).astype(np.int64)
    else:
        scores = q @ c.T
    scores[tile["id"].to_numpy()[:, None] == ours["id"].to_numpy()] = np.iinfo(np.int64).min
    return scores


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, ties to the smaller id.

    Both tables have a unique ``id`` and a ``vector`` of whole numbers (``array<bigint>``). A candidate with
    the query's own id is left out. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``;
    fewer than ``k`` rows where there are fewer candidates. Vectors that are null or hold nulls
    take no part, and a query only meets vectors of its own length.
    """

    def dealt(df: DataFrame, size: int, name: str) -> DataFrame:
        df = df.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())).select(
            "id", "vector", F.size("vector").alias("width"))
        blocks = df.groupBy("width").agg(F.ceil(F.count("*") / size).alias("blocks"))
        return df.join(blocks, "width").withColumn(name, F.pmod(F.xxhash64("id"), F.col("blocks")))

    q, c = dealt(queries, QUERY_BLOCK, "i"), dealt(candidates, CANDIDATE_BLOCK, "j")
    # every query block goes to every candidate block of its width, and the reverse
    other_q, other_c = (x.select("width", F.col("blocks").alias("n")).distinct() for x in (q, c))
    q = q.join(other_c, "width").withColumn("j", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)))
    c = c.join(other_q, "width").withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)))
    keys = ["width", "i", "j"]
    q, c = stored(q.select(*keys, "id", "vector"), "queries"), stored(c.select(*keys, "id", "vector"), "candidates")

    def counted(shift: int):
        def _counted(tile: pd.DataFrame, ours: pd.DataFrame) -> pd.DataFrame:
            if tile.empty or ours.empty:
                return pd.DataFrame({"query_id": [], "bin": [], "n": []})
            scores, rows = _scores(tile, ours), []
            for query_id, low, mine in zip(tile["id"], tile["low"], scores):
                mine = mine[(mine >= low) & (mine > np.iinfo(np.int64).min)]
                if len(mine) > k:  # lower scores can't be among the k best of all
                    mine = mine[mine >= np.partition(mine, -k)[-k]]
                bins, n = np.unique(mine >> shift, return_counts=True)
                rows.append(pd.DataFrame({"query_id": query_id, "bin": bins, "n": n}))
            return pd.concat(rows)
        return _counted

    low = q.select(F.col("id").alias("query_id")).distinct().withColumn("low", F.lit(-(2 ** 62)))
    for shift in SHIFTS:
        bins = (_with(q, low).groupBy(*keys).cogroup(c.groupBy(*keys))
                .applyInPandas(counted(shift), "query_id bigint, bin bigint, n bigint")
                .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))
        above = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
        reached = bins.withColumn("above", above).where(F.col("above") - F.col("n") < k)
        low = stored(reached.groupBy("query_id").agg((F.min("bin") * (1 << shift)).alias("low")), "kth-scores")

    def chosen(tile: pd.DataFrame, ours: pd.DataFrame) -> pd.DataFrame:
        if tile.empty or ours.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        scores, ids, rows = _scores(tile, ours), ours["id"].to_numpy(), []
        for query_id, least, mine in zip(tile["id"], tile["low"], scores):
            kept = np.flatnonzero((mine >= least) & (mine > np.iinfo(np.int64).min))
            kept = kept[np.lexsort((ids[kept], -mine[kept]))[:k]]  # more ties than k can't all be needed
            rows.append(pd.DataFrame({"query_id": query_id, "id": ids[kept], "score": mine[kept]}))
        return pd.concat(rows)

    found = (_with(q, low).groupBy(*keys).cogroup(c.groupBy(*keys))
             .applyInPandas(chosen, "query_id bigint, id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _with(queries: DataFrame, low: DataFrame) -> DataFrame:
    return queries.join(low.withColumnRenamed("query_id", "id"), "id")


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, or null if the vector holds null or non-finite ones."""
    doubles = vector.cast("array<double>")
    whole = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(doubles, lambda x: F.floor(x * scale)))
