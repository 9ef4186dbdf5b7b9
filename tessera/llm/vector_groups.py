"""Near-duplicate vectors by int8 tile products with proven error bounds.

Vectors with the same label are dealt into blocks, and each block meets itself and every other once.
A vector is scaled to unit length and rounded to whole numbers in -127..127. The product of two
rounded vectors is exact in single precision, and it differs from the true cosine by no more than
the lengths of what rounding left over allow. Only pairs whose bound reaches the threshold are
computed again from the stored components in double precision. A block pair returns link counts and
a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components, smallest_reachable, stored

BLOCK = 2_000
STRIP = 256


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rounded vectors, the scale of each, and the length of what rounding left over."""
    scale = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / scale[:, None])
    left_over = np.linalg.norm(unit - rounded * scale[:, None], axis=1)
    return rounded.astype(np.int8), scale, left_over


def linked_pairs(one: np.ndarray, other: np.ndarray, threshold: float):
    """Yield index pairs ``(i, j)`` of unit vectors with a cosine of at least ``threshold``."""
    q, s, e = quantised(one)
    r, t, f = quantised(other)
    r = r.astype(np.float32).T  # sums of up to 1,000 products of int8 stay exact in float32
    for at in range(0, len(one), STRIP):
        rows = slice(at, at + STRIP)
        near = (q[rows].astype(np.float32) @ r) * (s[rows, None] * t)
        # |x.y - x'.y'| <= |x||y - y'| + |x - x'||y'|, with |x| = 1 and |y'| <= 1 + |y - y'|
        bound = f[None, :] + e[rows, None] * (1 + f[None, :]) + 1e-6
        i, j = np.nonzero(near + bound >= threshold)
        for k in range(0, len(i), 500_000):
            a, b = i[k: k + 500_000] + at, j[k: k + 500_000]
            exact = np.einsum("ij,ij->i", one[a], other[b]) >= threshold
            yield a[exact], b[exact]


def _forest(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Link counts of a block pair's vectors, and for each its smallest linked group member."""
    x = np.array(tile["vector"].tolist(), dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    same = bool((tile["left"] & tile["right"]).all())
    links = np.zeros(len(ids), dtype=np.int64)
    pairs = []
    for a, b in linked_pairs(x[left], x[right], threshold):
        a, b = left[a], right[b]
        a, b = a[a != b], b[a != b]
        np.add.at(links, a, copies[b])
        if not same:
            np.add.at(links, b, copies[a])
        pairs.append((a, b))
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "to": smallest_reachable(ids, pairs)[found]})


def vector_groups(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) with equal labels and near directions.

    Returns ``vec_id``, ``n_links`` (other rows linked directly) and ``component_id`` (the smallest
    ``vec_id`` reachable over links) for every row. Rows with a null label, and vectors that are
    null, empty, all zero or hold null or non-finite components, are linked with nothing; vectors
    of different lengths are never linked. Other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & whole & F.exists("vector", lambda x: x != 0))
    classes = stored(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    kind = ("label", "size")
    sized = classes.withColumn("size", F.size("vector"))
    blocks = sized.groupBy(*kind).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    met = (sized.join(blocks, list(kind))
           .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select(*kind, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                   (F.col("block") <= F.col("other")).alias("left"), (F.col("block") >= F.col("other")).alias("right"),
                   "id", "copies", "vector"))
    found = stored(met.groupBy(*kind, "i", "j").applyInPandas(lambda tile: _forest(tile, threshold), "id bigint, links bigint, to bigint"),
                   "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("to").alias("b"))).withColumnRenamed("node", "id")
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (classes.join(counted, "id", "left").join(groups, "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "id").alias("component")))
    return (rows.join(classes, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
