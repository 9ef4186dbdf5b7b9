"""Whiten vectors with the singular vectors that a Golub-Kahan-Lanczos bidiagonalisation finds.

With X the centred rows, each step takes the product of X with the newest right vector and the
product of its transpose with the result. Spark computes both in one pass over the stored vectors; the
driver only holds numbers whose count depends on the vectors' length. Every left vector lies in the
range of X, so it is kept as its coefficients and never stored row by row: U = X W. That makes full
reorthogonalisation of both sides cheap. The small bidiagonal matrix then has the singular values
of X, and its singular vectors turn the right vectors into the principal components.

Steps end when the vectors' length is reached, or earlier, when the wanted components have settled
and what lies outside the vectors found so far is too small to hide another one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import stored

#: Directions whose standard deviation is below this share of the largest count as constant.
FLAT = 1e-9
SETTLED = 1e-13


def whole_numbers(vector: Column, factor: int, shift: int) -> Column:
    """``floor(factor * c) + shift`` of every entry; null if the vector is null or an entry is null or not finite."""
    entries = vector.cast("array<double>")
    whole = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(whole, F.transform(entries, lambda c: F.floor(c * factor) + shift))


class Mean:
    """The exact mean of whole-number vectors: their number and the sums of each dimension."""

    def __init__(self, rows: DataFrame):
        totals = (rows.select(F.posexplode("vector").alias("place", "x")).groupBy("place")
                  .agg(F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("place").collect())
        self.sums = np.array([t["sum"] for t in totals], dtype=np.int64)
        self.n = totals[0]["n"] if totals else 0

    def deviations(self, batch: pa.RecordBatch) -> np.ndarray:
        """``n * x - S`` of the batch's vectors, exactly."""
        x = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
        return x.reshape(-1, len(self.sums)) * self.n - self.sums


def added(rows: DataFrame, mean: Mean, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of(centred vectors)``, an array of fixed length, over all batches of ``rows``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [of(mean.deviations(b) / mean.n) for b in batches if b.num_rows]
        if parts:
            total = np.sum(parts, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "part"])

    parts = rows.select("vector").mapInArrow(partial, "place int, part double")
    return np.array([r[1] for r in sorted(parts.groupBy("place").agg(F.sum("part")).collect())])


def _without(v: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``v`` made orthogonal to ``basis``; twice, so that rounding leaves nothing behind."""
    if basis:
        q = np.array(basis)
        for _ in range(2):
            v = v - q.T @ (q @ v)
    return v


def principal(rows: DataFrame, mean: Mean, wanted: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Singular values and right singular vectors (as columns) of the centred rows, and their sum of squares."""
    size = len(mean.sums)
    random = np.random.default_rng(11)

    def fresh() -> np.ndarray:
        v = _without(random.normal(size=size), right)
        return v / np.linalg.norm(v)

    total = float(added(rows, mean, lambda d: np.array([np.square(d).sum()]))[0])
    right: list[np.ndarray] = []
    left = np.zeros((size, 0))  # W: coefficients of the left vectors
    back = np.zeros((size, 0))  # the transpose of X times each left vector
    b = np.zeros((size, size + 1))
    v, before, beta = fresh(), np.zeros(size), 0.0
    smallest = FLAT * np.sqrt(total)
    for step in range(size):
        right.append(v)
        g = v - beta * before

        def products(d: np.ndarray, g=g, left=left) -> np.ndarray:
            p = d @ g
            return np.concatenate([[p @ p], d.T @ p, (d @ left).T @ p])

        found = added(rows, mean, products)
        square, forth, overlap = found[0], found[1: size + 1], found[size + 1:]
        alpha = np.sqrt(max(square - overlap @ overlap, 0.0))
        beta, before = 0.0, np.zeros(size)
        if alpha > smallest:
            before = (g - left @ overlap) / alpha
            u = (forth - back @ overlap) / alpha
            left, back = np.column_stack([left, before]), np.column_stack([back, u])
            b[step, step] = alpha
            v = _without(u - alpha * v, right)
            beta = float(np.linalg.norm(v))
        if beta > smallest:
            b[step, step + 1] = beta
            v = v / beta
        else:  # the vectors so far span a space of their own; go on outside it
            beta = 0.0
            v = fresh() if step + 1 < size else v
        p, values, q = np.linalg.svd(b[: step + 1, : step + 1])
        if step + 1 > wanted and (np.abs(beta * p[-1, :wanted]).max() <= SETTLED * values[0]
                                  and total - np.square(values).sum() < values[wanted - 1] ** 2):
            break
    return values, np.array(right).T @ q.T, total


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project ``vectors`` (``vec_id``, ``vector`` of whole numbers) on their principal components.

    One row per vector and component, numbered from 1 by falling variance: ``n`` (vectors in all),
    ``deviation`` (decimal; the exact sum over dimensions of ``(n * x - S)^2``, with S their sums),
    ``whitened`` (unit variance), ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity at most).

    Vectors that are null or hold nulls take no part, nor do those of another length than most
    (of equally common lengths, the longer one stays). Repeated rows and null ids count as rows of their
    own; other columns are ignored. Directions without variance give no component, so an empty
    table, a single vector or equal vectors give no rows.
    """
    rows = stored(vectors.where(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
                  .select("vec_id", "vector"), "whole-vectors")
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("vector") == (length["size"] if length else 0))
    mean = Mean(rows)
    kind = "vec_id {}, deviation decimal(38,0), whitened array<double>".format(vectors.schema["vec_id"].dataType.simpleString())
    values, axes, total = principal(rows, mean, min(components, len(mean.sums))) if mean.n > 1 else (np.zeros(0), np.zeros((0, 0)), 1.0)
    values = values[:components]
    values = values[values > FLAT * np.sqrt(total)]
    whitener = axes[:, : len(values)] / (values / np.sqrt(max(mean.n, 1)))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = mean.deviations(batch)
            if float(np.abs(exact).max(initial=0)) ** 2 * exact.shape[1] < 2 ** 62:
                deviation = pa.array(np.square(exact).sum(axis=1))
            else:  # Python's whole numbers have no upper limit
                deviation = pa.array([sum(v * v for v in row) for row in exact.tolist()], pa.decimal128(38, 0))
            white = exact / mean.n @ whitener
            starts = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation.cast(pa.decimal128(38, 0)),
                                              pa.ListArray.from_arrays(starts, white.ravel())], ["vec_id", "deviation", "whitened"])

    if not len(values):
        white, error = vectors.sparkSession.createDataFrame([], kind), 0.0
    else:
        white = rows.mapInArrow(made, kind)

        def covariance(d: np.ndarray) -> np.ndarray:
            w = d @ whitener
            return (w.T @ w).ravel() / mean.n

        error = float(np.abs(added(rows, mean, covariance) - np.eye(len(values)).ravel()).max())
    shares = F.array(*[F.lit(float(v)) for v in np.square(values) / total]).cast("array<double>")
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(mean.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
