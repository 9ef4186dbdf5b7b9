"""Whitened vectors against a dense decomposition, on small invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import whitening

VECTORS = "vec_id bigint, embedding array<float>, whitened string"


def _rows(spark, x, more=()):
    rows = [(i, v, "x") for i, v in enumerate(x.tolist())] + list(more)
    return spark.createDataFrame(rows, VECTORS).withColumn("vector", whitening.whole_numbers(F.col("embedding"), 64, 1_000_000))


def _dense(x):
    whole = (np.floor(x.astype(np.float32).astype(np.float64) * 64).astype(np.int64) + 1_000_000)
    centred = (len(whole) * whole - whole.sum(axis=0)) / len(whole)
    e, v = np.linalg.eigh(centred.T @ centred / len(whole))
    return whole, centred, e[::-1], v[:, ::-1]


def test_components_match_a_dense_decomposition(spark):
    x = np.random.default_rng(3).normal(size=(400, 10)) * np.linspace(1, 4, 10)
    x[7] = x[8]  # a repeated row
    odd = [(900, None, None), (901, [None] * 10, None), (902, [float("nan")] * 10, None), (903, [float("inf")] + [0.0] * 9, None),
           (904, [], None), (905, [1.0, 2.0], None)]
    found = whitening.whiten(_rows(spark, x, odd), 6).toPandas()
    whole, centred, e, v = _dense(x)
    assert len(found) == 400 * 6 and (found["n"] == 400).all() and found["identity_error"].max() < 1e-9
    for component, own in found.sort_values("vec_id").groupby("component"):
        want = centred @ v[:, component - 1] / np.sqrt(e[component - 1])
        sign = np.sign(want @ own["whitened"].to_numpy())
        np.testing.assert_allclose(own["whitened"] * sign, want, atol=1e-9)
        assert own["explained"].iloc[0] == pytest.approx(e[component - 1] / e.sum(), rel=1e-10)
        exact = [sum((400 * int(a) - int(s)) ** 2 for a, s in zip(row, whole.sum(axis=0))) for row in whole]
        assert [int(d) for d in own["deviation"]] == exact


def test_equal_variances_and_flat_directions(spark):
    corners = np.array([[a, b, c, 1, a] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)], dtype=float)
    found = whitening.whiten(_rows(spark, corners), 5).toPandas()
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert wide.shape == (8, 3)  # a constant and a repeated column add no direction
    np.testing.assert_allclose(wide.T @ wide / 8, np.eye(3), atol=1e-10)
    np.testing.assert_allclose(found.groupby("component")["explained"].first(), [0.5, 0.25, 0.25])


def test_large_deviations_stay_exact(spark):
    rows = spark.createDataFrame([(1, [3_000_000_000, 0]), (2, [-3_000_000_000, 5])], "vec_id bigint, vector array<bigint>")
    found = {r.vec_id: int(r.deviation) for r in whitening.whiten(rows).collect()}
    assert found == {1: 36 * 10 ** 18 + 25, 2: 36 * 10 ** 18 + 25}


@pytest.mark.parametrize("x", [np.zeros((0, 3)), np.ones((1, 3)), np.ones((4, 3))])
def test_tables_without_variance_give_no_rows(spark, x):
    assert whitening.whiten(_rows(spark, x)).count() == 0


def test_settled_components_end_the_steps_early(spark, monkeypatch):
    x = np.random.default_rng(5).normal(size=(300, 40)) * np.where(np.arange(40) < 4, 50.0 / (1 + np.arange(40)), 0.02)
    passes = []
    count = whitening.added
    monkeypatch.setattr(whitening, "added", lambda *a: passes.append(1) or count(*a))
    found = whitening.whiten(_rows(spark, x), 3).toPandas()
    _, centred, e, v = _dense(x)
    assert len(passes) < 40
    for component, own in found.sort_values("vec_id").groupby("component"):
        want = centred @ v[:, component - 1] / np.sqrt(e[component - 1])
        np.testing.assert_allclose(np.abs(own["whitened"]), np.abs(want), atol=1e-8)
