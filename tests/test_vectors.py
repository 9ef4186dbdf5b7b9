import numpy as np
from tessera.plans.retrieval import approximate_vector_search


def _vectors(spark, n=300, d=8, seed=0):
    rng = np.random.default_rng(seed)
    m = rng.normal(size=(n, d)).astype(np.float32)
    m[5] = m[4]  # an exact tie
    rows = [(i, [float(x) for x in m[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), m.astype(np.float64)


def _brute(m, k):
    s = m @ m.T
    out = {}
    for q in range(len(m)):
        order = sorted(range(len(m)), key=lambda c: (-s[q, c], c))[:k]
        out[q] = order
    return out


def test_approximate_search_recall(spark):
    df, m = _vectors(spark, n=400, d=6, seed=5)
    got = approximate_vector_search(df, k=5, seed=2).collect()
    want = _brute(m, 5)
    hits = {}
    for r in got:
        hits.setdefault(r.query_id, set()).add(r.vec_id)
        assert abs(r.score - float(m[r.query_id] @ m[r.vec_id])) < 1e-6
    assert all(len(v) == 5 for v in hits.values()) and len(hits) == 400
    recall = np.mean([len(hits[q] & set(want[q])) / 5 for q in want])
    assert recall >= 0.9
