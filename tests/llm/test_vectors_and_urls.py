"""Vector search, vector groups and url verdicts against brute force."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import top_k, urls, vector_groups

VECTORS = "vec_id bigint, embedding array<float>, label int, score string"


def _table(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8))
    x[50:120] = x[50] + rng.normal(size=(70, 8)) * 0.12  # near copies
    x[120:140] = x[120]  # exact copies
    rows = [(i, v.tolist(), int(i % 2), "x") for i, v in enumerate(x)]
    odd = [None, [], [None] * 8, [0.0] * 8, [float("nan")] * 8, [float("inf")] * 8]
    return spark.createDataFrame(rows + [(1000 + i, v, 1, None) for i, v in enumerate(odd)] + [(2000, rows[120][1], None, None)], VECTORS)


def test_top_k_matches_brute_force(spark):
    table = _table(spark)
    vectors = table.select(F.col("vec_id").alias("id"), top_k.fixed_point(F.col("embedding")).alias("vector"))
    found = top_k.top_k(vectors.where("id % 10 = 0"), vectors, 5).orderBy("query_id", "rank").collect()
    whole = {r.id: np.array(r.vector) for r in vectors.where("size(vector) = 8").collect()}
    want = []
    for q in sorted(i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == want


def test_vector_groups_match_brute_force(spark):
    table = _table(spark)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups.vector_groups(table).collect()}
    rows = table.collect()
    usable = [r for r in rows if r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    unit = np.array([r.embedding for r in usable], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r.label for r in usable])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    group = np.array([r.vec_id for r in usable])
    while (new := np.where(linked, group, 10 ** 6).min(axis=1)).tolist() != group.tolist():
        group = new
    want = {r.vec_id: (0, r.vec_id) for r in rows}
    want |= {r.vec_id: (int(n) - 1, int(g)) for r, n, g in zip(usable, linked.sum(axis=1), group)}
    assert found == want


def test_rounded_products_stay_within_their_bounds():
    x = np.random.default_rng(0).normal(size=(200, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    pairs = {(i, j) for a, b in vector_groups.linked_pairs(x, x, 0.5) for i, j in zip(a.tolist(), b.tolist())}
    assert pairs == set(zip(*(v.tolist() for v in np.nonzero(x @ x.T >= 0.5))))


def test_urls(spark):
    pages = spark.createDataFrame([
        (1, "HTTPS://WWW.Example.com/en/a?x=/b"), (2, "http://blog.example.com/en/"), (3, "http://a.net/es/1#top"), (4, "http://notexample.com/en/"),
        (5, None), (6, "no scheme"), (7, "http://x.com?y"), (8, "http://a.org/de/\nb")], "page_id bigint, url string")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    rows = {r.page_id: r for r in urls.judge(pages, rules).collect()}
    assert tuple(rows[1])[1:] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert (rows[2].rule, rows[2].verdict, rows[3].rule, rows[4].rule) == ("example.com/en/", "block", "net/es/", "com/")
    assert (rows[5].host, rows[5].path, rows[6].host, rows[7].rule, rows[8].path) == ("", "", "", None, "/de/\nb")
    assert all(r.verdict in ("allow", "block") for r in rows.values())


def test_repeated_urls_count_once_in_the_sample(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(urls, "train", lambda rows: learnt.extend(rows.collect()) or np.zeros(urls.BUCKETS + 1))
    pages = spark.createDataFrame([(i, f"http://a.example/{i % 5}") for i in range(100)], "page_id bigint, url string")
    urls.judge(pages, [("block", "a.example/")], sample=5)
    assert {r["path"] for r in learnt} == {"/", "/0", "/1", "/2", "/3", "/4"}
