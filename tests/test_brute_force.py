"""Jobs without reference SQL checked against plain-Python versions over the sf0.01 tables."""

import hashlib
import json
import os

import numpy as np
import pandas as pd
import regex

from tessera.functions.split import split_text_py
from tessera.plans import retrieval

TOKEN = regex.compile(r"[\p{L}\p{Nd}]+")


def _tokens(text):
    return TOKEN.findall(text.lower()) if isinstance(text, str) else []


def _embed(text, dim=256):
    v = np.zeros(dim)
    for t in _tokens(text):
        v[int.from_bytes(hashlib.md5(t.encode("utf-8")).digest()[:4], "big") % dim] += 1
    n = np.linalg.norm(v)
    return (v / n).astype(np.float32) if n else v.astype(np.float32)


def test_corpus_similarity_search(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = pd.read_parquet(f"{folder}/documents.parquet")
    bench = pd.read_parquet(f"{folder}/benchmark.parquet")
    chunks = [(d, i, c) for d, t in zip(docs.doc_id, docs.text) for i, c in enumerate(split_text_py(t))]
    C = np.stack([_embed(c) for _, _, c in chunks]).astype(np.float64)
    cn = np.linalg.norm(C, axis=1)
    want = {}
    for item, text in zip(bench.item_id, bench.text):
        q = _embed(text).astype(np.float64)
        qn = np.linalg.norm(q)
        if qn == 0:
            continue
        with np.errstate(invalid="ignore", divide="ignore"):
            s = np.round(C @ q / (cn * qn), 6)
        order = sorted((i for i in range(len(chunks)) if cn[i] > 0),
                       key=lambda i: (-s[i], chunks[i][0], chunks[i][1]))[:5]
        want[item] = [(chunks[i][0], str(chunks[i][1]), float(s[i])) for i in order]
    got = {}
    for r in retrieval.corpus_similarity_search(spark, folder).collect():
        got.setdefault(r.item_id, []).append((r.rank, r.parent_id, r.chunk_index, r.score))
    assert set(got) == set(want)
    for item, hits in got.items():
        hits = [h[1:] for h in sorted(hits)]
        assert [h[:2] for h in hits] == [w[:2] for w in want[item]], item
        assert np.allclose([h[2] for h in hits], [w[2] for w in want[item]], atol=2e-6)


def test_search_finds_the_source_document(spark, data_dir):
    """Held-out accuracy: every benchmark passage occurs in some document; count how often the
    top five chunks include one of those documents."""
    folder = os.path.join(data_dir, "sf0.01")
    docs = pd.read_parquet(f"{folder}/documents.parquet")
    bench = pd.read_parquet(f"{folder}/benchmark.parquet")
    truth = {i: set(docs.doc_id[docs.text.str.contains(t, regex=False, na=False)]) for i, t in zip(bench.item_id, bench.text)}

    def rate(rows):
        hits = {}
        for r in rows:
            hits.setdefault(r.item_id, set()).add(r.parent_id)
        return sum(1 for i in truth if truth[i] & hits.get(i, set())) / len(truth)

    hashed = rate(retrieval.corpus_similarity_search(spark, folder).collect())
    model = rate(retrieval.model_embedding_search(spark, folder).collect())
    assert hashed >= 0.3
    assert model >= hashed
