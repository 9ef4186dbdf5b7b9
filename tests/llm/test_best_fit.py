"""Whole-document packing: places, lower bounds, and dominance against exhaustive search."""

import os
import random
from functools import cache

import numpy as np
import pytest

from tessera.llm import best_fit
from tessera.llm.jobs import tokenizer_file


def _fewest(pieces, size):
    """The fewest sequences for a tuple of lengths, by trying every set for the longest piece."""

    @cache
    def fewest(left):
        if not left:
            return 0
        first, *others = left
        best = len(left)
        for chosen in range(1 << len(others)):
            inside = [w for i, w in enumerate(others) if chosen >> i & 1]
            if first + sum(inside) <= size:
                best = min(best, 1 + fewest(tuple(w for i, w in enumerate(others) if not chosen >> i & 1)))
        return best

    return fewest(tuple(sorted(pieces, reverse=True)))


def _pieces(counts):
    return [w for w, n in enumerate(counts) for _ in range(n)]


def test_fixed_sets_never_cost_a_sequence():
    rng = random.Random(6)
    fixed_some = 0
    for _ in range(300):
        size = rng.randint(6, 20)
        counts = np.bincount([rng.randint(1, size) for _ in range(rng.randint(0, 8))], minlength=size + 1)
        fixed, left = best_fit.reduce_by_dominance(counts, size)
        assert sum(n for n, _ in fixed) + _fewest(_pieces(left), size) == _fewest(_pieces(counts), size)
        fixed_some += len(fixed) > 0 and left.sum() > 0
        used = np.zeros_like(counts)
        for n, inside in best_fit.plan(counts, size):
            assert sum(w * k for w, k in inside) <= size
            for w, k in inside:
                used[w] += n * k
        assert (used == counts).all()
    assert fixed_some


@pytest.mark.parametrize("lengths", [(1, 60), (20, 64), (1, 8)])
def test_sequences_are_close_to_the_fewest_possible(lengths):
    counts = np.bincount(np.random.default_rng(1).integers(*lengths, 100_000), minlength=65)
    filled = best_fit.plan(counts, 64)
    above_half = counts[33:].sum()
    bound = max(-(-(counts @ np.arange(65)) // 64), above_half)
    assert sum(n for n, _ in filled) <= 1.02 * bound + 1
    assert len(filled) < 500  # the plan does not grow with the number of pieces


def test_every_piece_gets_its_own_place(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([3, 3, 3, rng.randint(1, 32)]), "x", 7) for i in range(3000)] + [(1, 3, "x", 7)] * 3
    rows += [(5000, None, None, None), (5001, 33, None, None)]
    table = spark.createDataFrame(rows, "given bigint, length int, part string, sequence_id int").repartition(5)
    found = best_fit.place(table, 32).toPandas()
    assert len(found) == len(rows) and set(found.columns) == {"given", "length", "part", "sequence_id", "offset"}
    assert found[found["given"] >= 5000]["offset"].isna().all()
    for _, own in found[found["given"] < 5000].sort_values("offset").groupby("sequence_id"):
        ends = own["length"].cumsum()
        assert (own["offset"] == ends - own["length"]).all() and ends.iloc[-1] <= 32
    assert best_fit.place(table.limit(0), 32).count() == 0


def test_only_long_documents_are_cut(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "short", "a b " * 100, "word " * 127, "word " * 5000, "x" * 40_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, ids int")
    pieces = best_fit.cut(docs, tokenizer_file("byte_bpe_50k.json"), size=128).toPandas()
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        want = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == want
        assert own["piece"].tolist() == list(range(-(-len(want) // 128)))
        assert (own["length"].iloc[1:] == 128).all() and own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
