"""Importance resampling against a plain Python version, on small invented texts."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from tessera.llm import importance

ROWS = "doc_id bigint, text string, words string, score string"


def _runs(text, longest):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [" ".join(words[i: i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _expected(rows, target, percent, longest, buckets, least):
    counts = []
    for texts in ([r[1] for r in rows], target):
        counts.append(Counter(crc32(f.encode()) % buckets for t in texts for f in _runs(t, longest)[1]))
    s, t = counts
    gain = [floor(1000 * log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out, able = [], []
    for doc_id, text, *_ in rows:
        words, runs = _runs(text, longest)
        weight = sum(gain[crc32(f.encode()) % buckets] for f in runs)
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(runs), weight, score, None])
        if words >= least and doc_id is not None:
            able.append(out[-1])
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[: len(able) * percent // 100], 1):
        row[4] = rank
    return Counter(map(tuple, out))


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (3, 100)])
def test_draw_matches_a_plain_version(spark, longest, buckets):
    rng = random.Random(8)
    words = ["ash", "Birch", "élan", "日本", "a1", "x" * 300, "elm", "FIR", "İ", "K"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "  ", "-", "\n", "\x85", "\x00", "_", "."]) for _ in range(rng.randint(0, 60)))
             for _ in range(150)]
    rows = [(i, t, "clash", None) for i, t in enumerate([None, "", " ", "...", "one", "word " * 50_000, *texts])]
    rows += [(None, texts[0], None, None), (3, texts[1], None, None), (3, texts[1], None, None)]
    target = texts[:9] + [None, ""]
    found = importance.resample(spark.createDataFrame(rows, ROWS), spark.createDataFrame([(t,) for t in target], "text string"),
                                percent=30, longest=longest, buckets=buckets)
    assert Counter(map(tuple, found.collect())) == _expected(rows, target, 30, longest, buckets, 20)


def test_empty_tables(spark):
    none = spark.createDataFrame([], ROWS)
    some = spark.createDataFrame([(1, "word " * 30, "", "")], ROWS)
    assert importance.resample(none, none).count() == 0
    assert importance.resample(some, none, percent=100).first()["rank"] == 1
