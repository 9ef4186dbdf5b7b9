"""A text-quality classifier on random-indexing word vectors.

Every word belongs to a unit: plain words by a hash of their letters, words with digits, symbols or
capitals by their shape, and a word that repeats the one before it to a unit of its own. Random
indexing (Kanerva et al., 2000) gives each unit a sparse random index vector; a unit's context
vector sums the index vectors of its neighbours over the whole corpus, one partial sum per task. A
document is the mean of its words' index and context vectors. A two-layer network turns that into a
probability, and a temperature fitted on rows kept out of its training calibrates it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import sigmoid
from tessera.llm.memo import Memo

UNITS = 4096
WIDTH = 48
NONZEROS = 4
WINDOW = 2
_GAP, _REPEAT = 0, 1
_PLAIN_WORD = re.compile(r"[^\W\d_][^\W\d_A-Z]*")


def _unit(word: str) -> int:
    core = word.rstrip(".,;:?")
    if _PLAIN_WORD.fullmatch(core):
        name = core.lower()
    else:
        kinds = ("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
        name = " " + "".join(kind for kind, _ in groupby(kinds))
    return 2 + zlib.crc32(name.encode()) % (UNITS - 2)


def _units_of(text: str | None, memo: Memo) -> np.ndarray:
    words = (text or "").split()
    units = np.fromiter(map(memo.__getitem__, words), dtype=np.int64, count=len(words))
    if len(units) > 1:
        units[1:][units[1:] == units[:-1]] = _REPEAT
    return units


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few nonzero entries of each unit's random index vector."""
    random = np.random.default_rng(7)
    places = np.argsort(random.random((UNITS, WIDTH)), axis=1)[:, :NONZEROS]
    signs = random.choice([-1.0, 1.0], (UNITS, NONZEROS))
    signs[_GAP] = 0
    return places, signs


def _rows(matrix: np.ndarray) -> pd.Series:
    """One array per row; the type is named because a task without rows gives none to infer it from."""
    return pd.Series(list(matrix), dtype=object)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """``UNITS x WIDTH`` context vectors summed over every text of ``docs``."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, signs = index_vectors()
        memo, total = Memo(_unit), np.zeros(UNITS * WIDTH)
        gap = np.full(WINDOW, _GAP)
        for batch in batches:
            for at in range(0, len(batch), 500):
                texts = batch["text"].iloc[at: at + 500]
                units = np.concatenate([x for t in texts for x in (_units_of(t, memo), gap)])
                for away in range(1, WINDOW + 1):
                    for here, near in ((units[:-away], units[away:]), (units[away:], units[:-away])):
                        for k in range(NONZEROS):
                            total += np.bincount(here * WIDTH + places[near, k], signs[near, k], len(total))
        total = total.reshape(UNITS, WIDTH)
        seen = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"unit": seen, "context": _rows(total[seen])})

    parts = docs.select("text").mapInPandas(summed, "unit int, context array<double>")
    sums = parts.groupBy("unit").agg(*[F.sum(F.col("context")[i]).alias(f"c{i}") for i in range(WIDTH)])
    found = sums.toPandas()  # at most UNITS rows
    vectors = np.zeros((UNITS, WIDTH))
    vectors[found["unit"].to_numpy(dtype=int)] = found.drop(columns="unit").to_numpy()
    vectors[_GAP] = 0
    return vectors


def word_vectors(contexts: np.ndarray) -> np.ndarray:
    """Each unit's context vector at unit length, beside its index vector."""
    places, signs = index_vectors()
    own = np.zeros((UNITS, WIDTH))
    np.put_along_axis(own, places, signs, axis=1)
    length = np.linalg.norm(contexts, axis=1, keepdims=True)
    return np.hstack([contexts / np.where(length, length, 1), own]).astype(np.float32)


def document_vectors(texts: list, vectors: np.ndarray, memo: Memo) -> np.ndarray:
    """Mean word vector of each text, and the logarithm of its length; zeros for an empty text."""
    out = np.zeros((len(texts), vectors.shape[1] + 1), dtype=np.float32)
    for i, text in enumerate(texts):
        units = _units_of(text, memo)
        if len(units):
            counts = np.bincount(units, minlength=UNITS)
            used = np.flatnonzero(counts)
            out[i, :-1] = counts[used].astype(np.float32) @ vectors[used] / len(units)
            out[i, -1] = np.log1p(len(units)) / 10
    return out


class Network:
    """One hidden layer of rectified units, trained by Adam, with a fitted temperature."""

    def __init__(self, hidden: int = 32, steps: int = 1500, decay: float = 1e-4):
        self._hidden, self._steps, self._decay = hidden, steps, decay

    def _logit(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self._weights
        return np.maximum((x - self._mean) / self._scale @ w1 + b1, 0) @ w2 + b2

    def fit(self, x: np.ndarray, y: np.ndarray) -> Network:
        random = np.random.default_rng(11)
        self._mean, self._scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        order = random.permutation(len(x))
        kept, rest = order[: len(x) // 5], order[len(x) // 5:]
        self._weights = [random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], self._hidden)),
                         np.zeros(self._hidden), random.normal(0, 0.1, self._hidden), np.zeros(1)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self._weights]
        z = (x - self._mean) / self._scale
        for step in range(1, self._steps + 1):
            some = rest[random.integers(0, len(rest), min(256, len(rest)))]
            w1, b1, w2, b2 = self._weights
            hidden = np.maximum(z[some] @ w1 + b1, 0)
            error = (sigmoid(hidden @ w2 + b2) - y[some]) / len(some)
            back = np.outer(error, w2) * (hidden > 0)
            slopes = [z[some].T @ back + self._decay * w1, back.sum(axis=0),
                      hidden.T @ error + self._decay * w2, error.sum(keepdims=True)]
            for w, g, (m, v) in zip(self._weights, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        self.temperature = 1.0
        if len(kept) and len(set(y[kept])) == 2:
            logits = self._logit(x[kept])
            choices = np.geomspace(0.25, 8, 41)
            losses = [np.mean(np.logaddexp(0, -(2 * y[kept] - 1) * logits / t)) for t in choices]
            self.temperature = float(choices[int(np.argmin(losses))])
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self._logit(x) / self.temperature)


class QualityModel:
    """``score(text)`` is the probability, from 0 to 1, that the label of a text is 1."""

    def __init__(self, vectors: np.ndarray, network: Network | None, base_rate: float):
        self._vectors, self._network, self._base_rate = vectors, network, base_rate

    def score(self, text: Column) -> Column:
        vectors, network, base_rate = self._vectors, self._network, self._base_rate

        @F.pandas_udf("double")
        def _score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            memo = Memo(_unit)
            for texts in batches:
                if network is None:
                    yield pd.Series(base_rate, index=texts.index, dtype="float64")
                else:
                    yield pd.Series(network.predict(document_vectors(texts.tolist(), vectors, memo)))

        # so that the optimizer does not copy the call into a filter and run it twice
        return _score.asNondeterministic()(text)


def train(docs: DataFrame, labelled: DataFrame) -> QualityModel:
    """Fit on ``labelled`` (``text``, ``label``: a bounded sample) with word vectors from all of ``docs``.

    A null text counts as empty. Without labels of both kinds every text scores the share of ones
    among the labels, or 0.5 without any.
    """
    vectors = word_vectors(context_vectors(docs))

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = Memo(_unit)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"].array,
                                "vector": _rows(document_vectors(batch["text"].tolist(), vectors, memo))})

    sample = labelled.mapInPandas(pooled, "label int, vector array<float>").toPandas()
    y = sample["label"].to_numpy(dtype=float)
    if len(set(y)) < 2:
        return QualityModel(vectors, None, float(y.mean()) if len(y) else 0.5)
    x = np.array(sample["vector"].tolist(), dtype=np.float64)
    order = np.lexsort(np.column_stack([x, y]).T[::-1])  # rows may arrive in any order
    return QualityModel(vectors, Network().fit(x[order], y[order]), float(y.mean()))
