"""A hidden Markov language model over whole words.

Word counts over all training texts give each word a base probability. Words fall into classes by
their last letters, and hidden states, trained by Baum-Welch, say which classes tend to follow each
other. A word's probability in a state is that of its class there, times its share of the class, so
the model is a proper distribution over the training words and one slot for all others, which every
state gives its base probability. Scaled forward recursion yields the exact probability of a text.

Texts are read once: each task numbers its own words, batch by batch, and stores texts as numbers.
Word counts are added up by a shuffle of one row per batch and distinct word, and come back to their
batch with the corpus count beside each number. No task ever holds the corpus vocabulary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import stored

STATES = 8
CLASSES = 2048  # the last one is the end of a text
END = CLASSES - 1
SEGMENT = 128
ROUNDS = 8
BATCH_TOKENS = 4_000_000
WORDS_PER_ROW = 10_000
ENCODED = ("batch bigint, doc_id bigint, held_out boolean, codes binary, classes binary, "
           "first int, words array<binary>, counts array<int>, word_classes array<int>")
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


class _Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def encoded(docs: DataFrame, held_out: Column) -> DataFrame:
    """Texts as word numbers and classes, and each batch's words with their counts in training texts."""

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch_id = TaskContext.get().partitionId() << 32
        numbers, classes, counts, tokens = _Numbers(), np.empty(0, dtype=np.uint16), np.zeros(0, dtype=np.int64), 0

        def vocabulary() -> Iterator[pd.DataFrame]:
            words = list(numbers)
            for at in range(0, len(words), WORDS_PER_ROW):
                some = slice(at, at + WORDS_PER_ROW)
                yield pd.DataFrame({"batch": [batch_id], "doc_id": pd.array([None], dtype="Int64"), "held_out": [None],
                                    "codes": [None], "classes": [None], "first": pd.array([at], dtype="Int32"), "words": [words[some]],
                                    "counts": [counts[some].astype(np.int32)], "word_classes": [classes[some].astype(np.int32)]})

        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at: at + 500]
                codes = []
                known = len(numbers)
                for text in some["text"]:
                    words = (text or b"").lower().split()
                    codes.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words)))
                new = list(numbers)[known:] if len(numbers) > known else []
                classes = np.append(classes, np.array([zlib.crc32(w[-3:]) % END for w in new], dtype=np.uint16))
                learnt = [c for c, held in zip(codes, some["held_out"]) if not held]
                counts = np.append(counts, np.zeros(len(new), dtype=np.int64))
                if learnt:
                    counts += np.bincount(np.concatenate(learnt), minlength=len(numbers))
                tokens += sum(map(len, codes))
                yield pd.DataFrame({"batch": batch_id, "doc_id": some["doc_id"].astype("Int64").array, "held_out": some["held_out"].array,
                                    "codes": [c.tobytes() for c in codes], "classes": [classes[c].tobytes() for c in codes],
                                    "first": pd.array([None] * len(some), dtype="Int32"), "words": None, "counts": None, "word_classes": None})
                if tokens >= BATCH_TOKENS:
                    yield from vocabulary()
                    batch_id += 1
                    numbers, classes, counts, tokens = _Numbers(), classes[:0], counts[:0], 0
        yield from vocabulary()

    return (docs.select(F.col("doc_id").cast("bigint"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col("text").cast("string").cast("binary").alias("text")).mapInPandas(made, ENCODED))


class HiddenMarkov:
    """``ratios[class, state]``: how much likelier a class is in a state than in the corpus."""

    def __init__(self, shares: np.ndarray):
        """``shares``: each class's base probability."""
        random = np.random.default_rng(3)
        self.shares = shares
        self.start = np.full(STATES, 1 / STATES)
        self.moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        emissions = shares[:, None] * np.exp(random.normal(0, 0.5, (CLASSES, STATES)))
        self._set(emissions)

    def _set(self, emissions: np.ndarray) -> None:
        emissions = emissions / emissions.sum(axis=0) * self.shares.sum()
        self.ratios = np.ones((CLASSES + 1, STATES))  # one more row for words outside the vocabulary
        seen = self.shares > 0
        self.ratios[:-1][seen] = emissions[seen] / self.shares[seen, None]

    def expected(self, segments: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions (Baum-Welch) over equally long class sequences.

        ``segments`` is padded with ``CLASSES``; ``first`` marks those that begin a text.
        """
        steps = np.ascontiguousarray(segments.T, dtype=np.int64)
        length, n = steps.shape
        ratios, onward = np.ascontiguousarray(self.ratios.T), np.ascontiguousarray(self.moves.T)
        likely, alphas, scales = np.empty((length, STATES, n)), np.empty((length, STATES, n)), np.empty((length, n))
        state = np.where(first, self.start[:, None], 1 / STATES)
        for t in range(length):
            likely[t] = ratios.take(steps[t], axis=1)
            state = (state if t == 0 else onward @ state) * likely[t]
            scales[t] = state.sum(axis=0)
            state /= scales[t]
            alphas[t] = state
        moves, beta = np.zeros((STATES, STATES)), np.ones((STATES, n))
        for t in range(length - 1, 0, -1):
            alphas[t] *= beta  # now the posterior of the states at t
            ahead = beta * likely[t]
            ahead /= scales[t]
            moves += alphas[t - 1] @ (ahead * (steps[t] < CLASSES)).T
            beta = self.moves @ ahead
        alphas[0] *= beta
        flat = steps.ravel()
        emitted = np.column_stack([np.bincount(flat, alphas[:, s].ravel(), CLASSES + 1)[:CLASSES] for s in range(STATES)])
        return alphas[0][:, first].sum(axis=1), moves * self.moves, emitted

    def update(self, start: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> None:
        self.start = (start + 0.1) / (start + 0.1).sum()
        moves = moves + 0.1 + np.eye(STATES)
        self.moves = moves / moves.sum(axis=1, keepdims=True)
        self._set(emitted + 20 * self.shares[:, None])

    def log10_gains(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of how much likelier each class sequence is than by its classes' shares alone."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")  # so that the texts still running are the first rows
        flat = np.concatenate([texts[i] for i in order])
        at = np.concatenate([[0], np.cumsum(lengths[order])[:-1]])
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
        state, gains = np.tile(self.start, (len(texts), 1)), np.zeros(len(texts))
        for t, n in enumerate(running):
            step = (state[:n] if t == 0 else state[:n] @ self.moves) * self.ratios[flat[at[:n] + t]]
            scale = step.sum(axis=1)
            gains[:n] += np.log10(scale)
            state[:n] = step / scale[:, None]
        out = np.empty(len(texts))
        out[order] = gains
        return out


def _segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' classes, each with its end, cut into rows of ``SEGMENT``."""
    rows, first = [], []
    for text in texts:
        classes = np.append(np.frombuffer(text, dtype=np.uint16), np.uint16(END))
        padded = np.full(-(-len(classes) // SEGMENT) * SEGMENT, CLASSES, dtype=np.uint16)
        padded[: len(classes)] = classes
        rows.append(padded.reshape(-1, SEGMENT))
        first += [True] + [False] * (len(rows[-1]) - 1)
    return np.concatenate(rows), np.array(first)


def train(texts: DataFrame, shares: np.ndarray) -> HiddenMarkov:
    """Baum-Welch: each round adds up the expected counts of all training texts."""
    model = HiddenMarkov(shares)
    learnt = texts.where("codes is not null and not held_out").select("classes")
    for _ in range(ROUNDS):

        def counted(batches: Iterator[pd.DataFrame], model: HiddenMarkov = model) -> Iterator[pd.DataFrame]:
            totals = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))]
            for batch in batches:
                segments, first = _segments(batch["classes"].tolist())
                for at in range(0, len(segments), 1_000):
                    some = slice(at, at + 1_000)
                    for total, more in zip(totals, model.expected(segments[some], first[some])):
                        total += more
            yield pd.DataFrame({"row": np.arange(1 + STATES + CLASSES), "counts": list(np.vstack(totals))})

        sums = (learnt.mapInPandas(counted, "row int, counts array<double>").groupBy("row")
                .agg(*[F.sum(F.col("counts")[s]).alias(f"s{s}") for s in range(STATES)])
                .orderBy("row").toPandas())  # one row per state and class
        if len(sums):
            found = sums.drop(columns="row").to_numpy()
            if found.any():
                model.update(found[0], found[1: 1 + STATES], found[1 + STATES:])
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``), learning from rows where ``held_out`` is not true.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word counts with one added) and
    ``score`` (log10 probability by the model). A null or empty text is its end alone. Repeated rows
    count each time; other columns are ignored; an empty table gives no rows.
    """
    texts = stored(encoded(docs, held_out), "encoded-texts")
    words = (texts.where("words is not null")
             .select("batch", "first", F.posexplode(F.arrays_zip("words", "counts", "word_classes")).alias("place", "w"))
             .select("batch", (F.col("first") + F.col("place")).alias("code"), F.col("w.words").alias("word"),
                     F.col("w.counts").alias("n"), F.col("w.word_classes").alias("class")))
    by_word = Window.partitionBy("word").orderBy("batch")
    everywhere = by_word.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = stored(words.select("batch", "code", "class", F.sum("n").over(everywhere).alias("c"),
                                 (F.row_number().over(by_word) == 1).alias("once")), "word-counts")
    per_class = counts.where("once and c > 0").groupBy("class").agg(F.sum("c").alias("c"), F.count("*").alias("v")).toPandas()
    ends = texts.where("codes is not null and not held_out").count()
    total = int(per_class["c"].sum()) + ends
    vocabulary = int(per_class["v"].sum()) + (ends > 0)
    mass = total + vocabulary + 1
    shares = np.zeros(CLASSES)
    shares[per_class["class"].to_numpy(dtype=int)] = (per_class["c"] + per_class["v"]).to_numpy(dtype=float) / mass
    shares[END] = (ends + 1) / mass if ends else 0
    model = train(texts, shares)

    def scored(some: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        c = np.zeros(len(known), dtype=np.int64)
        c[known["code"].to_numpy()] = known["c"].to_numpy()
        logs = np.log10((c + 1) / mass)
        end = np.array([END if ends else CLASSES], dtype=np.int64)
        base, seen, sequences = [], [], []
        for codes, classes in zip(some["codes"], some["classes"]):
            codes = np.frombuffer(codes, dtype=np.int32)
            found = c[codes] > 0
            base.append(logs[codes].sum() + np.log10((ends + 1) / mass))
            seen.append(int(found.sum()) + (ends > 0))
            sequences.append(np.append(np.where(found, np.frombuffer(classes, dtype=np.uint16), CLASSES), end))
        gains = model.log10_gains(sequences) if len(some) else np.empty(0)
        return pd.DataFrame({"doc_id": some["doc_id"].astype("Int64"), "held_out": some["held_out"], "n_tokens": [len(s) for s in sequences],
                             "n_known": seen, "base_score": base, "score": np.array(base) + gains})

    rows = texts.where("codes is not null").select("batch", "doc_id", "held_out", "codes", "classes")
    scores = (rows.groupBy("batch").cogroup(counts.select("batch", "code", "c").groupBy("batch")).applyInPandas(scored, SCORES))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")
