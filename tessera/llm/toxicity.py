"""Toxicity scores that see through disguised spelling.

A noisy channel turns letters into look-alikes ("1d10t"), repeats them ("idiooot") or sets them
apart ("i d i o t", "i.d.i.o.t"). Words with a doubled letter, a digit or a symbol are read as a
lattice: each character stands for itself, for a letter it resembles, or for nothing. Viterbi
decoding finds the likeliest letters under a character trigram model counted over the whole corpus,
and the restored word is scored as well as the written one. A word's evidence is the strongest
log-odds among its spelling and its first letters; a logistic regression turns a document's
strongest words into a probability.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import sigmoid
from tessera.llm.memo import Memo
from tessera.session import materialize, work_dir

#: Letters that a character may stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
LOOK_ALIKE, DROPPED_LOOK_ALIKE, DROPPED_REPEAT, DROPPED_OTHER = 1.0, 8.0, 0.5, 0.2  # channel costs
UNKNOWN = 3.0  # cost of a word that is not among the known ones, besides its letters
KNOWN_WORDS = 100_000
LONGEST = 40  # characters of one spaced-out word
KEPT = 256  # letters that a reading holds itself before it hands them on to its chain
LETTERS = 27  # the boundary, then a to z
PREFIXES = (4, 5, 6)
BUCKETS = 1 << 18
PRIOR_ROWS = 2.0
_DISGUISED = re.compile(r"(.)\1|[\W\d_]")


def _folded_codes() -> np.ndarray:
    """Code of each Latin-1 character: its base letter, or 0 for anything else."""
    base = [unicodedata.normalize("NFD", chr(i))[0].lower() for i in range(256)]
    return np.array([ord(c) - 96 if "a" <= c <= "z" else 0 for c in base])


def letter_model(docs: DataFrame) -> np.ndarray:
    """``-log P(letter | the two before)`` as a 27 x 27 x 27 array, counted over every text."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, total = _folded_codes(), np.zeros(LETTERS ** 3, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                raw = np.frombuffer(f" {text or ''} ".encode("latin-1", "replace"), dtype=np.uint8)
                c = codes[raw]
                total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"letters": seen, "n": total[seen]})

    found = (docs.select("text").mapInPandas(counted, "letters int, n bigint")
             .groupBy("letters").agg(F.sum("n").alias("n")).toPandas())  # at most 27^3 rows
    counts = np.zeros(LETTERS ** 3)
    counts[found["letters"].to_numpy(dtype=int)] = found["n"].to_numpy(dtype=float)
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    pairs = counts.sum(axis=0) + 1
    backed = pairs / pairs.sum(axis=1, keepdims=True)
    return -np.log((counts + 5 * backed) / (counts.sum(axis=2, keepdims=True) + 5))


#: What a repeated letter may stand for besides itself.
_REPEATED = (("", 0, DROPPED_REPEAT),)


@cache
def _choices(char: str) -> tuple[str, tuple[tuple[str, int, float], ...]]:
    """A character's base letter, if it has one, and what it may stand for: a letter or nothing, its code and its cost."""
    letter = unicodedata.normalize("NFD", char)[0]
    if "a" <= letter <= "z":
        return letter, ((letter, ord(letter) - 96, 0.0),)
    if char in LOOKS_LIKE:
        return "", (*((x, ord(x) - 96, LOOK_ALIKE) for x in LOOKS_LIKE[char]), ("", 0, DROPPED_LOOK_ALIKE))
    return "", (("", 0, DROPPED_OTHER),)


def _lattice(text: str, model: np.ndarray | list) -> Iterator[dict]:
    """After each character, the best reading so far for each pair of last letters: its cost, last letters and chain.

    Readings share the chain of what they read earlier, so a step takes the same time at any length.
    """
    paths: dict = {(0, 0): (0.0, "", None)}
    before = ""
    for at, char in enumerate(text.lower(), 1):
        letter, choices = _choices(char)
        if letter and letter == before:
            choices += _REPEATED
        before = letter
        if len(paths) == len(choices) == 1 and letter:  # most letters of most words have one reading
            ((a, b), (cost, read, chain)), = paths.items()
            code = choices[0][1]
            paths = {(b, code): (cost + model[a][b][code], read + letter, chain)}
        else:
            reached: dict = {}
            for (a, b), (cost, read, chain) in paths.items():
                costs = model[a][b]
                for x, code, noise in choices:
                    if x:
                        state, total = (b, code), cost + noise + costs[code]
                    else:
                        state, total = (a, b), cost + noise
                    if state not in reached or total < reached[state][0]:
                        reached[state] = (total, read + x, chain)
            paths = reached
        if at % KEPT == 0:
            paths = {state: (cost, "", (read, chain)) for state, (cost, read, chain) in paths.items()}
        yield paths


def _best(paths: dict, model: np.ndarray | list) -> tuple[float, str]:
    """The likeliest reading when the word ends here, with its cost."""
    if len(paths) == 1:
        ((a, b), (cost, read, chain)), = paths.items()
        cost += model[a][b][0]
    else:
        cost, read, chain = min(((cost + model[a][b][0], read, chain) for (a, b), (cost, read, chain) in paths.items()),
                                key=lambda path: path[:2])
    parts = [read]
    while chain:
        part, chain = chain
        parts.append(part)
    return cost, "".join(reversed(parts))


def restore(text: str, model: np.ndarray | list) -> str:
    """The likeliest plain letters behind ``text`` (Viterbi over its character lattice)."""
    paths: dict = {(0, 0): (0.0, "", None)}
    for paths in _lattice(text, model):
        pass
    return _best(paths, model)[1]


def word_costs(texts: DataFrame) -> dict[str, float]:
    """``-log P(word)`` of the most frequent words of ``texts``, which tell where spaced-out words end."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]+"), F.lit(0))).alias("word"))
    found = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(KNOWN_WORDS).toPandas()
    return dict(zip(found["word"], (-np.log(found["count"] / found["count"].sum())).tolist()))


def restore_words(run: str, model: np.ndarray | list, words: dict[str, float]) -> list[str]:
    """The likeliest words behind a run of characters that stood apart; a word may end after any of them."""
    reached = [(0.0, 0, "")] + [(np.inf, 0, "")] * len(run)  # cost up to each place, and its last word
    for start in range(len(run)):
        for end, paths in enumerate(_lattice(run[start: start + LONGEST], model), start + 1):
            cost, word = _best(paths, model)
            word = min(word, run[start:end], key=lambda w: words.get(w, np.inf))  # as written, if that is the better known
            cost = reached[start][0] + words.get(word, cost + UNKNOWN)
            if cost < reached[end][0]:
                reached[end] = (cost, start, word)
    found, end = [], len(run)
    while end:
        _, end, word = reached[end]
        found.append(word)
    return [word for word in reversed(found) if word]


def _spellings(word: str) -> tuple[int, ...]:
    """Feature buckets of a word: its whole spelling and its first letters."""
    coded = word.encode()
    return (zlib.crc32(coded) % BUCKETS, *(zlib.crc32(word[:n].encode(), n) % BUCKETS for n in PREFIXES))


class Reader:
    """Turns texts into one value per word, with ``value(buckets)`` computed once per distinct word."""

    def __init__(self, letters: np.ndarray, words: dict[str, float], value: Callable[[tuple[int, ...]], object]):
        self._letters, self._value = letters.tolist(), value  # lists give single numbers faster
        self._words = Memo(self._word)
        self._runs = Memo(lambda run: [value(_spellings(word)) for word in restore_words(run, self._letters, words)])

    def _word(self, word: str):
        """Value of one word as written and, if it looks disguised, as restored; None for one character."""
        if len(word) == 1:
            return None
        core = word.strip(".,;:!?\"'()")
        buckets = _spellings(core)
        for written in {core, word.strip(".,;:?\"')")}:  # "!" and "(" at an end may be letters as well
            if _DISGUISED.search(written):
                buckets += _spellings(restore(written, self._letters))
        return self._value(buckets)

    def read(self, text: str | None) -> list:
        """Values of the text's words. Three or more single characters in a row are read as spaced-out words."""
        words = (text or "").lower().split()
        values = list(map(self._words.__getitem__, words))
        if None not in values:
            return values
        out, run = [], []
        for word, value in zip([*words, ""], [*values, 0]):
            if value is None:
                run.append(word)
                continue
            if len(run) > 2:
                out += self._runs["".join(run)]
            run = []
            out.append(value)
        return out[:-1]


def _summary(strengths: np.ndarray) -> np.ndarray:
    """A document's three strongest words, and how many are strong and very strong."""
    top = np.zeros(3)
    if len(strengths):
        best = np.sort(np.partition(strengths, -3)[-3:] if len(strengths) > 3 else strengths)[::-1]
        top[: len(best)] = best
    return np.append(top, np.log1p([(strengths > 3).sum(), (strengths > 5).sum()]))


def _log_odds(toxic: np.ndarray, clean: np.ndarray, rate: float) -> np.ndarray:
    """How much a feature seen in so many toxic and clean documents shifts the log-odds of ``rate``."""
    share = (toxic + PRIOR_ROWS * rate) / (toxic + clean + PRIOR_ROWS)
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share)) - np.log(rate / (1 - rate))


def strongest(letters: np.ndarray, words: dict[str, float], odds: np.ndarray) -> Reader:
    """A reader that gives each word its strongest log-odds."""
    of = odds.tolist().__getitem__
    return Reader(letters, words, lambda buckets: max(map(of, buckets)))


class ToxicityModel:
    """``score(text)`` is the probability, from 0 to 1, that a text is toxic."""

    def __init__(self, letters: np.ndarray, words: dict[str, float], odds: np.ndarray, weights: np.ndarray | None, base_rate: float):
        self._letters, self._words, self._odds, self._weights, self._base_rate = letters, words, odds, weights, base_rate

    def score(self, text: Column) -> Column:
        letters, words, odds, weights, base_rate = self._letters, self._words, self._odds, self._weights, self._base_rate

        @F.pandas_udf("double")
        def _score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            reader = strongest(letters, words, odds)
            for texts in batches:
                if weights is None:
                    yield pd.Series(base_rate, index=texts.index, dtype="float64")
                    continue
                rows = np.zeros((len(texts), len(weights) - 1))
                for i, text in enumerate(texts):
                    rows[i] = _summary(np.array(reader.read(text)))
                yield pd.Series(sigmoid(rows @ weights[:-1] + weights[-1]))

        # so that the optimizer does not copy the call into a filter and run it twice
        return _score.asNondeterministic()(text)


def train(docs: DataFrame, labelled: DataFrame) -> ToxicityModel:
    """Fit on all of ``labelled`` (``text``, ``label``), with letters and words counted over all of ``docs``.

    The labelled texts are stored together first: they are read twice, and a task that reads many texts
    meets fewer new words. A null text counts as empty. Without labels of both kinds every text scores the share of ones
    among the labels, or 0 without any.
    """
    letters, words = letter_model(docs), word_costs(docs)
    path = work_dir(docs.sparkSession, "labelled-texts")
    labelled.write.parquet(path)
    labelled = docs.sparkSession.read.parquet(path)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, total = Reader(letters, words, tuple), np.zeros((2, BUCKETS + 1), dtype=np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                total[label, list({BUCKETS}.union(*reader.read(text)))] += 1  # the last counts documents
        seen = np.flatnonzero(total.any(axis=0))
        yield pd.DataFrame({"feature": seen, "clean": total[0, seen], "toxic": total[1, seen]})

    found = (labelled.mapInPandas(counted, "feature int, clean bigint, toxic bigint").groupBy("feature")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())  # at most BUCKETS + 1 rows
    clean, toxic = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    clean[found["feature"].to_numpy(dtype=int)] = found["clean"].to_numpy(dtype=float)
    toxic[found["feature"].to_numpy(dtype=int)] = found["toxic"].to_numpy(dtype=float)
    n_clean, n_toxic = clean[BUCKETS], toxic[BUCKETS]
    if not n_clean or not n_toxic:
        return ToxicityModel(letters, words, np.zeros(BUCKETS), None, float(n_toxic > 0))
    rate = n_toxic / (n_clean + n_toxic)
    odds = _log_odds(toxic[:BUCKETS], clean[:BUCKETS], rate)
    # A training document must not vouch for its own words, so its own count is taken out.
    without = [_log_odds(toxic[:BUCKETS], np.maximum(clean[:BUCKETS] - 1, 0), rate),
               _log_odds(np.maximum(toxic[:BUCKETS] - 1, 0), clean[:BUCKETS], rate)]

    def summarised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        readers = [strongest(letters, words, odds) for odds in without]
        for batch in batches:
            rows = [_summary(np.array(readers[label].read(text)))
                    for text, label in zip(batch["text"], batch["label"])]
            yield pd.DataFrame({"label": batch["label"], "row": rows})

    rows = materialize(labelled.mapInPandas(summarised, "label int, row array<double>"))
    return ToxicityModel(letters, words, odds, _logistic(rows, n_clean + n_toxic), float(rate))


def _logistic(rows: DataFrame, n: float) -> np.ndarray:
    """Newton's method with a small penalty over the ``n`` stored ``rows``; the last weight is the constant.

    Each step sums slope and curvature per task, so only those few numbers reach the driver.
    """
    weights = np.zeros(len(_summary(np.zeros(0))) + 1)
    penalty = np.full(len(weights), 1e-2 * n ** 0.5)
    penalty[-1] = 1e-6

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slope, curve = np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
        for batch in batches:
            if len(batch):
                x = np.column_stack([np.array(batch["row"].tolist()), np.ones(len(batch))])
                p = sigmoid(x @ weights)
                slope += x.T @ (p - batch["label"].to_numpy())
                curve += (x * (p * (1 - p))[:, None]).T @ x
        yield pd.DataFrame({"slope": [slope], "curve": [curve.ravel()]})

    for _ in range(30):
        parts = rows.mapInPandas(summed, "slope array<double>, curve array<double>").collect()
        slope = np.sum([part["slope"] for part in parts], axis=0) + penalty * weights
        curve = np.sum([part["curve"] for part in parts], axis=0).reshape(len(weights), -1)
        step = np.linalg.solve(curve + np.diag(penalty + 1e-9), slope)
        weights = weights - step * min(1, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-7:
            break
    return weights
