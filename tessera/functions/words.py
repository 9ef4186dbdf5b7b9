"""Word-by-word differences between two texts, along a longest common subsequence."""

from __future__ import annotations

from collections import defaultdict
from math import isqrt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CHANGES = ("words_before int, words_after int, words_kept int, "
           "changes array<struct<position: int, removed: array<string>, added: array<string>>>")


def _kept_pairs(old: list[str], new: list[str]) -> list[tuple[int, int]]:
    """Index pairs of a longest common subsequence, last one first.

    Bit-parallel (Hyyrö, 2004): the row of a new word is one whole number, whose bit i is 0 where old word i
    makes the longest subsequence with the new words so far one longer. A row follows from the one
    before in a few operations on whole numbers. Only every so many rows are kept; the others are
    made again, block by block, on the way back.
    """
    where: dict[str, int] = defaultdict(int)
    for i, word in enumerate(old):
        where[word] |= 1 << i
    full = (1 << len(old)) - 1

    def rows(first: int, stop: int, row: int) -> list[int]:
        made = [row]
        for word in new[first:stop]:
            same = row & where.get(word, 0)
            row = ((row + same) | (row - same)) & full
            made.append(row)
        return made

    block = isqrt(len(new)) + 1
    kept = [full]  # the rows before new words 0, block, 2 * block, ...
    for first in range(0, len(new), block):
        kept.append(rows(first, min(first + block, len(new)), kept[-1])[-1])
    pairs, i, j = [], len(old), len(new)
    while i and j:
        first = (j - 1) // block * block
        made = rows(first, j, kept[first // block])  # made[k] is the row before new word first + k
        while i and j > first:
            if made[j - first] >> (i - 1) & 1:
                i -= 1  # the old word adds nothing here
            elif made[j - first - 1] >> (i - 1) & 1:
                i, j = i - 1, j - 1
                pairs.append((i, j))
            else:
                j -= 1  # it did so before this new word, too
    return pairs


def compare_words(before: str, after: str) -> tuple[int, int, int, list[dict]]:
    """Numbers of old, new and kept words, and what to replace at which place to turn one text into the other."""
    old, new = before.split(" ") if before else [], after.split(" ") if after else []
    start, ends = 0, (len(old), len(new))
    while start < min(ends) and old[start] == new[start]:
        start += 1
    same = 0
    while same < min(ends) - start and old[-1 - same] == new[-1 - same]:
        same += 1
    pairs = _kept_pairs(old[start: ends[0] - same], new[start: ends[1] - same])
    changes, i, j = [], start, start
    for next_i, next_j in [*((start + a, start + b) for a, b in reversed(pairs)), (ends[0] - same, ends[1] - same)]:
        if next_i > i or next_j > j:
            changes.append({"position": i, "removed": old[i:next_i], "added": new[j:next_j]})
        i, j = next_i + 1, next_j + 1
    return len(old), len(new), start + same + len(pairs), changes


def word_changes(before: Column, after: Column) -> Column:
    """``words_before, words_after, words_kept, changes`` between two texts of words one space apart; NULL is empty."""

    @F.pandas_udf(CHANGES)
    def compared(before: pd.Series, after: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([compare_words(a or "", b or "") for a, b in zip(before, after)],
                            columns=["words_before", "words_after", "words_kept", "changes"])

    return compared(before, after)
