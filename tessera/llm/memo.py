"""A bounded per-task cache for values that depend on one word only."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[word]`` computes ``make(word)`` once and keeps it.

    Natural text repeats most of its words, so work per word is done per *distinct* word. The
    cache starts afresh when it holds ``limit`` words, so its memory does not grow with the input.
    """

    def __init__(self, make: Callable, limit: int = 600_000):
        super().__init__()
        self._make = make
        self._limit = limit

    def __missing__(self, word):
        if len(self) >= self._limit:
            self.clear()
        value = self[word] = self._make(word)
        return value
