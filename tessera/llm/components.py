"""Connected components of links: within one task here, over whole tables in ``operators.components``."""

from __future__ import annotations

import numpy as np

from tessera.operators.components import components, stored

__all__ = ["components", "smallest_reachable", "stored"]


def smallest_reachable(ids: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``ids``, the smallest one that linked index ``pairs`` lead to.

    Links from every id to that one connect a task's rows as all its pairs would, with a row each.
    """
    values, place = np.unique(ids, return_inverse=True)
    smallest = place.copy()
    first = np.zeros(len(values), dtype=np.int64)
    first[place] = np.arange(len(ids))
    while True:
        before = smallest.copy()
        for a, b in pairs:
            np.minimum.at(smallest, a, smallest[b])
            np.minimum.at(smallest, b, smallest[a])
        smallest = smallest[first[smallest]]
        if (smallest == before).all():
            return values[smallest]
