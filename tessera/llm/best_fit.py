"""Pack whole documents into as few training sequences as possible: dominance reduction, then best fit.

How well pieces pack depends on their lengths alone, and there are no more lengths than a sequence
has places. So the plan is made for the *numbers of pieces of each length*, which fit on the driver
whatever the table holds, and Spark then gives every piece its place in the plan.

The plan follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing
problem". A set of up to three pieces is fixed for good if no other set with its longest piece can
ever do better: each alternative could be exchanged, piece by piece, for one of the set. What cannot
be decided this way goes, longest first, where it leaves the least room.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import stored
from tessera.llm.tokens import TextEncoder

_ID_BYTES = 4
#: Equal sequences: how many, and the (length, how often) of the pieces in each.
Filled = tuple[int, list[tuple[int, int]]]


def _dominating(longest: int, left: np.ndarray, size: int) -> tuple[int, ...] | None:
    """Lengths of a set with a piece of ``longest`` that no other such set can better, if there is one.

    ``left[w]`` is the number of pieces of length ``w``.
    """
    others = left.copy()
    others[longest] -= 1
    room = size - longest
    lengths = np.flatnonzero(others[: room + 1])
    if not len(lengths):
        return (longest,)
    a = int(lengths[-1])
    smallest = np.repeat(lengths[:2], np.minimum(others[lengths[:2]], 2))[:2]
    if a == room or len(smallest) < 2 or smallest.sum() > room:
        return longest, a  # it fills the sequence, or nothing else fits besides one piece
    smallest = np.repeat(lengths[:3], np.minimum(others[lengths[:3]], 3))[:3]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # at most two pieces fit besides the longest: pair each length s with the longest r >= s that still fits
    below = np.maximum.accumulate(np.where(others > 0, np.arange(len(others)), 0))  # the longest piece up to each length
    s = lengths[2 * lengths <= room]
    r = below[room - s]
    paired = (r > s) | ((r == s) & (others[s] > 1))
    s, r = s[paired], r[paired]
    if not len(s) or (r + s).max() <= a:
        return longest, a
    others[a] -= 1
    rest = np.flatnonzero(others[: room - a + 1])
    if len(rest) and (b := int(rest[-1])) and ((s <= b) | (r + s <= a)).all():
        return longest, a, b
    return None


def reduce_by_dominance(counts: np.ndarray, size: int) -> tuple[list[Filled], np.ndarray]:
    """Fix every set that dominates its alternatives; also returns the counts of what is left."""
    left, fixed = counts.copy(), []
    for longest in range(size, 0, -1):
        while left[longest] and (found := _dominating(longest, left, size)):
            needed = Counter(found)
            # taking pieces away leaves fewer alternatives, so the set stays best until one runs out
            times = min(int(left[w]) // n for w, n in needed.items())
            fixed.append((times, list(needed.items())))
            for w, n in needed.items():
                left[w] -= times * n
    return fixed, left


def best_fit(counts: np.ndarray, size: int) -> list[Filled]:
    """Place pieces longest first, each where it leaves the least room; equal sequences are handled together."""
    rooms: dict[int, list[Filled]] = defaultdict(list)
    for w in range(size, 0, -1):
        pieces = int(counts[w])
        for room in sorted(r for r in rooms if r >= w):
            if not pieces:
                break
            waiting, each = rooms.pop(room), room // w
            while waiting and pieces:
                sequences, inside = waiting.pop()
                full = min(sequences, pieces // each)
                some = pieces - full * each if full < sequences else 0  # too few to fill one more
                for number, taken in ((full, each), (int(some > 0), some), (sequences - full - (some > 0), 0)):
                    if number:
                        rest = waiting if not taken else rooms[room - taken * w]
                        rest.append((number, inside + [(w, taken)] * (taken > 0)))
                pieces -= full * each + some
            if waiting:
                rooms[room] = waiting
        each = size // w
        for number, taken in ((pieces // each, each), (int(pieces % each > 0), pieces % each)):
            if number:
                rooms[size - taken * w].append((number, [(w, taken)]))
    return [filled for same in rooms.values() for filled in same]


def plan(counts: np.ndarray, size: int) -> list[Filled]:
    """Sequences of at most ``size`` for ``counts[w]`` pieces of each length ``w``."""
    fixed, left = reduce_by_dominance(counts, size)
    return fixed + best_fit(left, size)


def _table(filled: list[Filled]) -> pd.DataFrame:
    """One row per run of equal places in the plan, ordered as pieces are numbered: by length, then number."""
    rows, sequence = [], 0
    for sequences, inside in filled:
        offset = 0
        for length, each in inside:
            rows.append((length, sequences * each, each, sequence, offset))
            offset += length * each
        sequence += sequences
    table = pd.DataFrame(rows, columns=["length", "pieces", "each", "sequence", "offset"], dtype="int64")
    table = table.sort_values(["length", "sequence"], ignore_index=True)
    return table.assign(first=table["pieces"].cumsum() - table["pieces"])


def place(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` lies between 1 and ``size``.

    Pieces stay whole, in sequences of at most ``size``, without gaps. All other columns are kept,
    whatever they hold or are called, but for given ones of those two names; repeated rows get places of
    their own; an empty table stays empty. Pieces longer than ``size``, or without a length, get none.
    """
    given = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(F.struct(*given).alias("given"), F.col("length").cast("bigint").alias("length"),
                                F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "pieces")
    fits = F.col("length").between(1, size)
    # number the pieces of each length: within a part first, so that a common length is spread over all parts
    parts = rows.where(fits).groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    table = _table(plan(counts, size))
    smaller = np.cumsum(counts) - counts

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy() + smaller[length.to_numpy()]
        run = table.iloc[np.searchsorted(table["first"].to_numpy(), number, side="right") - 1].reset_index(drop=True)
        nth = number - run["first"]
        return pd.DataFrame({"sequence_id": run["sequence"] + nth // run["each"],
                             "offset": run["offset"] + nth % run["each"] * run["length"]})

    within = Window.partitionBy("part", "length").orderBy("row")
    numbered = (rows.where(fits).withColumn("nth", F.row_number().over(within) - 1)
                .join(parts.select("part", "length", "before"), ["part", "length"]))
    found = numbered.select("given", placed("length", F.col("before") + F.col("nth")).alias("place")).select("given.*", "place.*")
    none = F.lit(None).cast("bigint")
    return found.unionByName(rows.where(~fits | F.col("length").isNull()).select("given.*", none.alias("sequence_id"), none.alias("offset")))


def cut(docs: DataFrame, tokenizer_json: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of ``docs`` (``doc_id``, ``text``), each document whole or cut into pieces of ``size``.

    Only documents of more than ``size`` ids are cut, and only their first piece may be shorter.
    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian unsigned
    32-bit). A null or empty text is the end id alone; repeated rows are cut once each; other
    columns are ignored; an empty table gives no rows.
    """

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = TextEncoder(tokenizer_json), np.uint32(end_id).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = encoder.encode(text) + end
                total = len(ids) // _ID_BYTES
                starts = [0, *range(total % size or size, total, size)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc_id, piece, start, stop - start, ids[start * _ID_BYTES: stop * _ID_BYTES]))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInPandas(made, "doc_id bigint, piece int, start bigint, length bigint, ids binary"))
