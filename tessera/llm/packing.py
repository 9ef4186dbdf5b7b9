"""Pack documents into fixed-size training windows by sum-of-squares placement.

A document's ids are first cut into full windows; what is left over is placed online. The level
array counts the partly filled windows by fill; a piece goes where the sum of those squared
counts grows least (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing"), which keeps
fills varied, so that later pieces find an exact fit. When a task has no more documents, its few
open windows are poured together, and the last one is cut into powers of two, which need no
padding. Every task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import TextEncoder

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
_ID_BYTES = 4


class Packer:
    """Places pieces into windows of ``size`` ids; ``emit(pieces)`` receives each finished window."""

    def __init__(self, size: int, emit: Callable[[list], None]):
        self._size = size
        self._emit = emit
        self._open: list[list[list]] = [[] for _ in range(size + 1)]  # windows by fill
        self.levels = np.zeros(size + 1, dtype=np.int64)  # how many windows have each fill

    def place(self, piece: tuple, length: int) -> None:
        """``piece`` is (doc_id, start, ids, doc_tokens)."""
        if length == self._size:
            self._emit([piece])
            return
        fits = self.levels[: self._size - length + 1]
        after = self.levels[length:].copy()
        after[-1] = 0  # a full window is finished and no longer counts
        # moving a window from fill h to h + length changes the sum of squares by
        # 2 * (levels[h + length] - levels[h] + 1); completing one only removes its old count
        growth = 2 * (after - fits + 1)
        growth[-1] -= 1
        growth[fits == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * after[0] + 1  # a new window
        fill = int(growth.argmin())
        window = self._open[fill].pop() if fill else []
        self.levels[fill] -= bool(fill)
        window.append(piece)
        if fill + length == self._size:
            self._emit(window)
        else:
            self._open[fill + length].append(window)
            self.levels[fill + length] += 1

    def finish(self) -> None:
        """Pour the open windows together, fullest first, cutting pieces where a window is full."""
        rest = [w for windows in reversed(self._open) for w in windows]
        left = sum(len(piece[2]) for w in rest for piece in w) // _ID_BYTES
        room, window = self._room(left), []
        for doc_id, start, ids, doc_tokens in (piece for w in rest for piece in w):
            while ids:
                part, ids = ids[: room * _ID_BYTES], ids[room * _ID_BYTES:]
                taken = len(part) // _ID_BYTES
                window.append((doc_id, start, part, doc_tokens))
                start, room, left = start + taken, room - taken, left - taken
                if not room:
                    self._emit(window)
                    room, window = self._room(left), []

    def _room(self, left: int) -> int:
        return self._size if left >= self._size else 1 << (left.bit_length() - 1) if left else 0


def pack(docs: DataFrame, tokenizer_json: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut and place every document of ``docs`` (``doc_id``, ``text``) into windows of ``size`` ids.

    One row per piece: where it starts in its document, its ids (little-endian unsigned 32-bit),
    the document's ids in all, its window and its place there. A null or empty text is the end id
    alone; repeated rows are packed once each; other columns are ignored; an empty table gives no
    rows. Windows are full, or hold a power of two of ids.
    """
    step = size * _ID_BYTES

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer_json)
        end = np.uint32(end_id).tobytes()
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def emit(window: list) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, doc_tokens in window:
                length = len(ids) // _ID_BYTES
                rows.append((doc_id, start, length, ids, doc_tokens, sequence, offset))
                offset += length
            sequence += 1

        def taken() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens",
                                              "sequence_id", "offset"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            rows.clear()
            return out

        packer = Packer(size, emit)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = encoder.encode(text) + end
                doc_tokens = len(ids) // _ID_BYTES
                for at in range(0, len(ids), step):
                    part = ids[at: at + step]
                    packer.place((doc_id, at // _ID_BYTES, part, doc_tokens), len(part) // _ID_BYTES)
                if len(rows) > 5_000:
                    yield taken()
        packer.finish()
        yield taken()

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInPandas(packed, PIECES))
