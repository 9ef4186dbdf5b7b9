"""Recursive character splitting into overlapping chunks.

Packing pieces into chunks is sequential inside one text, so it runs in an iterator pandas UDF
(Arrow batches, one Python call per batch). Everything around it - selecting rows, exploding
chunks, building ids and metadata - stays native.

The rule, with sizes in Unicode code points:

1. take the first separator that occurs in the text (``""`` always matches and cuts single
   characters); cut before each occurrence so every piece after the first starts with it; drop
   empty pieces;
2. pieces shorter than ``chunk_size`` join a run; a longer piece ends the run and is split again
   with the later separators (kept whole when none are left);
3. pack each run greedily: add pieces while buffer plus piece fits; otherwise emit the buffer,
   then drop pieces from its front while it exceeds ``chunk_overlap`` or the next piece still
   does not fit;
4. trim every chunk and drop empty ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import md5

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEPARATORS = ("\n\n", "\n", ". ", " ", "")
DEFAULT_CHUNK_SIZE = 1000
DEFAULT_CHUNK_OVERLAP = 100


def _cut(text: str, separator: str) -> list[str]:
    if separator == "":
        return list(text)
    pieces = text.split(separator)
    out = [pieces[0]] + [separator + p for p in pieces[1:]]
    return [p for p in out if p != ""]


def _pack(pieces: Sequence[str], chunk_size: int, chunk_overlap: int) -> list[str]:
    chunks: list[str] = []
    current: list[str] = []
    total = 0
    for piece in pieces:
        size = len(piece)
        if total + size > chunk_size and current:
            chunks.append("".join(current))
            while total > chunk_overlap or (total + size > chunk_size and total > 0):
                total -= len(current[0])
                current.pop(0)
        current.append(piece)
        total += size
    if current:
        chunks.append("".join(current))
    return chunks


def _split(text: str, separators: Sequence[str], chunk_size: int,
           chunk_overlap: int) -> list[str]:
    separator = separators[-1]
    rest: Sequence[str] = ()
    for i, sep in enumerate(separators):
        if sep == "":
            separator = sep
            break
        if sep in text:
            separator = sep
            rest = separators[i + 1:]
            break
    out: list[str] = []
    run: list[str] = []
    for piece in _cut(text, separator):
        if len(piece) < chunk_size:
            run.append(piece)
            continue
        if run:
            out.extend(_pack(run, chunk_size, chunk_overlap))
            run = []
        if rest:
            out.extend(_split(piece, rest, chunk_size, chunk_overlap))
        else:
            out.append(piece)
    if run:
        out.extend(_pack(run, chunk_size, chunk_overlap))
    return out


def split_text_py(text: str | None, chunk_size: int = DEFAULT_CHUNK_SIZE,
                  chunk_overlap: int = DEFAULT_CHUNK_OVERLAP,
                  separators: Sequence[str] = DEFAULT_SEPARATORS) -> list[str]:
    """Chunks of one text (the per-row helper behind :func:`split_text`)."""
    if text is None or text.strip() == "":
        return []
    chunks = (c.strip() for c in _split(text, tuple(separators), chunk_size, chunk_overlap))
    return [c for c in chunks if c]


def split_text(text: Column, chunk_size: int = DEFAULT_CHUNK_SIZE,
               chunk_overlap: int = DEFAULT_CHUNK_OVERLAP,
               separators: Sequence[str] = DEFAULT_SEPARATORS) -> Column:
    """``array<string>`` of overlapping chunks of ``text``; NULL or blank text gives ``[]``.

    Use it once per row (``posexplode(split_text(c))``) so the plan holds one Python evaluation.
    """
    if chunk_overlap > chunk_size:
        raise ValueError("chunk_overlap must not exceed chunk_size")
    seps = tuple(separators)

    @F.pandas_udf("array<string>")
    def _split_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: split_text_py(t, chunk_size, chunk_overlap, seps))

    return _split_batches(text)


def stable_cuts(text: str, shortest: int = 400, longest: int = 900, window: int = 40) -> Iterator[tuple[int, int]]:
    """Start and end of pieces whose ends depend on the text around them only.

    A piece may end after a space if a hash of the last ``window`` characters says so, which one space in 16
    does. So an edit moves the cuts near it, and the next place that allows a cut puts the others back.
    """
    start = 0
    while start < len(text):
        end = min(start + longest, len(text))
        space = text.find(" ", start + shortest - 1, end)
        while space >= 0:
            if md5(text[max(0, space + 1 - window): space + 1].encode()).hexdigest()[0] == "0":
                end = space + 1
                break
            space = text.find(" ", space + 1, end)
        yield start, end
        start = end


def split_stable(text: Column, overlap: int = 100) -> Column:
    """Chunks of ``text`` between :func:`stable_cuts`, each with the ``overlap`` characters before it.

    ``array<struct<chunk_text, repeat>>``; ``repeat`` counts earlier chunks of the same text. NULL or
    empty text gives ``[]``.
    """

    @F.pandas_udf("array<struct<chunk_text: string, repeat: int>>")
    def _split_batches(texts: pd.Series) -> pd.Series:
        def chunks(text: str | None) -> list[dict]:
            seen, out = Counter(), []
            for start, end in stable_cuts(text or ""):
                chunk = text[max(0, start - overlap): end]
                out.append({"chunk_text": chunk, "repeat": seen[chunk]})
                seen[chunk] += 1
            return out

        return texts.map(chunks)

    return _split_batches(text)
