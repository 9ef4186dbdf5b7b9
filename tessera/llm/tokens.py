"""Token ids of whole texts by the ``tokenizers`` library, with each distinct chunk encoded once.

Both supported pre-tokenizers (byte-level with the usual split pattern, and lower-cased words
with white space dropped) never look across certain white-space boundaries. A text is cut there,
and the ids of a chunk are looked up, so the library only sees chunks it has not seen before.
Texts where such a cut would not be safe go to the library whole.
"""

from __future__ import annotations

import os
import re
from array import array

import regex

from tessera.llm.memo import Memo

# Unicode white space, spelled out because str.isspace also counts four control characters.
SPACES = "\t-\r \x85\xa0  -     　"
UNSAFE_AFTER_SPACE = re.compile(f" (?:[{SPACES}]|$)")
_CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")
# Characters that normalisation leaves alone (but for case), so such chunks can be split here.
_STABLE = re.compile("[\\s!-~¡-ÿ]+")
# Letters, then closing punctuation: by far the commonest chunk.
_PLAIN = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# How the two kinds of vocabulary divide a text into the pieces that merges stay within.
BYTE_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def tokenizer_text(path: str) -> str:
    """The tokenizer file's content, read where the job is planned and shipped with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """``encode(text)`` gives the text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._drops_spaces = self._library.normalizer is not None
        self._split = WORD_PIECES if self._drops_spaces else BYTE_PIECES
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._model = self._library.model
        self._bytes = {b: c for b, c in byte_characters().items() if chr(b) != c}
        self._pieces = Memo(self._ids_of_piece)
        self._words = Memo(self._word if self._drops_spaces else self._spaced_word)

    def _whole(self, text: str) -> bytes:
        return array("I", self._library.encode(text, add_special_tokens=False).ids).tobytes()

    def _ids_of_piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            shown = piece.replace(" ", self._bytes[32])
        else:
            shown = piece.encode().decode("latin-1").translate(self._bytes)
        return array("I", [t.id for t in self._model.tokenize(shown)]).tobytes()

    def _spaced_word(self, word: str) -> bytes:
        return self._word(" " + word)

    def _word(self, chunk: str) -> bytes:
        if self._drops_spaces:
            if not _STABLE.fullmatch(chunk):
                return self._whole(chunk)
            chunk = chunk.lower()
        if plain := _PLAIN.fullmatch(chunk):
            letters, marks = plain.groups()
            return self._pieces[letters] + self._pieces[marks] if marks else self._pieces[letters]
        return b"".join(map(self._pieces.__getitem__, self._split.findall(chunk)))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self._special):
            return self._whole(text)
        if self._drops_spaces:
            if _CONTROL_SEPARATORS.search(text):
                return self._whole(text)
            return b"".join(map(self._words.__getitem__, text.split()))
        if UNSAFE_AFTER_SPACE.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return (self._word(first) if first else b"") + b"".join(map(self._words.__getitem__, rest))
