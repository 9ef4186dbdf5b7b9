"""Byte-pair encoding by a deterministic automaton over tokens, and decoding by its arc labels.

The automaton accepts exactly the token sequences that byte-pair merging produces (Berglund,
Martens and van der Merwe, "Constructing a BPE Tokenization DFA"). It starts with one state and an
arc per byte. Each merge ``u v -> w`` adds a gadget: the state entered by ``u`` loses its arc
``v``, and an arc ``w`` leads from where ``u`` began to where ``v`` ended. States are copied on
write: a new state records which state it was copied from and when, and the arcs cut since, so
50,000 merges take a few arrays. The outgoing arcs of a pair of tokens are resolved from that record
when first needed and kept in a transition table.

A word has one accepted path that spells it, and so has each of its prefixes; ``encode_word``
walks the longest arcs first and steps back from a position at most once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.memo import Memo
from tessera.llm.tokens import UNSAFE_AFTER_SPACE, BYTE_PIECES, byte_characters

NEVER = 1 << 60


class MergeAutomaton:
    """``arcs`` maps an arc's label (bytes) to its token id; ``labels`` is the inverse."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        octet = {c: b for b, c in byte_characters().items()}
        self._born: dict[int, int] = {}
        self._first: dict[int, int] = {}  # token -> the left token it was merged from
        self._last: dict[int, int] = {}  # token -> the right one, whose end state was copied
        self._cut: dict[tuple[int, int], int] = {}  # (state's token, arc) -> when it was cut
        self._table: dict[tuple[int, int], bool] = {}
        self.labels = {i: bytes(octet[c] for c in t) for t, i in vocab.items() if all(c in octet for c in t)}
        self.arcs = {self.labels[vocab[c]]: vocab[c] for c in octet if c in vocab}
        self._born = dict.fromkeys(self.arcs.values(), -1)
        for when, (u, v) in enumerate(merges):
            self._add_gadget(when, vocab[u], vocab[v], vocab[u + v])
        self.longest = max(map(len, self.arcs))
        self._table.clear()

    def _add_gadget(self, when: int, u: int, v: int, w: int) -> None:
        if u not in self._born or v not in self._born or not self._resolve(u, v):
            return  # no accepted sequence has u before v, so the merge never applies
        if w in self._born:
            raise ValueError(f"two merges make the token {self.labels[w]!r}")
        self._cut[u, v] = when
        self._born[w], self._first[w], self._last[w] = when, u, v
        self.arcs[self.labels[w]] = w

    def _resolve(self, before: int, after: int) -> bool:
        """Whether the state entered by ``before`` still has the arc ``after``.

        The state was copied along the right ends of ``before``, the arc along the left ends of
        ``after``; a cut counts if both were the current ends when it happened. On a tie the
        merge further left comes first, as merging runs from left to right.
        """
        right, state_until = before, NEVER
        while True:
            left, arc_until = after, NEVER
            while True:
                cut = self._cut.get((right, left))
                if cut is not None and cut < state_until and cut <= arc_until:
                    return False
                if left not in self._first:
                    break
                left, arc_until = self._first[left], self._born[left]
            if right not in self._last:
                return True
            right, state_until = self._last[right], self._born[right]

    def follows(self, before: int, after: int) -> bool:
        """The transition table's entry, resolved on first use."""
        known = self._table.get((before, after))
        if known is None:
            if len(self._table) > 1_000_000:
                self._table.clear()
            known = self._table[before, after] = self._resolve(before, after)
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one pre-split word."""
        whole = self.arcs.get(word)
        if whole is not None:
            return [whole]
        path, starts, dead = [], [], set()
        at, n = 0, len(word)
        reach = min(n, self.longest)
        while at < n:
            while reach:
                arc = self.arcs.get(word[at: at + reach])
                if arc is not None and at + reach not in dead and (not path or self.follows(path[-1], arc)):
                    break
                reach -= 1
            if reach:
                path.append(arc)
                starts.append(at)
                at += reach
                reach = min(n - at, self.longest)
            else:
                dead.add(at)
                path.pop()
                start = starts.pop()
                at, reach = start, at - start - 1
        return path


class AutomatonCodec:
    """Encodes and decodes whole texts; ids are kept as decimal text joined by commas."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges)
        self._special = {t["content"]: str(t["id"]) for t in settings.get("added_tokens", [])}
        self._labels = {str(i): label for i, label in self.automaton.labels.items()}
        self._labels |= {i: content.encode() for content, i in self._special.items()}
        self._marks = BYTE_PIECES  # the split the vocabulary was made with
        self._pieces = Memo(self._piece)
        self._words = Memo(self._spaced_word)

    def _piece(self, piece: str) -> str:
        return ",".join(map(str, self.automaton.encode_word(piece.encode())))

    def _chunk(self, chunk: str) -> str:
        return ",".join(map(self._pieces.__getitem__, self._marks.findall(chunk)))

    def _spaced_word(self, word: str) -> str:
        return self._chunk(" " + word)

    def encode(self, text: str | None) -> str:
        if not text:
            return ""
        for content, token in self._special.items():
            if content in text:
                parts = text.split(content)
                coded = [self.encode(parts[0])]
                for part in parts[1:]:
                    coded += [token, self.encode(part)]
                return ",".join(filter(None, coded))
        if UNSAFE_AFTER_SPACE.search(text):  # runs of white space belong together
            return self._chunk(text)
        first, *rest = text.split(" ")
        coded = list(map(self._words.__getitem__, rest))
        if first:
            coded.insert(0, self._chunk(first))
        return ",".join(coded)

    def decode(self, ids: str) -> str:
        if not ids:
            return ""
        return b"".join(map(self._labels.__getitem__, ids.split(","))).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by commas) and ``decoded`` per row of ``docs``.

    A null or empty text has no ids and decodes to the empty text. Repeated rows are kept, other
    columns are ignored, and an empty table gives no rows.
    """

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = AutomatonCodec(tokenizer_json)
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                some = batch.iloc[at: at + 1_000]
                ids = [codec.encode(text) for text in some["text"]]
                yield pd.DataFrame({
                    "doc_id": some["doc_id"].astype("Int64").array,
                    "n_tokens": [i.count(",") + 1 if i else 0 for i in ids],
                    "ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInPandas(coded, "doc_id bigint, n_tokens bigint, ids string, decoded string"))
