"""Facts in the infoboxes of wiki markup."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's white space.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_MARKS = re.compile(r"\{\{|\}\}|\[\[|\]\]|\||=")
_INFOBOX = re.compile(f"[{SPACE}]*infobox", re.IGNORECASE)
FACTS = "array<struct<infobox: int, template: string, name: string, value: string>>"


def _pairs(marks: list[tuple[int, str]]) -> dict[int, int]:
    """Start of each opening mark that has a partner, with the start of that partner."""
    pairs, opened, templates = {}, [], 0
    for at, mark in marks:
        if mark in ("{{", "[["):
            opened.append((at, mark))
            templates += mark == "{{"
        elif mark == "}}" and templates:
            while opened[-1][1] == "[[":  # links left open inside the template are plain text
                opened.pop()
            pairs[opened.pop()[0]] = at
            templates -= 1
        elif mark == "]]" and opened and opened[-1][1] == "[[":
            pairs[opened.pop()[0]] = at
    return pairs


def infobox_facts(text: str) -> list[tuple[int, str, str, str]]:
    """Infobox number, template name, parameter name and value of every fact in ``text``, in reading order."""
    marks = [(m.start(), m.group()) for m in _MARKS.finditer(text)]
    pairs = _pairs(marks)
    ends, inside, boxes = set(pairs.values()), [], []
    for at, mark in marks:
        if at in pairs:
            box = None
            if mark == "{{" and _INFOBOX.match(text, at + 2, pairs[at]):
                box = [(at + 1, None)]  # where its parts begin, less one, and their first '='
                boxes.append((box, pairs[at]))
            inside.append(box)
        elif at in ends:
            inside.pop()
        elif inside and inside[-1] is not None:
            if mark == "|":
                inside[-1].append((at, None))
            elif mark == "=" and inside[-1][-1][1] is None:
                inside[-1][-1] = (inside[-1][-1][0], at)
    facts = []
    for number, (parts, end) in enumerate(boxes, 1):
        stops = [start for start, _ in parts[1:]] + [end]
        template, found = text[parts[0][0] + 1: stops[0]].strip(SPACE), {}
        for (start, equals), stop in zip(parts[1:], stops[1:]):
            if equals is not None:
                name, value = text[start + 1: equals].strip(SPACE), text[equals + 1: stop].strip(SPACE)
                if name and value:
                    found[name] = value
        facts += [(number, template, name, value) for name, value in found.items()]
    return facts


def infoboxes(text: Column) -> Column:
    """The facts of ``text``'s infoboxes as an array of structs; comments are deleted first, NULL has none.

    An infobox is a template, at any depth, whose name begins with 'infobox' in any case. Only '|' and '='
    outside inner templates and links divide it. Of repeated names the last value that is not empty counts.
    """

    @F.pandas_udf(FACTS)
    def read(texts: pd.Series) -> pd.Series:
        names = ("infobox", "template", "name", "value")
        return pd.Series([[dict(zip(names, fact)) for fact in infobox_facts(t)] for t in texts])

    return read(F.regexp_replace(F.coalesce(text, F.lit("")), r"(?s)<!--.*?-->", ""))
