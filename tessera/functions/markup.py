"""Wiki markup to plain text with fixed removal rules, as one chain of native regex replaces.

The rules run in this order:

1. delete ``<!-- ... -->`` comments;
2. delete ``{{ ... }}`` templates innermost first, eight passes (deeper nesting stays as text);
3. ``[[target|label]]`` becomes label and ``[[target]]`` becomes target;
4. ``[scheme://url label]`` becomes label and a bare ``[scheme://url]`` vanishes;
5. delete table marks ``{|``, ``|}``, ``|-``, the cell separators ``||`` and ``!!`` and a
   line-leading ``!`` or ``|``, keeping cell text;
6. delete tags (``<``, optional ``/``, a letter, through the next ``>``), keeping their text;
7. delete ``=`` runs at line start or end, line-leading ``* # : ;`` marks and runs of two or
   more apostrophes;
8. decode ``&lt; &gt; &quot; &nbsp;`` and numeric entities, then ``&amp;``;
9. collapse white space and trim.

Unbalanced markup stays as text, nothing can throw, and NULL or empty input gives ``''``.
Everything is a JVM expression, so cleaning stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import normalize_whitespace

TEMPLATE_PASSES = 8

# (pattern, replacement) pairs applied in order. (?s) lets comments span lines; (?md) makes ^ and
# $ match at \n line boundaries only.
_BEFORE_TEMPLATES = [(r"(?s)<!--.*?-->", "")]
_TEMPLATE = (r"\{\{[^{}]*\}\}", "")
_AFTER_TEMPLATES = [
    (r"\[\[[^\[\]|]*\|([^\[\]]*)\]\]", "$1"),
    (r"\[\[([^\[\]|]*)\]\]", "$1"),
    (r"\[[A-Za-z][A-Za-z0-9+.\-]*://[^\s\[\]]*[ \t]+([^\[\]]*)\]", "$1"),
    (r"\[[A-Za-z][A-Za-z0-9+.\-]*://[^\s\[\]]*\]", ""),
    (r"\{\||\|\}|\|-", ""),
    (r"\|\||!!", ""),
    (r"(?md)^[!|]", ""),
    (r"</?[A-Za-z][^>]*>", ""),
    (r"(?md)^=+|=+$", ""),
    (r"(?md)^[*#:;]+", ""),
    (r"'{2,}", ""),
    (r"&lt;", "<"),
    (r"&gt;", ">"),
    (r"&quot;", '"'),
    (r"&nbsp;", " "),
]

_NUMERIC_ENTITY = r"&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"


def _code_point_char(cp: Column) -> Column:
    """The character for a Unicode code point, or NULL when it is not a scalar value."""
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32"))


def decode_numeric_entities(text: Column) -> Column:
    """Replace ``&#NNN;`` and ``&#xHHH;`` with their characters; invalid ones stay as written."""
    parts = F.split(text, _NUMERIC_ENTITY, -1)
    entities = F.regexp_extract_all(text, F.lit(_NUMERIC_ENTITY), 0)

    def decode_one(ent: Column) -> Column:
        body = F.regexp_extract(ent, _NUMERIC_ENTITY, 1)
        is_hex = F.lower(F.substring(body, 1, 1)) == "x"
        cp = F.when(is_hex, F.conv(F.substring(body, 2, 8), 16, 10)).otherwise(body)
        return F.coalesce(_code_point_char(cp.cast("bigint")), ent)

    decoded = F.transform(entities, decode_one)
    joined = F.array_join(
        F.zip_with(parts, decoded, lambda p, e: F.concat(F.coalesce(p, F.lit("")),
                                                         F.coalesce(e, F.lit("")))),
        "",
    )
    return F.when(F.instr(text, "&#") > 0, joined).otherwise(text)


def strip_markup(text: Column) -> Column:
    """Plain text of wiki markup by the rules above; NULL or empty input gives ``''``."""
    out = F.coalesce(text, F.lit(""))
    for pattern, repl in _BEFORE_TEMPLATES:
        out = F.regexp_replace(out, pattern, repl)
    for _ in range(TEMPLATE_PASSES):
        out = F.regexp_replace(out, *_TEMPLATE)
    for pattern, repl in _AFTER_TEMPLATES:
        out = F.regexp_replace(out, pattern, repl)
    out = decode_numeric_entities(out)
    out = F.regexp_replace(out, "&amp;", "&")
    return normalize_whitespace(out)
