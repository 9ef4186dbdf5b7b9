"""Native string helpers shared by cleaning, hashing and search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.split() treats as white space: the ASCII controls \t..\r and
# \x1c..\x1f, NEL, and every Unicode space separator (Zs, Zl, Zp).
WHITESPACE_RUN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"

# A token is a maximal run of Unicode letters (category L) and decimal digits (Nd).
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def normalize_whitespace(text: Column) -> Column:
    """Collapse every run of Unicode white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))


def tokens(text: Column) -> Column:
    """Lower-cased letter-and-digit runs of ``text`` as ``array<string>`` (empty for NULL)."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def code_point_prefix(text: Column, n: int) -> Column:
    """The first ``n`` Unicode code points of ``text``."""
    return F.substring(text, 1, n)
