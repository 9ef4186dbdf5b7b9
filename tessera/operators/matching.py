"""Match names to the company register despite typing errors, without comparing all pairs.

If two names differ by at most two inserted, deleted or replaced letters, deleting at most two letters
from each can make them equal. So every name is listed under all forms with up to two letters
deleted, and an equality join on those forms finds every pair that can match. Most errors are a single
letter, and one deletion gives far fewer forms than two. So exact matches are answered first, then names
one letter away, and only what is left is listed with two letters deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

FARTHEST = 2
#: Only so many letters at each end of a name are listed. An edit costs one deletion at most wherever it
#: falls, so nothing is missed, and a very long name has no more forms than one of twice this length.
ENDS = 20


def comparable_name(name: Column) -> Column:
    """Lower-cased words of letters and digits, one space apart, without a last legal suffix."""
    words = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    return F.regexp_replace(words, "(^| )(limited|ltd|plc|llp|cic)$", "")


def shortened_forms(name: Column, ends: int = ENDS, letters: int = FARTHEST) -> Column:
    """Hashes of ``name`` (not empty) with no, one and (if ``letters`` is 2) two letters deleted."""
    length = F.char_length(name)
    s = F.when(length > 2 * ends, F.concat(F.substr(name, F.lit(1), F.lit(ends)), F.substr(name, length - ends + 1))).otherwise(name)
    last = F.least(length, F.lit(2 * ends))
    # deleting letters i and j; where j = i, only one goes
    fewer = F.transform(F.sequence(F.lit(1), last), lambda i: F.transform(F.sequence(i, last if letters > 1 else i), lambda j: F.xxhash64(F.concat(
        F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1, F.greatest(j - i - 1, F.lit(0))), F.substr(s, j + 1)))))
    return F.array_distinct(F.array_append(F.flatten(fewer), F.xxhash64(s)))


def _nearest_within(letters: int, forms: DataFrame, registered: DataFrame) -> DataFrame:
    """``form``, ``company_number`` and ``distance`` of the nearest company at most ``letters`` edits away."""

    def listed(rows: DataFrame, name: str, keep: str) -> DataFrame:
        return rows.select(keep, F.explode(shortened_forms(F.col(name), letters=letters)).alias("key"))

    # A name has up to hundreds of forms, which Spark's size estimates leave out: these tables are never broadcast.
    pairs = (listed(forms, "form", "form").hint("merge")
             .join(listed(registered, "registered", "company_number").hint("merge"), "key")
             .select("form", "company_number").distinct())
    return (pairs.join(registered, "company_number")
            .select("form", "company_number", F.levenshtein("form", "registered", letters).alias("distance")).where("distance >= 0")
            .groupBy("form").agg(F.min(F.struct("distance", "company_number")).alias("best"))
            .select("form", "best.company_number", "best.distance"))


def match_register(counterparties: DataFrame, companies: DataFrame) -> DataFrame:
    """The registered company whose name is nearest to each counterparty's, within two letters.

    ``counterparties`` has ``counterparty_id`` and ``counterparty_name``. Names are compared in their
    comparable form; of equally near companies the one with the lowest number is taken. Every row of
    ``counterparties`` gives one row, with null company columns if no name is near enough or the
    comparable form is empty.
    """
    form = comparable_name(F.col("counterparty_name"))
    asked = counterparties.select("counterparty_id", "counterparty_name", form.alias("form"))
    wanted = asked.where("form != ''").select("form").distinct()
    registered = materialize(
        companies.select("company_number", comparable_name(F.col("title")).alias("registered")).where("registered != ''")
        .groupBy("registered").agg(F.min("company_number").alias("company_number")))
    same = wanted.join(registered, F.col("form") == F.col("registered")).select("form", "company_number", F.lit(0).alias("distance"))
    found = same
    others = materialize(wanted.join(registered, F.col("form") == F.col("registered"), "left_anti"))
    for letters in range(1, FARTHEST + 1):
        near = materialize(_nearest_within(letters, others, registered))
        found, others = found.unionByName(near), others.join(near, "form", "left_anti")
    found = found.join(companies.select("company_number", "title", "company_status"), "company_number")
    return (asked.join(found, "form", "left")
            .select("counterparty_id", "counterparty_name", "company_number", "title", "company_status", "distance"))
