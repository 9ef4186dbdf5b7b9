"""Register matching against a comparison of all pairs, on invented company names."""

import random
import re

from pyspark.sql import functions as F

from tessera.operators import matching

COMPANIES = "company_number string, title string, company_status string"


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _form(name):
    words = re.sub(r"[\W_]+", " ", (name or "").lower()).strip()
    return re.sub("(^| )(limited|ltd|plc|llp|cic)$", "", words)


def _nearest(name, companies):
    form = _form(name)
    near = [(_distance(form, _form(t)), n, t, s) for n, t, s in companies if form and _form(t)]
    best = min(near, default=(9,))
    return (*best[1:], best[0]) if best[0] <= 2 else (None, None, None, None)


def test_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    start = ["Ash & Elm", "Møller", "株式会社", "North-Sea  Fishing", "a", "AB", "Abc", "x" * 70, "a very long name of a society for the study of river birds and their nests"]
    titles = ["Ltd", "plc", "", "---", "Ash Elm Limited", "ASH ELM LTD", *start]
    for _ in range(150):
        name = list(rng.choice(start))
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(name) + 1)
            name[at: at + rng.randint(0, 1)] = rng.choice(["", "e", "s", "ø", " "])
        titles.append("".join(name) + rng.choice(["", " Limited", " plc", " LLP.", " ltd"]))
    companies = [(f"{i:08}", t, rng.choice(["active", "dissolved"])) for i, t in enumerate(titles) if i % 3]
    asked = [(str(i), t) for i, t in enumerate(titles)] + [("none", None), ("1", titles[1])]
    found = matching.match_register(spark.createDataFrame(asked, "counterparty_id string, counterparty_name string"),
                                    spark.createDataFrame(companies, COMPANIES))
    want = [(i, name, *_nearest(name, companies)) for i, name in asked]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_names_within_two_edits_share_a_shortened_form(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(1500):
        one = [rng.choice("abc") for _ in range(rng.randint(1, 14))]
        other = list(one)
        for _ in range(2):
            at = rng.randrange(len(other) + 1)
            other[at: at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "c"])
        if other:
            rows.append(("".join(one), "".join(other)))
    pairs = spark.createDataFrame(rows, "a string, b string")
    shared = F.arrays_overlap(matching.shortened_forms(F.col("a"), 3), matching.shortened_forms(F.col("b"), 3))
    assert pairs.where(~shared).count() == 0


def test_names_one_edit_apart_share_a_form_with_one_letter_deleted(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(1500):
        one = [rng.choice("abc") for _ in range(rng.randint(2, 14))]
        other, at = list(one), rng.randrange(len(one))
        other[at: at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "c"])
        rows.append(("".join(one), "".join(other)))
    pairs = spark.createDataFrame(rows, "a string, b string")
    shared = F.arrays_overlap(matching.shortened_forms(F.col("a"), 3, 1), matching.shortened_forms(F.col("b"), 3, 1))
    assert pairs.where(~shared).count() == 0


def test_forms_of_names_are_never_broadcast(spark):
    forms = spark.createDataFrame([("ahs elm",)], "form string")
    registered = spark.createDataFrame([("1", "ash elm")], "company_number string, registered string")
    found = matching._nearest_within(2, forms, registered)
    assert [tuple(r) for r in found.collect()] == [("ahs elm", "1", 2)]
    key_join = next(line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join [key" in line)
    assert "SortMergeJoin" in key_join
