"""Companies that share officers against a plain search through their links, on invented rows."""

import random

from pyspark.sql import functions as F

from tessera.operators.connections import connected_companies

COMPANIES, OFFICERS = "company_number string, title string", "company_number string, person bigint"


def _groups(companies, officers):
    numbers = {c for c, _ in companies}
    serving = {(c, p) for c, p in officers if c in numbers and p is not None}
    found = {}
    for company, title in set(companies):
        reached, open_ = {company}, [company]
        while open_:
            persons = {p for c, p in serving if c == open_[-1]}
            open_.pop()
            new = {c for c, p in serving if p in persons} - reached
            reached |= new
            open_ += new
        shared = {p for c, p in serving if c == company and any(q == p and d != company for d, q in serving)}
        found[company] = (title, min(reached), len(reached), len(shared))
    return found


def _found(spark, companies, officers):
    rows = connected_companies(spark.createDataFrame(companies, COMPANIES), spark.createDataFrame(officers, OFFICERS), F.col("person")).collect()
    assert len(rows) == len({r.company_number for r in rows})
    return {r[0]: tuple(r)[1:] for r in rows}


def test_groups_equal_a_search_through_the_links(spark):
    rng = random.Random(3)
    companies = [(f"{n:03}", f"Company {n}") for n in range(60)]
    officers = [(f"{rng.randrange(70):03}", rng.choice([None, *range(60)])) for _ in range(85)]
    officers += [("050", 900 + n) for n in range(20)] + officers[:9]  # one company with many officers, and repeats
    officers += [(f"{n:03}", 1000 + n) for n in range(40, 49)] + [(f"{n + 1:03}", 1000 + n) for n in range(40, 49)]  # a chain
    assert _found(spark, companies + companies[:5], officers) == _groups(companies, officers)


def test_without_officers_every_company_is_alone(spark):
    assert _found(spark, [("1", "A"), ("2", None)], []) == {"1": ("A", "1", 1, 0), "2": (None, "2", 1, 0)}
    assert _found(spark, [], [("1", 4), ("2", 4)]) == {}
