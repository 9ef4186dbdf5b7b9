"""Officers over time and filing totals against plain counts, on invented rows."""

import random
from datetime import date, timedelta

from tessera.operators.registry import filing_totals, officers_in_office

FIRST = date(2020, 1, 1)


def test_officers_equal_a_count_day_by_day(spark):
    rng = random.Random(4)
    rows = []
    for i in range(120):
        start = FIRST + timedelta(rng.randint(0, 40))
        end = rng.choice([None, start + timedelta(rng.randint(-3, 30))])
        rows.append((i, rng.choice("ABC"), rng.choice([start, start, start, None]), end))
    rows += rows[:10] + [(900, "never", FIRST, FIRST), (901, "never", None, None)]
    found = officers_in_office(spark.createDataFrame(rows, "officer_id bigint, company_number string, appointed_on date, resigned_on date"))
    periods = {}
    for r in found.orderBy("valid_from").collect():
        periods.setdefault(r.company_number, []).append(r)
    assert set(periods) == set("ABC")
    for company, own in periods.items():
        assert own[-1].valid_to is None and all(a.valid_to == b.valid_from and a.officers != b.officers for a, b in zip(own, own[1:]))
        for day in (FIRST + timedelta(d) for d in range(90)):
            count = sum(c == company and a is not None and a <= day and (e is None or e > day) for _, c, a, e in set(rows))
            assert count == next((p.officers for p in reversed(own) if p.valid_from <= day), 0)


def test_every_subtotal_equals_its_own_count(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("AB"), rng.choice(["accounts", "Accounts", "officers"]), rng.choice(["AA", "AP01"]),
             rng.choice([None, date(2020, 5, 1), date(2021, 5, 1)])) for i in range(80)]
    rows += rows[:9]
    kind = "filing_id bigint, company_number string, category string, filing_type string, filing_date date"
    found = filing_totals(spark.createDataFrame(rows, kind)).collect()
    want = set()
    for chosen in ("", "category", "filing_type", "year", "category,filing_type", "category,year", "filing_type,year", "category,filing_type,year"):
        groups = {}
        for _, company, category, filing_type, day in set(rows):
            full = {"category": category, "filing_type": filing_type, "year": day and day.year}
            groups.setdefault(tuple(v if k in chosen.split(",") else None for k, v in full.items()), []).append(company)
        want |= {(chosen, *key, len(own), len(set(own))) for key, own in groups.items()}
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert list(map(tuple, filing_totals(spark.createDataFrame([], kind)).collect())) == [("", None, None, None, 0, 0)]
