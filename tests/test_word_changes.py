"""Word differences: applied they give the new text, and they keep as many words as possible."""

import random

from tessera.functions.words import compare_words
from tessera.operators.changes import updated_words


def _longest(old, new):
    row = [0] * (len(new) + 1)
    for word in old:
        last = 0
        for j, other in enumerate(new, 1):
            last, row[j] = row[j], last + 1 if word == other else max(row[j], row[j - 1])
    return row[-1]


def _applied(old, changes):
    for change in reversed(changes):
        at, removed = change["position"], change["removed"]
        assert (removed or change["added"]) and old[at: at + len(removed)] == removed
        old = old[:at] + change["added"] + old[at + len(removed):]
    return old


def test_changes_turn_the_old_words_into_the_new_ones():
    rng = random.Random(3)
    for _ in range(400):
        old, new = ([rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 25))] for _ in range(2))
        n_old, n_new, kept, changes = compare_words(" ".join(old), " ".join(new))
        assert (n_old, n_new, kept) == (len(old), len(new), _longest(old, new))
        assert _applied(old, changes) == new
        assert sum(len(c["removed"]) for c in changes) == n_old - kept and sum(len(c["added"]) for c in changes) == n_new - kept


def test_long_rewritten_texts():
    rng = random.Random(4)
    old, new = ([rng.choice(["the", "of", str(rng.randint(0, 500))]) for _ in range(12_000)] for _ in range(2))
    *_, changes = compare_words(" ".join(old), " ".join(new))
    assert _applied(old, changes) == new


def test_updates_of_the_feed(spark):
    rows = [(1, 2, "update_preimage", "the '''old''' text"), (1, 2, "update_postimage", "the new text"), (1, 2, "update_postimage", "the new text"),
            (1, 3, "update_preimage", None), (1, 3, "update_postimage", "back"), (2, 2, "insert", "new"), (3, 2, "update_postimage", "alone"),
            (4, 5, "update_preimage", "same"), (4, 5, "update_postimage", "same")]
    found = updated_words(spark.createDataFrame(rows, "page_id bigint, _commit_version bigint, _change_type string, text string"))
    got = {(r[0], r[1]): (*r[2:5], [tuple(c) for c in r.changes]) for r in found.collect()}
    assert got == {(1, 2): (3, 3, 2, [(1, ["old"], ["new"])]), (1, 3): (0, 1, 0, [(0, [], ["back"])]), (4, 5): (1, 1, 1, [])}
