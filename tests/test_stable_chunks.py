"""Chunks that survive edits, and sketches of contributors, on invented articles."""

import os
import random
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tessera.functions.split import stable_cuts
from tessera.operators.chunks import chunk_lifetimes
from tessera.plans import corpus, retrieval

VERSIONS = "page_id bigint, text_cleaned string, valid_from_version bigint, valid_to_version bigint"


def _text(rng, words):
    return " ".join(rng.choice(["ash", "birch", "élan", "日本語", "x" * 30, "of", "the", "a"]) for _ in range(words))


def test_cuts_follow_the_rule(spark):
    rng = random.Random(1)
    for text in ["", "short", "x" * 2000, " " * 1500, _text(rng, 3000)]:
        at = 0
        for start, end in stable_cuts(text):
            allowed = [i for i in range(start + 400, min(start + 900, len(text)) + 1)
                       if text[i - 1] == " " and md5(text[max(0, i - 40): i].encode()).hexdigest().startswith("0")]
            assert start == at and end == (allowed[0] if allowed else min(start + 900, len(text)))
            at = end
        assert at == len(text)


def test_an_inserted_paragraph_changes_only_chunks_around_it(spark):
    rng = random.Random(2)
    old = _text(rng, 6000)
    middle = old.index(" ", len(old) // 2)
    new = old[:middle] + " an inserted paragraph of a few words" + old[middle:]
    # the article is deleted at version 5 and comes back at version 7
    versions = [(1, old, 1, 3), (1, new, 3, 5), (1, new, 7, None), (2, "same " * 900, 2, 4), (2, "same " * 900, 4, None), (3, None, 1, None)]
    rows = chunk_lifetimes(spark.createDataFrame(versions, VERSIONS)).collect()
    before, after = ({r.chunk_id for r in rows if r.page_id == 1 and r.valid_from_version == v} for v in (1, 3))
    assert len(before) > 30 and len(before - after) <= 4 and len(after - before) <= 4
    assert {r.since_version for r in rows if r.page_id == 1 and r.valid_from_version == 7} == {7}
    assert {r.chunk_id for r in rows if r.valid_from_version == 1 and r.removed} == before - after
    repeated = [r for r in rows if r.page_id == 2 and r.valid_to_version is None]
    assert {r.since_version for r in repeated} == {2} and len({r.chunk_id for r in repeated}) == len(repeated)


def test_current_chunks_rebuild_the_articles(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    texts = {r.page_id: r.text_cleaned for r in corpus.cleaned_articles(spark, folder).where("text_cleaned != ''").collect()}
    rebuilt = {}
    for r in retrieval.edit_stable_chunks(spark, folder).orderBy("parent_id", "chunk_index").collect():
        text = rebuilt.get(r.parent_id, "")
        rebuilt[r.parent_id] = text + r.chunk_text[min(100, len(text)):]
    assert rebuilt == texts


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_contributor_estimates_are_close(spark, data_dir, table):
    folder = os.path.join(data_dir, table)
    rows = corpus.articles_from_dump(corpus.dump_pages(spark, folder), keep=("snapshot",))
    names = {s: {r[0] for r in rows.where(F.col("snapshot") == s).select("contributor_name").collect()} - {None} for s in (1, 2, 3)}
    found = {tuple(r.snapshots): r.contributors for r in corpus.contributors_across_snapshots(spark, folder).collect()}
    assert len(found) == 7
    for chosen, estimate in found.items():
        assert estimate == pytest.approx(len(set().union(*(names[s] for s in chosen))), rel=0.05)
    assert [r.contributors for r in corpus.contributors_across_snapshots(spark, folder, [[9]]).collect()] == [0]
