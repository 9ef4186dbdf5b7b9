"""Suggested links against a plain search for every title in every text."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.markup import strip_markup
from tessera.operators.links import _maybe_titles, missing_links, title_key
from tessera.plans import corpus


def _words(text):
    return "".join(c if c.isalpha() or c.isdecimal() else " " for c in text or "").lower().split()


def _missing(articles, links):
    """``articles`` as (page_id, title, title as links write it, cleaned text)."""
    pages = {key: (page_id, title) for page_id, title, key, _ in sorted(articles, reverse=True)}
    titles = [(target, name, f" {' '.join(_words(name))} ") for target, name in pages.values() if _words(name)]
    found = set()
    for page_id, title, _, text in articles:
        spaced = f" {' '.join(_words(text))} "
        for target, name, phrase in titles:
            n = sum(spaced.startswith(phrase, i) for i in range(len(spaced))) if phrase in spaced else 0
            if n and target != page_id and (page_id, target) not in links:
                found.add((page_id, title, target, name, n))
    return found


def test_by_hand(spark):
    articles = [(1, "Ash tree", "An elm, an Elm\nand old-oak: OLD  oak old oak. [[Fir]] fir"), (2, "Elm", "ash. Tree! '''elm''' ash"),
                (3, "Fir", None), (4, "Old oak", "oak"), (5, "Elm", "elm"), (6, "?!", "?! ash tree ash tree"), (7, "Oak old oak", "")]
    rows = spark.createDataFrame(articles, "page_id bigint, title string, text string")
    links = spark.createDataFrame([(1, 3)], "source bigint, target bigint")
    assert {tuple(r) for r in missing_links(rows, links).collect()} == {
        (1, "Ash tree", 2, "Elm", 2), (1, "Ash tree", 4, "Old oak", 3), (1, "Ash tree", 7, "Oak old oak", 2),
        (2, "Elm", 1, "Ash tree", 1), (5, "Elm", 2, "Elm", 1), (6, "?!", 1, "Ash tree", 2)}
    assert missing_links(rows.limit(0), links).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dump_matches_a_plain_search(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    articles, links = corpus.linked_articles(spark, folder)
    rows = articles.select("page_id", "title", title_key(F.col("title")), strip_markup(F.col("text"))).collect()
    found = [tuple(r) for r in corpus.missing_link_suggestions(spark, folder).collect()]
    assert found and len(found) == len(set(found))
    assert set(found) == _missing([tuple(r) for r in rows], {tuple(r) for r in links.collect()})


def test_only_phrases_that_may_be_titles_are_joined(spark):
    texts = spark.createDataFrame([(1, [f"w{i}" for i in range(5000)] + ["old", "oak"]), (2, ["old"]), (3, ["oak", "old", "oak"])],
                                  "page_id bigint, words array<string>")
    named = spark.createDataFrame([(["old", "oak"], 2), (["elm"], 1)], "words array<string>, length int")
    found = [tuple(r) for r in _maybe_titles(texts, named).collect()]
    assert {(1, "old oak", 1), (3, "old oak", 1)} <= set(found) and len(found) < 10
