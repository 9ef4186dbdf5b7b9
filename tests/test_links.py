"""Article links and ranks against a dense solution."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.links import article_links, link_rank
from tessera.plans import corpus

ARTICLES = "page_id bigint, title string, text string"


def _key(title):
    title = re.sub(r"[\s_]+", " ", title).strip(" ")
    return title[:1].upper() + title[1:]


def _ranks(articles, redirects):
    """links_out, links_in and rank by page id, from the whole matrix of links."""
    pages, led = {}, {}
    for page_id, title, _ in sorted(articles, reverse=True):
        pages[_key(title)] = page_id
    for _, title, target in sorted(redirects, reverse=True):
        led[_key(title)] = _key(target)
    place = {page_id: i for i, (page_id, *_) in enumerate(articles)}
    linked = np.zeros((len(articles), len(articles)))
    for page_id, _, text in articles:
        for link in re.findall(r"\[\[([^\[\]]*)\]\]", text or ""):
            key = _key(re.split("[|#]", link)[0])
            target = pages.get(key, pages.get(led.get(key)))
            if target not in (None, page_id):
                linked[place[page_id], place[target]] = 1
    out, n = linked.sum(axis=1), len(articles)
    moves = np.where(out[:, None] > 0, linked / np.maximum(out, 1)[:, None], 1 / n)
    rank = np.linalg.solve(np.eye(n) - 0.85 * moves.T, np.full(n, 0.15 / n))
    return {page_id: (out[i], linked[:, i].sum(), rank[i]) for page_id, i in place.items()}


def _compare(found, want):
    assert {r.page_id: (r.links_out, r.links_in) for r in found} == {k: v[:2] for k, v in want.items()}
    for r in found:
        assert r.rank == pytest.approx(want[r.page_id][2], rel=1e-6)
    assert sum(r.rank for r in found) == pytest.approx(1)


def test_redirects_repeats_and_pages_without_links(spark):
    articles = [
        (1, "Ash tree", "[[elm]] [[Elm|the elm]] [[ Elm#Bark ]] [[ash_ tree]] [[File:x|[[Fir]]]] [[nowhere]]"),
        (2, "Elm", "[[Ulmus]] [[Old  name]] [[twice]]"), (3, "Fir", None), (4, "Twice", "[[Fir]]"), (5, "Twice", ""),
        (6, "Pine", "[[]] [[#top]] [[a]b]] [[Two steps]]")]
    redirects = [(10, "Old name", "ash tree"), (9, "Ulmus", "Twice"), (11, "Ulmus", "Fir"), (12, "Elm", "Fir"),
                 (13, "Two steps", "Ulmus"), (14, "Lost", "Nowhere")]
    rows = spark.createDataFrame(articles, ARTICLES)
    links = article_links(rows, spark.createDataFrame(redirects, "page_id bigint, title string, target_title string"))
    assert {tuple(r) for r in links.collect()} == {(1, 2), (1, 3), (2, 4), (2, 1), (4, 3)}
    _compare(link_rank(rows, links).collect(), _ranks(articles, redirects))


def test_articles_without_any_links_rank_alike(spark):
    rows = spark.createDataFrame([(i, str(i), "") for i in range(4)], ARTICLES)
    none = spark.createDataFrame([], "source bigint, target bigint")
    assert [r["rank"] for r in link_rank(rows, none).collect()] == [0.25] * 4
    assert link_rank(rows.limit(0), none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dump_ranks_match_a_dense_solution(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    articles = corpus.dump_ingest(spark, folder).select("page_id", "title", "text").collect()
    moved = (corpus.dump_pages(spark, folder).where("snapshot = 3 and ns = 0 and redirect._title is not null")
             .select("id", "title", F.col("redirect._title")).collect())
    _compare(corpus.article_link_rank(spark, folder).collect(), _ranks([tuple(r) for r in articles], [tuple(r) for r in moved]))
