"""Links between articles, how important they make each article (PageRank), and links that are missing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.markup import strip_markup
from tessera.functions.text import WHITESPACE_RUN, tokens
from tessera.session import materialize

# A link without brackets inside it; what is linked ends at the first '|' or '#'.
_LINK = r"\[\[([^\[\]]*)\]\]"
_TARGET = "^[^|#]*"
#: Steps between two comparisons of the ranks; each writes them and so cuts their lineage.
STEPS = 8
#: Titles are marked in so many bits, in maps of ``MAP_BITS`` each, whatever their number.
MARK_BITS, MAP_BITS = 1 << 26, 1 << 15


def title_key(title: Column) -> Column:
    """A title as links write it: underscores are spaces, runs count once, the first letter is a capital."""
    spaced = F.trim(F.regexp_replace(title, WHITESPACE_RUN.replace("[", "[_", 1), " "))
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.substr(spaced, F.lit(2)))


def article_links(articles: DataFrame, redirects: DataFrame) -> DataFrame:
    """``source`` and ``target`` page ids of every link that leads to another article, once each.

    ``articles`` has ``page_id``, ``title`` and ``text``; ``redirects`` has ``page_id``, ``title`` and
    ``target_title``. A title that no article has is followed over one redirect. Where several pages share a
    title, the one with the lowest id counts.
    """
    pages = articles.groupBy(title_key(F.col("title")).alias("key")).agg(F.min("page_id").alias("target"))
    led = (redirects.groupBy(title_key(F.col("title")).alias("from"))
           .agg(F.min_by(title_key(F.col("target_title")), "page_id").alias("key")).join(pages, "key")
           .select(F.col("from").alias("key"), "target").join(pages, "key", "left_anti"))
    written = F.explode(F.regexp_extract_all("text", F.lit(_LINK), 1))
    links = (articles.select(F.col("page_id").alias("source"), written.alias("link"))
             .select("source", title_key(F.regexp_extract("link", _TARGET, 0)).alias("key")).distinct())
    return links.join(pages.unionByName(led), "key").where("source != target").select("source", "target").distinct()


def link_rank(articles: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """``page_id``, ``title``, ``links_out``, ``links_in`` and ``rank`` of every article; ranks sum to 1.

    A reader follows a random link with probability ``damping`` and else starts anew at any article,
    as always after an article without links. Both restarts are alike, so the ranks are the solution
    of ``x = 1 + damping * (x / links_out of the articles that link here)``, scaled to a sum of 1:
    articles without links need no treatment of their own. Links stay partitioned by source in all
    steps, so a step shuffles one number per article only.
    """
    spark = articles.sparkSession
    links = materialize(links)
    out = links.groupBy("source").agg(F.count("*").alias("links_out"))
    shares = (links.join(out, "source").select("source", "target", (F.lit(damping) / F.col("links_out")).alias("share"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source").persist())
    # articles that nothing links to keep the value 1 and are left out
    values = materialize(links.groupBy("target").agg(F.lit(1.0).alias("value")))
    change = 1.0 if links.take(1) else 0.0
    while change > tolerance:
        new = values
        for _ in range(STEPS):
            new = (shares.join(new.withColumnRenamed("target", "source"), "source", "left")
                   .groupBy("target").agg((1 + F.sum(F.col("share") * F.coalesce("value", F.lit(1.0)))).alias("value")))
        new = materialize(new)
        change = (new.join(values.withColumnRenamed("value", "old"), "target")
                  .agg(F.max((F.col("value") - F.col("old")) / F.col("value"))).first()[0])
        values = new
    shares.unpersist()
    into = links.groupBy("target").agg(F.count("*").alias("links_in"))
    none = F.lit(0).cast("bigint")
    ranked = materialize(articles.select("page_id", "title").join(out.withColumnRenamed("source", "page_id"), "page_id", "left")
                         .join(into.join(values, "target").withColumnRenamed("target", "page_id"), "page_id", "left")
                         .select("page_id", "title", F.coalesce("links_out", none).alias("links_out"),
                                 F.coalesce("links_in", none).alias("links_in"), F.coalesce("value", F.lit(1.0)).alias("value")))
    total = ranked.agg(F.sum("value")).first()[0]
    return ranked.withColumn("rank", F.col("value") / F.lit(total)).drop("value")


def _marks(words: np.ndarray, length: int) -> np.ndarray:
    """The bit of every run of ``length`` words, from the hashes of the words."""
    n = max(len(words) - length + 1, 0)
    h = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i: i + n]
    return ((h ^ (h >> np.uint64(32))) % np.uint64(MARK_BITS)).astype(np.int64)


def _maybe_titles(texts: DataFrame, named: DataFrame) -> DataFrame:
    """``page_id``, ``phrase`` and its ``mentions`` for the phrases of ``texts`` whose bit some title has.

    ``texts`` and ``named`` have ``words``, the titles also their ``length``. All titles are among the phrases, other
    phrases only by chance, so few of a text's phrases are shuffled.
    """
    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"bit": [_marks(pd.util.hash_array(words), len(words))[0] for words in batch["words"]]}, dtype="int64")

    maps = (named.select("words").mapInPandas(marked, "bit bigint").groupBy(F.expr(f"bit div {MAP_BITS}").alias("map"))
            .agg(F.bitmap_construct_agg(F.col("bit") % MAP_BITS).alias("bits")).collect())  # at most MARK_BITS in all
    marks = np.zeros((MARK_BITS // MAP_BITS, MAP_BITS // 8), dtype=np.uint8)
    for row in maps:
        marks[row["map"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    marks = marks.ravel()
    lengths = [r.length for r in named.select("length").distinct().collect()]  # no more than a title has letters

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["words"].map(len).to_numpy(dtype=np.int64)
            if not sizes.sum():
                continue
            words, page = np.concatenate(batch["words"].to_numpy()), np.repeat(np.arange(len(batch)), sizes)
            hashes, end = pd.util.hash_array(words), np.cumsum(sizes)[page]
            for length in lengths:
                bit = _marks(hashes, length)
                at = np.flatnonzero(marks[bit >> 3] >> (bit & 7) & 1)
                at = at[at + length <= end[at]]  # a phrase ends within its text
                phrases = pd.DataFrame({"page_id": batch["page_id"].to_numpy()[page[at]],
                                        "phrase": [" ".join(words[i: i + length]) for i in at]})
                yield phrases.groupby(["page_id", "phrase"]).size().reset_index(name="mentions").astype({"phrase": object})

    return texts.mapInPandas(found, f"page_id {dict(texts.dtypes)['page_id']}, phrase string, mentions bigint")


def missing_links(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Articles that name another article's title in their cleaned text without linking to it.

    ``articles`` has ``page_id``, ``title`` and ``text``, ``links`` the ``source`` and ``target`` ids of existing
    links. Titles and texts are compared word by word, without case or punctuation. Of articles with
    equal titles only the one with the lowest id is suggested. ``mentions`` counts the places where the title starts,
    also inside longer titles.

    Texts are cut into phrases of the lengths that titles have. Those that may be a title go on, and an equality
    join finds which are.
    """
    named = (articles.groupBy(title_key(F.col("title")).alias("key")).agg(F.min_by(F.struct("page_id", "title"), "page_id").alias("page"))
             .select(F.col("page.page_id").alias("target_page_id"), F.col("page.title").alias("target_title"),
                     tokens(F.col("page.title")).alias("words")).where(F.size("words") > 0))
    named = materialize(named.withColumn("length", F.size("words")).withColumn("phrase", F.array_join("words", " ")))
    texts = articles.where("page_id is not null").select("page_id", tokens(strip_markup(F.col("text"))).alias("words"))
    spoken = _maybe_titles(texts, named)
    found = (spoken.join(named.select("phrase", "target_page_id"), "phrase").where("page_id != target_page_id")
             .groupBy("page_id", "target_page_id").agg(F.sum("mentions").alias("mentions"))
             .join(links.select(F.col("source").alias("page_id"), F.col("target").alias("target_page_id")), ["page_id", "target_page_id"], "left_anti"))
    return (found.join(articles.select("page_id", "title"), "page_id").join(named.select("target_page_id", "target_title"), "target_page_id")
            .select("page_id", "title", "target_page_id", "target_title", "mentions"))
