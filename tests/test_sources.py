import bz2
import os

from pyspark.sql import functions as F

from tessera.operators.articles import articles_from_dump
from tessera.sources.dump import read_dump
from tessera.sources.jsonl import read_jsonl, write_jsonl
from tessera.schemas import ARTICLE_DDL


def _page(i, revisions, ns=0, redirect=None):
    red = f'<redirect title="{redirect}" />' if redirect else ""
    return f"<page><title> Page &amp; {i} </title><ns>{ns}</ns><id>{i}</id>{red}{revisions}</page>"


def _rev(rid, ts, text, user="u", ip=None):
    who = f"<username>{user}</username><id>7</id>" if ip is None else f"<ip>{ip}</ip>"
    body = f'<text bytes="{len(text)}">{text}</text>' if text is not None else '<text bytes="0" />'
    return f"<revision><id>{rid}</id><timestamp>{ts}</timestamp><contributor>{who}</contributor><comment>c</comment>{body}</revision>"


def test_bz2_dump_read_in_parallel(spark, tmp_path):
    pages = []
    for i in range(400):
        revs = _rev(i * 10, "2024-01-02T03:04:05Z", f"  text {i} with &lt;tag&gt; \t") + \
            _rev(i * 10 + 1, "2024-02-02T03:04:05Z", f"newer {i}", ip="10.0.0.1")
        pages.append(_page(i, revs if i % 50 else "", ns=0 if i % 7 else 4, redirect="R" if i % 11 == 0 else None))
    xml = "<mediawiki><siteinfo><sitename>s</sitename></siteinfo>\n" + "\n".join(pages) + "\n</mediawiki>\n"
    path = os.path.join(tmp_path, "dump.xml.bz2")
    with open(path, "wb") as f:
        f.write(bz2.compress(xml.encode("utf-8")))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_dump(spark, path)
        assert df.rdd.getNumPartitions() > 1
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.id for r in rows) == list(range(400))
    r1 = next(r for r in rows if r.id == 1)
    assert r1.title == " Page & 1 " and r1.revision[0].text._VALUE == "  text 1 with <tag> \t"
    assert r1.revision[1].contributor.ip == "10.0.0.1"
    assert next(r for r in rows if r.id == 50).revision == []
    arts = articles_from_dump(df.withColumn("snapshot", F.lit(1)), pick="latest", keep=("snapshot",)).collect()
    ids = {a.page_id for a in arts}
    assert all(i % 7 and i % 11 and i % 50 for i in ids)
    a1 = next(a for a in arts if a.page_id == 1)
    assert (a1.revision_id, a1.timestamp, a1.contributor_name, a1.text_length) == (11, "2024-02-02 03:04:05", "10.0.0.1", 7)


def test_jsonl_round_trip(spark, scratch):
    rows = [(1, "t", 2, None, None, None, "tab\tand 😀 and é", 14, None), (2, "", None, "2024-01-01 00:00:00", 3, "x", "", 0, "c"),
            (3, None, 5, None, None, None, "y" * 70000, 70000, None)]
    df = spark.createDataFrame(rows, ARTICLE_DDL)
    write_jsonl(df, f"{scratch}/staged", batch_size=1)
    write_jsonl(df, f"{scratch}/staged", batch_size=1)
    back = read_jsonl(spark, f"{scratch}/staged", ARTICLE_DDL)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    local = f"{scratch}/staged".removeprefix("file:")
    files = [f for f in os.listdir(local) if f.endswith(".json")]
    # only the second write's files remain, each holding at most batch_size rows
    assert len({f.split("-", 2)[2] for f in files}) == 1
    assert all(sum(1 for _ in open(os.path.join(local, f), encoding="utf-8")) <= 1 for f in files)
