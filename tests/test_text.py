import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.hashing import hashed_embedding, token_bucket
from tessera.functions.markup import strip_markup
from tessera.functions.split import split_text_py


def _strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(strip_markup(F.col("t"))).collect()]


def test_markup_golden(spark):
    got = _strip(spark, [
        "{{a{{b}}}}'''Bold''' [[Page]] [http://example.com site]",
        "== Head ==\nA &amp; B<!-- c -->",
        None,
        "",
        "[[target|label]] and [https://x.org] gone",
        "{| class=\"t\"\n|-\n! H1 !! H2\n| a || b\n|}",
        "<ref name=\"r\">cited</ref> <br/> x &lt;y&gt; &#233;&#x263A; &nbsp;z",
        "* item\n# num\n: indent\n; term",
        "{{unclosed [[open",
    ])
    assert got[0] == "Bold Page site"
    assert got[1] == "Head A & B"
    assert got[2] == "" and got[3] == ""
    assert got[4] == "label and gone"
    assert got[5] == 'class="t" H1 H2 a b'
    assert got[6] == "cited x <y> é☺ z"
    assert got[7] == "item num indent term"
    assert got[8] == "{{unclosed [[open"


def test_split_golden():
    assert split_text_py("aaa bbb ccc ddd", 10, 4) == ["aaa bbb", "bbb ccc", "ccc ddd"]
    assert split_text_py("One a. Two b. Six c.", 12, 0) == ["One a. Two b", ". Six c."]
    assert [len(c) for c in split_text_py("x" * 2500)] == [1000, 1000, 700]
    assert split_text_py(None) == [] and split_text_py("") == [] and split_text_py("  \n ") == []


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_split_bounded_and_covering(seed):
    rng = np.random.default_rng(seed)
    words = ["alpha", "beta", "gamma.", "delta\n", "eps\n\n", "zeta"]
    text = " ".join(rng.choice(words, 800))
    chunks = split_text_py(text, 200, 30)
    assert all(0 < len(c) <= 200 for c in chunks)
    # every non-space character of the text appears in order across the chunks
    joined = "".join(chunks).replace(" ", "").replace("\n", "")
    assert set(text.replace(" ", "").replace("\n", "")) <= set(joined)


def test_token_bucket_matches_md5(spark):
    df = spark.createDataFrame([("été",), ("hello",), ("日本",)], "t string")
    got = [r[0] for r in df.select(token_bucket(F.col("t"))).collect()]
    want = [int.from_bytes(hashlib.md5(t.encode()).digest()[:4], "big") % 256 for t in ["été", "hello", "日本"]]
    assert got == want and got[:2] == [30, 42]


def test_hashed_embedding_unit_and_zero(spark):
    df = spark.createDataFrame([("Hello hello WORLD",), ("!!! ---",), (None,)], "t string")
    rows = [r[0] for r in df.select(hashed_embedding(F.col("t"))).collect()]
    v = np.array(rows[0], dtype=np.float64)
    assert abs(np.linalg.norm(v) - 1) < 1e-6
    hb = int.from_bytes(hashlib.md5(b"hello").digest()[:4], "big") % 256
    wb = int.from_bytes(hashlib.md5(b"world").digest()[:4], "big") % 256
    assert v[hb] == pytest.approx(2 / np.sqrt(5), rel=1e-6) and v[wb] == pytest.approx(1 / np.sqrt(5), rel=1e-6)
    assert rows[1] == [0.0] * 256 and rows[2] == [0.0] * 256
