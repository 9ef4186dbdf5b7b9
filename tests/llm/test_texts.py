"""Text operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import bpe, hidden_markov, labelled, near_duplicates, packing, quality, token_files, tokens, toxicity
from tessera.llm.jobs import tokenizer_file

# Made-up texts, some odd on purpose: white space of all kinds, special tokens, no spaces, none at all.
ODD = [None, "", " ", "a  b \n\n c ", "it's DON'T I'll", "hi <|endoftext|>\n\n<|endoftext|>x", "日本語 テスト 1234", "é é ´ x\x1cy　z",
       "a" * 3001, "=-=-=--==--=-", "word " * 9000, "same text", "same text"]
ROWS = "doc_id bigint, text string, label string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice(" \n'sab.,1é<") for _ in range(rng.randint(1, 40))) for _ in range(200)]
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], ROWS)


def _library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_automaton_gives_the_library_s_ids_and_decodes_them(docs):
    library = _library("byte_bpe_50k.json")
    rows = bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json")).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ",".join(map(str, ids)) and r.n_tokens == len(ids) and r.decoded == (r.text or "")


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, docs, scratch, bits):
    library = _library("byte_bpe_50k.json")
    token_files.write_token_files(docs, scratch, tokenizer_file("byte_bpe_50k.json"), bits=bits)
    start = 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = token_files.read_token_files(spark, scratch).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_packing_places_every_id_once(docs):
    library = _library("word_bpe_49k.json")
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), size=64).toPandas()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == library.encode(texts.pop(doc_id) or "", add_special_tokens=False).ids + [2]
    assert not texts
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        ends = window["length"].cumsum()
        assert (window["offset"] == ends - window["length"]).all()
        assert ends.iloc[-1] <= 64 and not ends.iloc[-1] & (ends.iloc[-1] - 1)


def test_one_row_stays_of_repeated_ids_and_of_copies_without_an_id(spark, scratch):
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in ("ash", "elm", "fir"))
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (3, three), (None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{scratch}/docs"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (None, two), (3, three), (None, None)], key=str)


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("block", "few"), [(1_000, 16), (12, 3)])
def test_near_duplicates_match_brute_force(spark, docs, monkeypatch, block, few):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)  # small blocks make every large-group step run
    monkeypatch.setattr(near_duplicates, "FEW", few)
    rng = random.Random(1)
    base = [[rng.choice("abcdefghij") * rng.randint(1, 9) + str(rng.randint(0, 99)) for _ in range(60)] for _ in range(5)]
    copies = []
    for words in base:
        for _ in range(25):
            edited = [w if rng.random() > rng.choice([0, 0.03, 0.06]) else "new" + str(rng.random()) for w in words]
            copies.append(" ".join(edited))
    rows = docs.union(spark.createDataFrame([(1000 + i, t, "x", None) for i, t in enumerate(copies)], ROWS))
    texts = {r.doc_id: _shingles(r.text, 2) for r in rows.collect()}
    group = {i: i for i in texts}
    for _ in range(len(texts)):
        before = dict(group)
        for a, x in texts.items():
            for b, y in texts.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(rows, width=2).collect()}
    assert found == {i: (len(texts[i]), group[i]) for i in texts}


def test_links_grow_with_the_copies_and_not_with_their_pairs(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"w{rng.randint(0, 10 ** 6)}" for _ in range(80)]
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    links, whole = [], near_duplicates.components
    monkeypatch.setattr(near_duplicates, "components", lambda df: links.append(df.count()) or whole(df))
    most = []
    for n in (500, 2_000):
        copies = [(i, " ".join(words[:at] + [f"new{i}"] + words[at + 1:])) for i in range(n) for at in [rng.randrange(80)]]
        links.clear()
        found = near_duplicates.near_duplicates(spark.createDataFrame(copies, "doc_id bigint, text string"))
        assert found.select("component_id").distinct().count() == 1
        most.append(max(links))
    assert most[1] < 6 * most[0] and most[1] < 6 * 2_000


def test_language_model_adds_up_and_beats_word_counts(spark, docs):
    rng = random.Random(2)
    kinds = [["red", "blue", "green", "pink"], ["un", "deux", "trois", "cinq"]]
    texts = [" ".join(rng.choice(kinds[i % 2]) for _ in range(40)) for i in range(300)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    scores = hidden_markov.score_texts(rows, F.col("doc_id") % 5 == 0).toPandas()
    assert scores["train_tokens"].unique().tolist() == [240 * 41]
    held = scores[scores["held_out"]]
    assert (held["score"] - held["base_score"]).mean() > 5  # log10: the kind of a text gives half of each word
    odd = hidden_markov.score_texts(docs, F.lit(False)).toPandas()
    assert np.isfinite(odd["score"]).all() and len(odd) == docs.count()
    assert hidden_markov.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_every_training_text_counts_in_every_round(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["ash", "birch", "cedar", "elm", "fir"], k=rng.randint(1, 300)))) for i in range(60)]
    texts = hidden_markov.encoded(spark.createDataFrame(rows, "doc_id bigint, text string"), F.lit(False)).cache()
    shares = np.full(hidden_markov.CLASSES, 1 / hidden_markov.CLASSES)
    model = hidden_markov.HiddenMarkov(shares)
    segments = hidden_markov._segments([r[0] for r in texts.where("codes is not null").select("classes").collect()])
    for _ in range(hidden_markov.ROUNDS):
        model.update(*model.expected(*segments))
    trained = hidden_markov.train(texts, shares)
    np.testing.assert_allclose(trained.ratios, model.ratios, rtol=1e-6)
    np.testing.assert_allclose(trained.moves, model.moves, rtol=1e-6)


def test_forward_recursion_is_the_sum_over_all_paths():
    from itertools import product

    shares = np.zeros(hidden_markov.CLASSES)
    shares[[1, 2, hidden_markov.END]] = 0.5, 0.3, 0.1
    model = hidden_markov.HiddenMarkov(shares)
    text = np.array([1, 2, 2, hidden_markov.END])
    total = 0.0
    for path in product(range(hidden_markov.STATES), repeat=len(text)):
        p = model.start[path[0]] * model.ratios[text[0], path[0]]
        for t in range(1, len(text)):
            p *= model.moves[path[t - 1], path[t]] * model.ratios[text[t], path[t]]
        total += p
    assert model.log10_gains([text, text[:1]])[0] == pytest.approx(np.log10(total))


@pytest.mark.parametrize("operator", [quality, toxicity])
def test_classifiers_tell_held_out_texts_apart(spark, docs, operator):
    rng = random.Random(3)
    # invented texts; the words of class 1 stand for whatever the labels mark
    plain = ["river", "stone", "garden", "window", "evening", "letter", "bread", "music"]
    marked = ["GRUMBLE!!", "snarlish", "snarlful"]
    rows = [(i, " ".join(rng.choice(plain + (marked if i % 3 == 0 else [])) for _ in range(60)), int(i % 3 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, mark int")
    labels = table.where("doc_id % 4 > 0").select("doc_id", "mark")
    model = operator.train(table, labelled.labelled_texts(table, labels, "mark"))
    held = table.where("doc_id % 4 = 0").withColumn("p", model.score(F.col("text"))).toPandas()
    assert ((held["p"] >= 0.5) == (held["mark"] == 1)).mean() > 0.97
    odd = docs.select(model.score(F.col("text")).alias("p")).toPandas()["p"]
    assert odd.between(0, 1).all() and len(odd) == docs.count()
    without = operator.train(docs.limit(0), labelled.labelled_texts(docs, labels.limit(0), "mark"))
    assert docs.select(without.score(F.col("text")).alias("p")).where("p between 0 and 1").count() == docs.count()


def test_disguised_words_are_restored(spark):
    corpus = spark.createDataFrame([("the idiot met a loser and a moron in the idiot town",)] * 5, "text string")
    letters = toxicity.letter_model(corpus)
    for written in ("1d10t", "idiooot", "i.d.i.o.t", "IDI0T"):
        assert toxicity.restore(written, letters) == "idiot"


def test_very_long_words_are_restored_in_time_that_grows_with_their_length(spark):
    corpus = spark.createDataFrame([("the idiot met a loser and a moron in the idiot town",)] * 5, "text string")
    letters = toxicity.letter_model(corpus).tolist()
    piece = "theidi0tmetal0serandam0ron"
    assert toxicity.restore(piece * 400, letters) == piece.replace("0", "o") * 400
    seconds = []
    for n in (4_000, 40_000):
        start = time.perf_counter()
        toxicity.restore(piece * n, letters)
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 25 * seconds[0]


def test_quoted_and_doubled_disguises_are_read(spark):
    corpus = spark.createDataFrame([("the idiot met a loser and a moron in the idiot town",)] * 5, "text string")
    reader = toxicity.Reader(toxicity.letter_model(corpus), {}, set)
    plain = set(toxicity._spellings("idiot"))
    for written in ('"1d10t"', '"i.d.i.o.t"', "iddiiott", "(1d10t)", "!d10t"):  # made-up disguises
        assert plain <= reader.read(f"an {written} here")[1], written


def test_spaced_out_words_are_told_apart(spark):
    corpus = spark.createDataFrame([("you are a fool and an idiot in a class of your own",)] * 5, "text string")
    reader = toxicity.Reader(toxicity.letter_model(corpus), toxicity.word_costs(corpus), set)
    for text, word in (("you are a i d i o t", "idiot"), ("y o u i d i o t", "idiot"), ("i d i o t", "idiot"), ("a c l a s s", "class")):
        assert set(toxicity._spellings(word)) in reader.read(text), text  # made-up insults


def test_bounded_memo():
    memo = tokens.Memo(len, limit=2)
    assert [memo[w] for w in ("a", "bb", "ccc", "a")] == [1, 2, 3, 1] and len(memo) <= 2


def test_quality_with_tasks_that_have_no_rows(spark):
    docs = spark.createDataFrame([("plain words here", 1), ("x x x x", 0)], "text string, label int").repartition(1)
    spread = docs.union(docs.where("length(text) < 0"))  # the second half of the tasks stays empty
    scores = [r[0] for r in spread.select(quality.train(spread, spread).score(spread["text"])).collect()]
    assert len(scores) == 2 and all(0 <= s <= 1 for s in scores)


def test_every_labelled_text_is_learnt_from(spark):
    docs = spark.range(20_050).selectExpr("id AS doc_id", "concat('text ', id) AS text", "CAST(id % 2 AS int) AS mark")
    found = labelled.labelled_texts(docs, docs.select("doc_id", "mark"), "mark")
    assert found.distinct().count() == 20_050


def test_words_of_unlabelled_texts_tell_where_spaced_out_words_end(spark):
    docs = spark.createDataFrame([("a fine day", 0), ("an idiot came", 1)], "text string, label int")  # made-up insult
    more = docs.select("text").union(spark.createDataFrame([("harbour",)] * 3, "text string"))
    assert "harbour" in toxicity.train(more, docs)._words
