"""Toxicity and quality models on small corpora made for the test."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tessera.llm import quality, toxicity

WORDS = ["river", "stone", "walks", "under", "green", "light", "table", "seven", "cloud", "north"]


def sentence(rng, extra=()):
    w = [rng.choice(WORDS) for _ in range(8)] + list(extra)
    rng.shuffle(w)
    return " ".join(w).capitalize() + "."


def test_toxicity_finds_documents_and_sentences(spark):
    rng = random.Random(1)
    # "grobbel" and "snarf" are made-up insults
    rows = [(i, " ".join([sentence(rng) for _ in range(6)] + ([sentence(rng, [rng.choice(["grobbel", "snarfing", "snarfed"])])] if i % 4 == 0 else [])),
             int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] + ("x",) for r in rows] + [(900, None, "x"), (901, "", "x"), (902, "?!", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300] + [(None, 1), (5, None)], "doc_id long, toxic int")
    weights = toxicity.train(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, weights).collect()}
    held = [r for r in rows if r[0] >= 300]
    assert len(got) == 403 and np.mean([(got[i].score >= 0.5) == t for i, _, t in held]) > 0.95
    assert all("grobbel" in got[i].worst_sentence.lower() or "snarf" in got[i].worst_sentence.lower() for i, _, t in held if t and got[i].score >= 0.5)
    assert got[900].score == got[901].score == got[902].score == 0 and got[900].worst_sentence is None
    once, often = toxicity.score(pa.array(["Snarfed river.", "Snarfed river" + " river" * 500 + "."]), weights)[0]
    assert once == often
    assert toxicity.drop_toxic(docs, weights).columns == docs.columns
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train(docs.limit(0), labels)).collect() == []


def test_toxicity_learns_rare_words_of_many_documents(spark):
    # 40 made-up insults, each in 5 of 14,000 documents: as few as a word may be in to be learnt
    insults = [f"{a}{b}" for a in ("grob", "snar", "wulf", "quim", "zorb") for b in ("ax", "ep", "ib", "ol", "un", "ast", "erk", "ond")]
    rows = [(i, f"{WORDS[i % 10]} {WORDS[i // 10 % 10]}" + (f" {insults[i // 70 % 40]}" if i % 70 == 0 else ""), int(i % 70 == 0)) for i in range(14_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.train(docs.drop("toxic"), docs.drop("text"))
    plain, *scores = toxicity.score(pa.array(["river"] + [f"river {x}" for x in insults]), weights)[0]
    assert plain < 0.5 <= min(scores)


def test_toxicity_fit_needs_little_memory():
    rng = random.Random(4)
    texts = pa.array([" ".join(sentence(rng) for _ in range(200)) for _ in range(4000)])
    toxicity.fit(texts[:10], np.arange(10) % 2, epochs=1)  # tables kept between calls
    tracemalloc.start()
    toxicity.fit(texts, np.arange(4000) % 2, epochs=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * 6_400_000  # bytes a word


def test_quality_tells_text_from_junk(spark):
    rng = random.Random(2)
    good = lambda: " ".join(sentence(rng) for _ in range(rng.randint(3, 9)))
    junk = lambda: " ".join(rng.choice(WORDS).upper() + "!!" for _ in range(60))
    rows = [(i, junk() if i % 5 == 0 else good()) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None), (901, " ")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i, _ in rows if i % 5 and i < 300] + [(None, 1)], "doc_id long, quality int")
    prior, model = quality.train(docs, labels)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert 0.6 < prior < 0.95
    assert np.mean([(got[i] >= 0.7) == bool(i % 5) for i, _ in rows]) > 0.95 and got[900] == got[901] == 0
    assert quality.score_quality(docs.limit(0), []).collect() == []


def test_class_prior_comes_from_all_documents(spark):
    rng = random.Random(5)
    good = lambda: " ".join(sentence(rng) for _ in range(rng.randint(3, 9)))
    junk = lambda: " ".join(rng.choice(WORDS).upper() + "!!" for _ in range(60))
    # of the first 600 documents 80% are good, of all 2,400 only 40%
    rows = [(i, good() if (i % 5 if i < 600 else i % 15 < 4) else junk(), "x") for i in range(2400)]
    docs = spark.createDataFrame(rows + rows[:3] + [(None, good() * 200, "x")], "doc_id long, text string, features string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(600)], "doc_id long, quality int")
    prior, model = quality.train(docs, labels, pool=labels)
    assert abs(prior - 0.4) < 0.06
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(got[i] >= 0.7) == (text[-1] == ".") for i, text, _ in rows]) > 0.95
    assert quality.train(docs, labels.limit(0)) == quality.train(docs.limit(0), labels) == (0.5, [])
