"""Runs of words against trying every period at every place."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.runs import collapse_runs, find_runs


def every_run(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            i = max(i, start + 1)
    return sorted(found)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=12), st.lists(st.integers(0, 2), min_size=1, max_size=7),
       st.integers(0, 60), st.lists(st.integers(0, 2), max_size=12))
def test_find_runs(before, period, length, after):
    words = before + (period * 60)[:length] + after
    assert find_runs(words) == every_run(words)


def test_collapse_runs(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "b a a a a a a b", "x " + "é ü\t" * 4 + "é y", "no run here at all",
             "w w " * 6, "word " * 200_000]
    for _ in range(150):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 3) for _ in range(rng.randrange(1, 60))]
        for _ in range(rng.randrange(3)):
            at, p = rng.randrange(len(words)), rng.randrange(1, 9)
            words[at:at] = (words[at:at + p] * 9)[:rng.randrange(3, 50)]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    rows = list(enumerate(texts)) + [(None, "a " * 9), (4, "a a"), (4, "a a")]
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id int, text string, runs string, start int")
    got = collapse_runs(docs).collect()
    want = []
    for i, text in rows:
        words = (text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = [(0, len(words), 1)] if len(words) > 1000 else every_run(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        want.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=key) == sorted(want, key=key)
    assert sum(bool(r.runs) for r in got) > 50
    assert collapse_runs(docs.limit(0)).collect() == []
