"""Benchmark passages against a search of every window in every document."""

import re

from tessera.llm.decontaminate import drop_contaminated, find_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def brute(docs, items, n):
    out = {}
    for d, text in docs:
        w, hit, ids = low(text), set(), set()
        for i, item in items:
            v = low(item)
            for a in range(max(1, len(v) - n + 1)) if v and i is not None else ():
                win = v[a:a + n]
                for p in range(len(w) - len(win) + 1):
                    if w[p:p + len(win)] == win:
                        hit |= set(range(p, p + len(win)))
                        ids.add(i)
        if hit:
            out[(d, text)] = (sorted(ids), sorted(hit))
    return out


def check(spark, docs, items, n=10):
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame([(*x, "clash") for x in items], "item_id long, text string, word string")
    found = d.distinct().join(find_items(d, b, n), "doc_id").collect()
    hashes = {(r.doc_id, r.text): (r["items"], r.hits) for r in found if (r.doc_id, r.text) in brute(docs, items, n)}
    assert hashes == brute(docs, items, n)
    kept = {r.doc_id for r in drop_contaminated(d, b, n).collect()}
    assert kept == {i for i, _ in docs} - {i for i, _ in brute(docs, items, n)}


def test_cases(spark):
    passage = " ".join(f"w{i}" for i in range(14))
    docs = [(1, None), (2, ""), (3, passage), (4, passage.upper().replace(" ", ", ")), (5, "w1 w2 w3"),
            (6, "the the the " * 9), (7, "Ñandú é"), (8, "ñandú é"), (9, " ".join(f"w{i}" for i in range(9))),
            (10, "x " + " ".join(f"w{i}" for i in range(4, 14)) + " y"), (3, passage), (11, "a b " * 3000 + passage)]
    items = [(1, passage), (2, "Ñandú É"), (3, None), (4, "!!"), (5, "the the the the the the the the the the the"),
             (None, "w1 w2 w3"), (1, passage), (6, passage + " more")]
    check(spark, docs, items)
    check(spark, docs, [])
    check(spark, [], items)


def test_tables(spark, sf0001):
    read = lambda t, c: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{t}.parquet").select(c, "text").collect()]
    check(spark, read("documents", "doc_id"), read("benchmark", "item_id"))
