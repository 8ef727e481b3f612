"""Near-duplicate groups and repeated passages against plain Python over all documents."""

import re

from tessera.llm import ngram_join
from tessera.llm.ngram_join import drop_near_duplicates, similar_groups
from tessera.llm.repeats import drop_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    base = [f"w{i}" for i in range(60)]
    edit = lambda i: " ".join(base[:i] + ["changed"] + base[i + 1:])
    odd = [None, "", " \n", "one", "ONE", "one two three", " ".join(base), edit(0), edit(30), edit(59), "a b " * 2000, "a b " * 2001,
           " ".join(base[:13]), " ".join(base[1:13])]
    return rows + [(10_000 + i, t) for i, t in enumerate(odd)]


def groups(rows, n=5):
    sets = {}
    for i, t in rows:
        w = WORD.findall("".join(c.lower() if c < "\x80" else c for c in t or ""))
        sets[i] = {tuple(w[j:j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()
    root, seen = {i: i for i in sets}, {}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, s in sets.items():
        common = {}
        for x in s:
            for j in seen.setdefault(x, []):
                common[j] = common.get(j, 0) + 1
            seen[x].append(i)
        for j, k in common.items():
            if 100 * k >= 80 * (len(s) + len(sets[j]) - k):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_similar_groups(spark, sf0001):
    rows = corpus(spark, sf0001)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, set_id int")
    want = groups(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()} == want
    kept = drop_near_duplicates(docs.union(docs.filter("doc_id = 0")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in want.items() if i == c)
    assert similar_groups(docs.limit(0)).collect() == []


def test_half_equal_neighbours_are_not_compared(spark, monkeypatch):
    # made-up documents, each sharing a quarter of its words with the one before and a quarter with the next
    own = lambda i: " ".join(f"own{i}x{j}" for j in range(60))
    passage = lambda i: " ".join(f"shared{i % 80}x{j}" for j in range(30))
    docs = spark.createDataFrame([(i, f"{passage(i)} {own(i)} {passage(i + 1)}") for i in range(80)], "doc_id long, text string")
    sizes, links = [], ngram_join._links

    def counted(sets, groups, *rest):
        sizes.append((sets.count(), groups.count()))
        return links(sets, groups, *rest)
    monkeypatch.setattr(ngram_join, "_links", counted)
    monkeypatch.setattr(ngram_join, "_SLOTS", 64)  # as full as the table gets with a large corpus
    assert all(r.doc_id == r.component_id for r in similar_groups(docs).collect())
    assert sizes[0][0] > 40 and sizes[0][1] == 0


def test_drop_repeats(spark, sf0001):
    rows, first, want = sorted(corpus(spark, sf0001)), {}, {}
    for i, t in rows:
        w, cover = WORD.findall(t or ""), set()
        for j in range(len(w) - 12):
            if first.setdefault(tuple(w[j:j + 13]), i) < i:
                cover |= set(range(j, j + 13))
        want[i] = (len(w), len(cover), " ".join(x for j, x in enumerate(w) if j not in cover))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, starts string")
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeats(docs).collect()} == want
    assert drop_repeats(docs.limit(0)).collect() == []
