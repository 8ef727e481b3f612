"""The corpus stages on documents with columns whose names the stages use themselves."""

import pytest

from tessera.llm.decontaminate import drop_contaminated
from tessera.llm.mixing import in_mixed_order, mix_documents
from tessera.llm.ngram_join import drop_near_duplicates

PASSAGE = "one two three four five six seven eight nine ten eleven"
NAMES = ["id", "h", "n", "row", "shard", "place", "hits", "items", "text_hash", "pass", "mix_shard"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, f"so {PASSAGE} it is", "a"), (2, "quite another text " * 5, "a"), (3, None, None), (4, "", "b"), (4, "", "b"), (None, PASSAGE, "b"),
            (6, "quite another text " * 5, "b"), (7, "x " * 500, "b")]
    return spark.createDataFrame([(*r, *range(len(NAMES))) for r in rows], "doc_id long, text string, source string, " + ", ".join(f"`{n}` int" for n in NAMES))


def test_drop_contaminated(spark, docs):
    items = spark.createDataFrame([("i", PASSAGE.upper()), ("j", None), (None, "quite another text")], "item_id string, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 4, 6, 7]
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_drop_near_duplicates(docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {2, 7, 1} <= {r.doc_id for r in kept.collect()} and 6 not in {r.doc_id for r in kept.collect()}


def test_mix_documents(docs):
    placed = mix_documents(docs, placed=True)
    assert sorted(placed.columns) == sorted(docs.columns + ["mix_place"])
    again = mix_documents(docs)
    assert again.columns == docs.columns
    in_order = [r.doc_id for r in in_mixed_order(placed).collect()]
    assert in_order == [r.doc_id for r in again.collect()] and set(in_order) >= {1, 2}
