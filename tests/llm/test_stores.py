"""Vector search against all inner products; the token store as a round trip."""

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm import vector_search
from tessera.llm.token_store import Encoder, Shard, read_store, write_store
from tessera.llm.vector_search import _dealt, top_inner_products


def test_top_inner_products(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = np.floor(8 * rng.normal(size=(300, 6)))
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (None, [1.0])]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, vector array<double>, score int")
    got = sorted(tuple(r) for r in top_inner_products(df, df.filter("vec_id % 20 = 0"), 7).collect())
    want = []
    for q in range(0, 300, 20):
        best = sorted((-float(x[q] @ x[i]), i) for i in range(300) if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == want
    assert top_inner_products(df.limit(0), df.limit(0)).collect() == []
    monkeypatch.setattr(vector_search, "BLOCK", 4)  # 20 parts and,
    monkeypatch.setattr(vector_search, "SET", 1)  # with it, 4 sets
    assert sorted(tuple(r) for r in top_inner_products(df, df.filter("vec_id % 20 = 0"), 7).collect()) == want


def test_no_group_holds_all_queries(spark):
    blocks = spark.createDataFrame([(b"x%d" % i,) for i in range(30)], "ids binary")
    asked = spark.createDataFrame([(b"q%d" % i,) for i in range(40)], "ids binary")
    groups = {}
    for r in _dealt(blocks, asked, 3, 4).collect():
        groups.setdefault((r.part, r.set), ([], []))[r.query].append(bytes(r.ids))
    assert len(groups) == 12 and max(len(q) for _, q in groups.values()) < 25
    met = sorted((x, q) for xs, qs in groups.values() for x in xs for q in qs)
    assert met == sorted((b"x%d" % i, b"q%d" % k) for i in range(30) for k in range(40))


def test_encoder_with_a_crowded_table(monkeypatch):
    rng = np.random.default_rng(8)
    words = ["a", "the", "été", "don't", "x" * 24, "y" * 25, "\U0001f600", "12,5", "Straße", "<|endoftext|>", "nul\0", "nul", "\u201cq\u201d"]
    texts = ["".join(rng.choice([" ", "  ", "\n", "\n\n ", " \n", "", "\t", "\u00a0"], p=[.7, .05, .05, .05, .05, .06, .02, .02]) + rng.choice(words)
                     for _ in range(rng.integers(60))) + " " * int(rng.integers(3)) for _ in range(300)] + [None, "", "\n"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for places, most, chunk in ((1 << 12, 1 << 20, 1 << 20), (4, 50, 200)):
        for name, value in (("PLACES", places), ("MOST_IDS", most), ("CHUNK", chunk)):
            monkeypatch.setattr(Encoder, name, value)
        found = [x for ids, n in Encoder(path).encode(pa.array(texts), 0) for x in np.split(ids, np.cumsum(n)[:-1])]
        assert [x.tolist() for x in found] == [plain.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def test_token_store(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "a  b\n\n c \t d", "x\t  y  z", "Hello, world! " * 3000, "it's 12,5  é\n", "   lead", "trail  ", "again", "again"]
    rows = [(7 * i - 20, t) for i, t in enumerate(texts)] + [(1, "again"), (1, "other")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    plain = Tokenizer.from_file(path)
    ids = lambda t: plain.encode(t or "", add_special_tokens=False).ids + [0]
    for keep in (False, True):
        folder = str(tmp_path / str(keep))
        shards = write_store(docs, folder, path, keep_order=keep)
        got = sorted(read_store(spark, folder, shards).collect(), key=lambda r: r.start)
        assert keep or [r.doc_id for r in got] == sorted(r[0] for r in rows)
        assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
        assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted(
            (i, len(ids(t)), zlib.crc32(np.array(ids(t), "<u4").tobytes())) for i, t in rows)
        opened = [Shard(folder, s["name"], s["width"]) for s in shards]
        for key in {r[0] for r in rows}:
            found = [x.tolist() for s in opened for x in s.get(key)]
            assert sorted(found) == sorted(ids(t) for i, t in rows if i == key)
        assert not any(s.get(k) for s in opened for k in range(1000, 1200))
    assert read_store(spark, str(tmp_path), write_store(docs.limit(0), str(tmp_path / "none"), path)).collect() == []
