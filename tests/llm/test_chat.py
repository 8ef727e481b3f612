"""Chat records through the training text and back. All chats are made up for the test."""

import json

from pyspark.sql import functions as F

from tessera.llm.chat import LAYOUTS, escape, format_chats, read_turns, unescape

CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "<|eot_id|>", "<|start_header_id|>", "<|end_header_id|>\n\n", "<|im_end|>"]
TEXTS = ["", " ", "plain", "é\n\u2028ü\t", "<", "[", "\\", "<\\", "[\\INST", "x" * 300_000] + CONTROLS + [
    c[0] + "\\" * k + c[1:] for c in CONTROLS for k in (1, 2, 3)] + ["<" + c + c[0] for c in CONTROLS] + [c[0] + c[1:] * 2 for c in CONTROLS]


def formatted(df):
    return df.select("conv_id", "layout", "segments", read_turns(F.array_join("segments.text", "")).alias("turns"))


def test_escaped_texts_hold_no_control_string(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", escape(F.col("t")).alias("e")).select("*", unescape(F.col("e")).alias("u"))
    for r in df.collect():
        assert r.u == r.t and not any(c in r.e for c in CONTROLS)


def test_every_layout_gives_its_turns(spark):
    chats = []
    for i, t in enumerate(TEXTS):
        chats += [({"messages": [{"content": t, "role": "user"}, {"role": "assistant", "content": t}, {"role": t, "content": None}]},
                   [("user", t), ("assistant", t), (t, "")]),
                  ({"conversations": [{"from": "human", "value": t}, {"value": t, "from": "gpt"}, {"from": "tool", "value": "1"}]},
                   [("user", t), ("assistant", t), ("tool", "1")]),
                  ({"prompt": t, "response": TEXTS[i - 1]}, [("user", t), ("assistant", TEXTS[i - 1])]),
                  ({"response": t, "question": None, "system_prompt": t}, [("system", t), ("user", ""), ("assistant", t)])]
    chats += [({"messages": []}, []), ({"messages": [{"role": None, "content": None}]}, [("", "")])]
    rows = [(i, json.dumps(c), "x", 0) for i, (c, _) in enumerate(chats)]
    df = spark.createDataFrame(rows + rows[:1], "conv_id long, record string, layout string, fields int")
    got = sorted(formatted(format_chats(df)).collect(), key=lambda r: r.conv_id)
    assert len(got) == len(chats) + 1 and {r.layout for r in got} == {x.name for x in LAYOUTS}
    for r in got:
        want = chats[r.conv_id][1]
        assert [tuple(t) for t in r.turns] == want
        assert [s.loss for s in r.segments] == [x for role, _ in want for x in (False, role == "assistant", False)]


def test_records_without_a_layout_stay(spark):
    rows = [(1, None), (2, "{"), (3, "[1]"), (4, '{"prompt": "a", "response": "b", "id": 1}'), (None, '{"prompt": 5, "response": "b"}')]
    got = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, "conv_id long, record string")).collect()}
    assert [got[i].segments for i in (1, 2, 3, 4)] == [None] * 4
    assert got[4].fields == "OBJECT<id: -, prompt: -, response: ->" and got[None].segments[1].text == "5"
    assert format_chats(spark.createDataFrame([], "conv_id long, record string")).collect() == []
