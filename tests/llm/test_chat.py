"""Chat formatting: every layout, odd records, and texts made of control strings."""

import itertools
import json

import pytest
from pyspark.sql import functions as F

from millrace.llm import chat

# Made up: chat turns and control strings, not taken from any data set.
_PARTS = ["<", "[", "\\", "s>", "<s>", "</s>", "[INST]", "<<SYS>>", "<|im_end|>", "<|im_start|>", "\n", "%0A", "é"]
_RECORDS = {
    1: {"prompt": "a", "completion": "b"},
    2: {"instruction": "a", "output": "b", "origin": {"messages": 1}},
    3: {"instruction": "a", "input": "c", "output": None, "system": "s"},
    4: {"messages": [{"role": "user", "content": "a", "name": 7}, {"role": None, "content": None}, {"content": "x"}]},
    5: {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}, {"from": "tool", "value": "c"}]},
    6: {"messages": []},
    7: {"prompt": "a", "messages": [{"role": "user", "content": "a"}]},
    8: {"title": "a"},
    9: ["a"],
}
_TURNS = {
    1: [("user", "a"), ("assistant", "b")],
    2: [("user", "a"), ("assistant", "b")],
    3: [("system", "s"), ("user", "a\n\nc"), ("assistant", "")],
    4: [("user", "a"), ("", ""), ("", "x")],
    5: [("user", "a"), ("assistant", "b"), ("tool", "c")],
    6: [],
}


@pytest.fixture(scope="module")
def records(spark):
    rows = [(k, json.dumps(v), "x") for k, v in _RECORDS.items()] + [(10, None, "x"), (11, "{broken", "x"), (1, json.dumps(_RECORDS[1]), "x")]
    return spark.createDataFrame(rows, "conv_id long, record string, turns string")


def test_every_layout_leads_to_the_same_turns(records):
    rows = chat.canonical_turns(records).collect()
    assert len(rows) == len(_RECORDS) + 3
    for r in rows:
        want = _TURNS.get(r["conv_id"])
        assert (r["layout"] is None) == (want is None)
        assert r["turns"] == want
    assert chat.canonical_turns(records.where("false")).count() == 0


def test_records_without_a_layout_keep_their_row(records):
    rows = {r["conv_id"]: r for r in chat.chat_digests(chat.format_chats(chat.canonical_turns(records))).collect()}
    assert rows[8]["n_turns"] is None and rows[10]["turns_sha256"] is None
    assert rows[6]["n_turns"] == 0 and rows[6]["formatted_chars"] == 0


def test_control_strings_read_back_and_open_no_turn(spark):
    texts = ["".join(p) for n in range(4) for p in itertools.product(_PARTS, repeat=n)] + ["[INST] word " * 50_000]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "conv_id long, text string")
    turns = rows.select("conv_id", F.lit("x").alias("layout"), F.array(
        F.struct(F.lit("user").alias("role"), "text"), F.struct(F.col("text").alias("role"), F.lit("").alias("text")),
        F.struct(F.lit("assistant").alias("role"), "text")).alias("turns"))
    written = chat.format_chats(turns).withColumn("written", chat.formatted_text(F.col("segments")))
    found = written.select("conv_id", "written", chat.read_turns(F.col("written")).alias("turns"),
                           chat.learnt_text(F.col("segments")).alias("learnt")).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["conv_id"]]
        assert r["turns"] == [("user", text), (text, ""), ("assistant", text)]
        assert r["learnt"] == text
        assert r["written"].count("<|im_start|>") == 3 and "[INST]" not in r["written"] and "</s>" not in r["written"]


def test_turns_are_gathered_in_order(spark):
    rows = spark.createDataFrame(
        [(1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0), (1, 1, "assistant", "b", 0), (2, None, None, None, 0)],
        "conv_id long, turn long, role string, text string, turns int")
    found = {r["conv_id"]: r["turns"] for r in chat.gather_turns(rows).collect()}
    assert found == {1: [("user", "a"), ("assistant", "b"), ("assistant", "b")], 2: [(None, None)]}
    assert chat.gather_turns(rows.where("false")).count() == 0
