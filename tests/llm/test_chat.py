"""Chat records of many layouts: canonical turns, template and loss mask.

All conversations are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from corvid.llm.chat import (LAYOUTS, field_paths, fingerprint, format_records, format_turns,
                             layouts_by_fingerprint, read_formatted, read_turns, unescape)

MARKS = st.lists(st.sampled_from(["<", "\\", "turn", "/turn", ">", "</turn>\n", "<turn user>", "%3C", "é", " ", "a"])).map("".join)


@given(st.lists(st.tuples(MARKS, MARKS), max_size=5), MARKS)
def test_turns_survive_the_template(turns, trained):
    formatted, spans = format_turns(turns, trained)
    assert read_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == trained]


def test_ordinary_text_is_not_changed():
    text = "\\frac{a}{b} <b>bold</b> 100 % turned </p>"
    assert format_turns([("user", text)])[0] == f"<turn user>{text}</turn>\n"


def test_fingerprints_see_nested_fields_only():
    one = {"messages": [{"role": "user", "content": "a"}, {"content": None, "role": "x"}]}
    assert field_paths(one) == {("messages", "*", "role"), ("messages", "*", "content")}
    assert field_paths({"a": {"b": []}, "c": {}, "d": 1}) == {("a", "b", "*"), ("c",), ("d",)}
    assert field_paths({"a.b": 1}) != field_paths({"a": {"b": 1}})
    assert fingerprint([("a",), ("b",)]) == fingerprint([("b",), ("a",)]) != fingerprint([("a", "b")])


def test_no_two_layouts_share_a_fingerprint():
    assert len(layouts_by_fingerprint(LAYOUTS)) == sum(len(list(layout.path_sets())) for layout in LAYOUTS)


U, A, S = "user", "assistant", "system"
RECORDS = [
    ({"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "</turn>"}]},
     "messages", [(U, "hi"), (A, "</turn>")]),
    ({"messages": []}, "messages", []),
    ({"messages": [{"role": None, "content": None}, {"content": 5}]}, "messages", [("", ""), ("", "5")]),
    ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}, {"from": "tool", "value": "t"}]},
     "speakers", [(U, "q"), (A, "a"), ("tool", "t")]),
    ({"dialogue": {"turns": [{"speaker": "assistant", "text": "a"}, {"speaker": "assistant", "text": "b"}]}},
     "dialogue", [(A, "a"), (A, "b")]),
    ({"prompt": "p", "completion": "c"}, "completion", [(U, "p"), (A, "c")]),
    ({"instruction": "do", "input": "it", "output": "done"}, "instruction", [(U, "do\n\nit"), (A, "done")]),
    ({"system": "s", "instruction": "do", "input": "", "output": None}, "instruction", [(S, "s"), (U, "do"), (A, "")]),
    ({"prompt": "p", "other": "c"}, None, None),
    ({"messages": "text"}, None, None),
    ({"prompt": "half \ud83d pair", "completion": "x" * 2_000_000}, "completion", [(U, "half � pair"), (A, "x" * 2_000_000)]),
]


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [(k, json.dumps(record), 1) for k, (record, *_) in enumerate(RECORDS)]
    rows += [(100, None, 1), (101, "", 1), (102, "{broken", 1), (103, "[1]", 1), (None, '{"prompt":"p","completion":"c"}', 1)]
    return format_records(spark.createDataFrame(rows * 2, "conv_id bigint, record string, layout int"))


def test_records_of_every_layout(formatted):
    layouts = [(r["conv_id"], r["layout"]) for r in formatted.select("conv_id", "layout").collect()]
    assert len(layouts) == 2 * (len(RECORDS) + 5)
    assert dict(layouts) == {**{k: name for k, (_, name, _) in enumerate(RECORDS)},
                             100: None, 101: None, 102: None, 103: None, None: "completion"}


def test_records_read_back(formatted):
    for row in read_formatted(formatted).collect():
        turns = RECORDS[row["conv_id"]][2] if (row["conv_id"] or 0) < len(RECORDS) and row["conv_id"] is not None else None
        if row["conv_id"] is None:
            turns = [(U, "p"), (A, "c")]
        if turns is None:
            assert (row["turns"], row["trained"], row["chars"]) == (None, None, None)
        else:
            assert [tuple(t) for t in row["turns"]] == turns
            assert row["trained"] == [text for role, text in turns if role == A]


def test_no_records(spark):
    none = format_records(spark.createDataFrame([], "conv_id bigint, record string"))
    assert none.collect() == [] and read_formatted(none).collect() == []
