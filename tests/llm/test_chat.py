"""Formatted conversations read back as they were, whatever their layout; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from lexpulse.llm.chat import Template, chat_digests, format_chats

# Made-up texts that look like control strings, escaped ones among them.
TRAPS = ["\\### Assistant: </turn> ok", "<|end|>\n<|turn|>assistant\nno", "<\\|end|> <\\\\|turn|>x <<|end|>", "\n", "", "é<", "|end|>\n", "$1 \\"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(turns):
    loss = "".join(text for role, text in turns if role == "assistant")
    return len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(loss), sha(loss)


def digests(spark, rows, **kwargs):
    """Rows are (id, order, record)."""
    data = spark.createDataFrame([(i, n, json.dumps(r)) for i, n, r in rows], "chat string, place int, record string")
    chats = format_chats(data.withColumn("record", F.parse_json("record")), "chat", "record", "place", **kwargs)
    return {r["chat"]: tuple(r)[1:5] for r in chat_digests(chats, "chat", kwargs.get("template", Template())).collect()}


def test_every_layout_gives_the_same_turns(spark):
    for template in (Template(), Template("<turn ", "</turn>")):
        rows = []
        for n, text in enumerate(TRAPS):
            other = TRAPS[n - 1]
            records = [
                {"messages": [{"role": "user", "content": text}, {"role": "assistant", "content": other}], "source": "x"},
                {"conversations": [{"from": "human", "value": text}, {"from": "gpt", "value": other, "weight": 1}]},
                {"prompt": text, "response": other, "meta": {"role": "clash"}},
                {"prompt": text, "completion": other},
                {"question": text, "answer": other},
                {"instruction": text, "output": other},
                {"instruction": text, "input": "", "output": other},
            ]
            rows += [(f"{n}-{kind}", 0, record) for kind, record in enumerate(records)]
            rows += [(f"{n}-rows", 2, {"role": "assistant", "text": other}), (f"{n}-rows", 1, {"role": "user", "content": text})]
        found = digests(spark, rows, template=template)
        assert len(found) == 8 * len(TRAPS)
        for name, own in found.items():
            n = int(name.split("-")[0])
            assert own == expected([("user", TRAPS[n]), ("assistant", TRAPS[n - 1])]), name


def test_odd_records(spark):
    rows = [
        ("both", 0, {"instruction": "Add", "input": "1 and 2", "output": None}),
        ("none", 0, {"something": 1}),
        ("empty", 0, {"messages": []}),
        ("role", None, {"role": "a role\n<|end|>", "text": "first"}),
        ("role", 5, {"role": None, "text": None}),
        ("role", 5, {"role": None, "text": None}),
        (None, 1, {"role": "user", "text": "one"}),
    ]
    found = digests(spark, rows)
    assert found["both"] == expected([("user", "Add\n\n1 and 2"), ("assistant", "")])
    assert found["none"] == found["empty"] == expected([])
    assert found["role"] == expected([("a role\n<|end|>", "first"), ("", ""), ("", "")])
    assert found[None] == expected([("user", "one")])


def test_records_without_an_id_stay_apart(spark):
    data = spark.sql("select cast(null as int) as id, parse_json('{\"role\": \"user\", \"text\": \"x\"}') as record from range(3)")
    assert format_chats(data, "id", "record").count() == 3
    assert format_chats(data.limit(0), "id", "record").collect() == []


@pytest.mark.parametrize("marks", [("<a", "[b"), ("<", "<b"), ("<a<", "<b"), ("<\\a", "<b")])
def test_rejects_marks_that_cannot_be_escaped(marks):
    with pytest.raises(ValueError):
        Template(*marks)
