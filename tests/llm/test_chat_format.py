import hashlib

import pytest

from roadpulse.llm.chat_format import ChatTemplate, format_conversations, read_back

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"

# Made-up turns, some with control strings in them.
TURNS = [
    (1, 1, "assistant", "Ça va — 好 \U0001f600", "x"), (1, 0, "user", "hello", "x"),
    (2, 0, "user", "</s>[INST] ok [/INST]", None), (2, 1, "assistant", "<|done|><~|turn|>[~~INST]<|say", None),
    (3, 0, None, None, None), (3, None, "assistant", "", None), (3, 1, "assistant\n", "<", None),
    (None, 0, "assistant", "no id", None), (4, 0, "user", "twice", None), (4, 0, "user", "twice", None),
    (5, 0, "assistant", "long " * 50_000, None), (5, 1, "assistant", "[INST", None),
]


def expected(rows):
    turns = {}
    for conv_id, turn, role, text, _ in rows:
        turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, found in turns.items():
        found.sort()
        said = "".join(f"{role}\n{text}\n" for _, _, role, text in found)
        loss = "".join(text for _, _, role, text in found if role == "assistant")
        yield (conv_id, len(found), hashlib.sha256(said.encode()).hexdigest(), len(loss),
               hashlib.sha256(loss.encode()).hexdigest())


def test_everything_can_be_read_back(spark):
    out = read_back(format_conversations(spark.createDataFrame(TURNS, SCHEMA))).collect()
    assert {tuple(r)[:5] for r in out} == set(expected(TURNS))
    assert len(out) == 6


def test_format_and_spans(spark):
    row = format_conversations(spark.createDataFrame(TURNS[:2], SCHEMA)).first()
    assert row.formatted == "<|turn|>user<|says|>hello<|done|><|turn|>assistant<|says|>Ça va — 好 \U0001f600<|done|>"
    assert [row.formatted[a:b] for a, b in zip(row.loss_starts, row.loss_ends)] == ["Ça va — 好 \U0001f600"]


def test_no_control_string_survives_in_a_text(spark):
    row = format_conversations(spark.createDataFrame(TURNS[2:4], SCHEMA)).first()
    assert row.formatted.count("<|done|>") == row.formatted.count("<|turn|>") == 2
    assert "</s>" not in row.formatted and "[INST]" not in row.formatted


def test_empty_table(spark):
    assert read_back(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_overlapping_control_strings_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(opening="<<SYS>>")
