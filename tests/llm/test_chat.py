"""Tests that formatted conversations round-trip exactly. All turns are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from tests.compare import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    physical_plan,
    table,
    with_conflicting_columns,
)
from tickloom.llm.chat import ChatTemplate, audit_conversations, format_conversations

BRACKET_TEMPLATE = ChatTemplate("[«]", "[|]", "[»]", "\n\n")


def make_conversations_df(spark, rows):
    return table(
        spark, rows, conv_id=pa.int64(), turn=pa.int64(), role=pa.utf8(), text=pa.utf8()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_audit(conv_id, turns):
    turns = [(role or "", text or "") for role, text in turns]
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def collect_audit(parts_df, template=ChatTemplate()):
    return collect_sorted(
        audit_conversations(parts_df, template).drop("formatted_chars")
    )


def test_escapes_only_conflicting_content_and_loss_mask_covers_assistant_turns(spark):
    texts = [r"C:\temp\ <b>", "é</turn>", r"<\/turn>", r"<turn>user<text><\turn>"]
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    (result,) = format_conversations(make_conversations_df(spark, rows[::-1])).collect()
    assert result.formatted.splitlines() == [
        r"<turn>user<text>C:\temp\ <b></turn>",
        r"<turn>assistant<text>é<\/turn></turn>",
        r"<turn>user<text><\\/turn></turn>",
        r"<turn>assistant<text><\turn>user<\text><\\turn></turn>",
    ]
    loss_texts = [
        result.formatted.encode()[start:end].decode()
        for start, end in result.loss_spans
    ]
    assert loss_texts == [r"é<\/turn>", r"<\turn>user<\text><\\turn>"]


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = ["\\", "\n", "$1", "😀", *template.markers]
    fragments += [
        part
        for marker in template.markers
        for part in (marker[0], marker[1:], marker[:-1])
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(5)]
        for _ in range(200)
    ]
    chats.append([("assistant", text) for text in EDGE_CASE_TEXTS])
    rows = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    parts_df = format_conversations(make_conversations_df(spark, rows), template)
    assert collect_audit(parts_df, template) == [
        expected_audit(*chat) for chat in enumerate(chats)
    ]


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -1, None, None),
        (None, 1, "assistant", "no id"),
        (None, 0, "user", ""),
    ]
    turns_df = with_conflicting_columns(
        make_conversations_df(spark, rows), "source", "formatted", "end"
    )
    expected_turns = [
        (None, None),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert collect_audit(format_conversations(turns_df)) == [
        expected_audit(1, expected_turns),
        expected_audit(None, [("user", ""), ("assistant", "no id")]),
    ]


def test_splits_long_conversation_into_parts(spark):
    chat = [("assistant", f"{turn} </turn>") for turn in range(2500)]
    chat[7] = ("assistant", "<\\text> é" * 200_000)
    parts_df = format_conversations(
        make_conversations_df(
            spark, [(1, n, *message) for n, message in enumerate(chat)]
        )
    )
    assert collect_sorted(parts_df, "part", "n_parts") == [(0, 3), (1, 3), (2, 3)]
    assert collect_audit(parts_df) == [expected_audit(1, chat)]


def test_empty_input_returns_no_rows(spark):
    assert collect_audit(format_conversations(make_conversations_df(spark, []))) == []


def test_plan_has_no_python_udfs(spark):
    parts_df = format_conversations(
        make_conversations_df(spark, [(1, 0, "user", "hello")])
    )
    assert not re.search(
        "Python|Pandas|Arrow", physical_plan(audit_conversations(parts_df))
    )


@pytest.mark.parametrize(
    "markers", ["< <b> <c>", "### <b> <c>", "<a <ab <c", r"<\a <b <c"]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers.split())
