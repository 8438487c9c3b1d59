"""Tests for chat event replay and rendering, using hand-computed cases and exact round trips. All turns are synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.chat import (
    ChatTemplate,
    turns_to_events,
    audit_conversations,
    render_conversations,
    unescape,
)
from shelfcast.llm.queries import formatted_conversations
from tests.llm.support import collect_records, with_conflicting_columns
from tests.support import run_sql

EDGE_CASE_TEXT = st.lists(
    st.sampled_from(["#", "### ", "\\", "</turn>", "<", "/turn>", ":", " ", "\n", "😀"])
).map("".join)
CHAT_LOG = [
    (1, 1, 0, "message", "user", "Whats 2+2"),
    (1, 2, 1, "message", "assistant", ""),
    (1, 3, 1, "delta", None, "Five"),
    (1, 4, 2, "message", "user", "Sure?"),
    (1, 5, 3, "message", "assistant", "Yes"),
    (1, 6, 4, "message", "user", "Hm"),
    (1, 7, 1, "regenerate", None, None),
    (1, 8, 1, "delta", None, "Fo"),
    (1, 8, 1, "delta", None, "Fo"),
    (1, 9, 0, "edit", None, "What is 2+2?"),
    (1, 10, 1, "delta", None, "ur"),
    (1, 11, 2, "message", "user", "Thanks"),
    (1, 12, 2, "rating", "user", "5"),
    (2, 1, 0, "delta", "assistant", "never opened"),
    (3, 1, 0, None, "user", "no kind"),
]


def reassemble_texts(rendered_df) -> dict:
    texts = {}
    for part in sorted(collect_records(rendered_df), key=lambda part: part["part"]):
        texts[part["conv_id"]] = texts.get(part["conv_id"], "") + part["text"]
    return texts


def table(spark, rows, column_names):
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), column_names.split())
    ).repartition(3)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.just("assistant") | EDGE_CASE_TEXT, EDGE_CASE_TEXT), max_size=4
    )
)
def test_template_round_trips_content_and_escapes_turn_delimiters(messages):
    text, spans = ChatTemplate().render(messages)
    assert list(ChatTemplate().parse(text)) == messages
    assert text.count("###") == text.count("</turn>") == len(messages)
    assert [unescape(text[start:end]) for start, end in spans] == [
        content for role, content in messages if role == "assistant"
    ]


@pytest.mark.parametrize("part_turns", [256, 2])
def test_replays_events_into_final_messages(spark, part_turns):
    events_df = table(spark, CHAT_LOG[::-1], "conv_id seq turn kind role text")
    assert reassemble_texts(render_conversations(events_df, part_turns=part_turns)) == {
        1: "### user: What is 2+2?</turn>\n### assistant: Four</turn>\n### user: Thanks</turn>\n",
        2: "### assistant: never opened</turn>\n",
    }


def test_renders_every_edge_case_row_as_a_turn(spark):
    long_text = "é#" * 500_000
    turns = [
        (-1, "system", ""),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b"),
        (1, None, "who"),
    ]
    turns += [
        (2, "assistant", None),
        (900, "assistant", long_text),
        (None, "assistant", "\\"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, [(None, *row) for row in turns] + [(1, 0, "user", "x")], "c t r x")
    )
    turns_df = turns_df.withColumnsRenamed(
        {"c": "conv_id", "t": "turn", "r": "role", "x": "text"}
    )
    audit = (
        audit_conversations(render_conversations(turns_to_events(turns_df)))
        .filter("conv_id IS NULL")
        .first()
    )
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    assert (audit.n_turns, audit.turns_sha256) == (
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
    assert (audit.loss_chars, audit.loss_sha256) == (
        1_000_001,
        hashlib.sha256(f"{long_text}\\".encode()).hexdigest(),
    )
    assert (
        audit_conversations(
            render_conversations(turns_to_events(turns_df.limit(0)))
        ).collect()
        == []
    )


def test_formatted_conversations_round_trip(spark, tiny_dir):
    source = run_sql(
        "SELECT conv_id, list([role, text] ORDER BY turn) AS said FROM conversations GROUP BY 1",
        tiny_dir,
    )
    texts = reassemble_texts(formatted_conversations(spark, tiny_dir))
    parsed = {
        conv_id: list(map(list, ChatTemplate().parse(text)))
        for conv_id, text in texts.items()
    }
    assert parsed == {row["conv_id"]: row["said"] for row in source.to_pylist()}


def test_multipart_rendering_of_random_logs_matches_sequential_replay(spark):
    rng, events, expected = random.Random(0), [], {}
    for conv_id in range(40):
        turns = {}
        for seq in range(30):
            turn, text = rng.randrange(12), f"<{seq}>"
            (kind,) = rng.choices(
                ["message", "delta", "edit", "regenerate"], [4, 6, 2, 1]
            )
            events += [(conv_id, seq, turn, kind, "user", text)] * rng.choice([1, 1, 2])
            messages = turns.get(turn, [])
            unchanged = messages if kind == "message" else messages[:-1]
            turns[turn] = [
                *unchanged,
                "".join(messages[-1:]) + text if kind == "delta" else text,
            ]
            turns = {
                index: texts
                for index, texts in turns.items()
                if kind != "regenerate" or index <= turn
            }
        expected[conv_id] = "".join(
            f"### user: {text}</turn>\n"
            for turn in sorted(turns)
            for text in turns[turn]
        )
    rng.shuffle(events)
    events_df = spark.createDataFrame(
        events,
        "conv_id long, seq long, turn long, kind string, role string, text string",
    )
    parts = sorted(render_conversations(events_df, part_turns=3).collect())
    assert {
        key: "".join(part.text for part in parts if part.conv_id == key)
        for key in expected
    } == expected
