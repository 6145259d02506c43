"""Tests for chat formatting. All conversations and attachment references are synthetic."""

import random

from pyspark.sql import functions as F

from stayrank.llm import jobs
from stayrank.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    content_part,
    format_conversations,
    loss_text,
    parse_turns,
)
from tests.helpers import count_shuffles
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, table, uses_python

TURN = "conv_id long, turn long, role string"
PARTS = f"parts array<struct<{', '.join(f'{name}: {data_type}' for name, data_type in PART_FIELDS.items())}>>"


def read_back(spark, rows, **options):
    conflicting_columns = dict.fromkeys(["parts", "body", "segment"], F.lit(0))
    turns = table(spark, rows, f"{TURN}, text string").withColumns(conflicting_columns)
    formatted = format_conversations(
        turns, F.array(content_part("text", text="text")), **options
    )
    return formatted.withColumns(
        {
            "turns": parse_turns("formatted"),
            "trained": loss_text("formatted", "loss_spans"),
        }
    )


def test_attachments_become_ordered_placeholders_with_references_and_token_counts(
    spark,
):
    question = [
        {"type": "image", "reference": "coast.png", "width": 57, "height": 28},
        {"type": "text", "text": "Où [IMG]?"},
        {"type": "audio", "reference": "waves.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "Here."},
        {"type": "document", "reference": "map.pdf", "pages": 2},
        {"type": "video"},
    ]
    turns = table(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
        f"{TURN}, {PARTS}",
    )
    result = format_conversations(turns)
    assert count_shuffles(result) == 1 and not uses_python(result)
    (row,) = result.collect()
    assert (
        row.formatted
        == "<s>[INST][IMG]\nOù [\\IMG]?\n[AUDIO][/INST][REPLY]Here.\n[DOC]\n[FILE]</s>"
    )
    assert list(map(tuple, row.attachments)) == [
        (9, "image", "coast.png", 3),
        (26, "audio", "waves.wav", 50),
        (53, "document", "map.pdf", 512),
        (59, "video", None, 1),
    ]
    assert (row.attachment_tokens, list(map(tuple, row.loss_spans))) == (
        566,
        [(47, 18, 48, 18)],
    )
    assert (
        format_conversations(turns, visitor=PartVisitor(tokens_per_page=1))
        .first()
        .attachment_tokens
        == 56
    )


def test_arbitrary_texts_and_roles_round_trip(spark):
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[\\INST]",
        "[ROLE]",
        "[/ROLE]",
        "[/TURN]",
        "$1",
        *"[<\\\né",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)),
    ]
    roles = ["user", "assistant", "system", "tool", "[/ROLE]", "", None]
    rows = [
        (turn % 40, turn, rng.choice(roles), text) for turn, text in enumerate(texts)
    ]
    for conv_id, actual in collect_by_id(
        read_back(spark, rows[::-1]), "conv_id"
    ).items():
        expected_turns = [
            (role or "", text or "") for id_, _, role, text in rows if id_ == conv_id
        ]
        assert list(map(tuple, actual.turns)) == expected_turns
        assert actual.trained == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_handles_null_tied_and_duplicate_turns(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    (row,) = read_back(spark, rows).collect()
    assert (row.conv_id, [turn.text for turn in row.turns], row.trained) == (
        None,
        ["a", "a", "b", "last"],
        "",
    )
    assert read_back(spark, []).collect() == []


def test_handles_missing_parts_and_sizes(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, "user", [None, {"type": "image", "width": -5}, {"type": "audio"}]),
    ]
    (row,) = format_conversations(table(spark, rows, f"{TURN}, {PARTS}")).collect()
    assert (row.formatted, row.attachment_tokens) == (
        "<s>[INST][/INST][INST]\n[IMG]\n[AUDIO][/INST]",
        26,
    )


def test_long_conversation_is_segmented_without_data_loss(spark):
    segments = read_back(
        spark,
        [(1, turn, "assistant", f"{turn},") for turn in range(3_000)],
        segment_turns=100,
    )
    rows = segments.sort("segment").collect()
    assert len(rows) == 30 and "".join(row.trained for row in rows) == "".join(
        f"{turn}," for turn in range(3_000)
    )


def test_job_segments_conversations_only_when_requested(spark, tmp_path):
    turns = table(
        spark,
        [(1, 9_999, "user", "Why?"), (1, 10_000, "assistant", "Because.")],
        f"{TURN}, text string",
    )
    turns.write.parquet(f"{tmp_path}/conversations.parquet")
    assert jobs.format_conversations(spark, str(tmp_path)).count() == 1
    assert (
        jobs.format_conversations(spark, str(tmp_path), segment_turns=10_000).count()
        == 2
    )
