"""Tests for chat formatting. All conversation turns are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from laborlake.llm import chat
from laborlake.llm.queries import conversation_digests
from tests.builders import make_df
from tests.comparing import assert_same_rows, plan_of
from tests.llm.corpus import collect_by_id, with_conflicting_columns

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def _make_turns_df(spark, conversations):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return make_df(spark, rows, TURNS_SCHEMA)


def test_formats_segments_with_loss_mask(spark):
    turns_df = _make_turns_df(spark, [[("user", "a\\b"), ("assistant", "</turn>")]])
    user_segments = [("<turn>user\n", False), ("a\\0b", False)]
    assistant_segments = [("<turn>assistant\n", False), ("\\2", True)]
    closing_segment = ("</turn>\n", False)
    assert list(map(tuple, chat.format_conversations(turns_df).first().segments)) == [
        *user_segments,
        closing_segment,
        *assistant_segments,
        closing_segment,
    ]
    segments = (
        chat.format_conversations(turns_df, chat.ChatTemplate(train_on_closing=True))
        .first()
        .segments
    )
    assert [segment.text for segment in segments if segment.loss] == ["\\2", "</turn>"]


@pytest.mark.parametrize("part_turns", [2, 100])
def test_state_machine_validates_role_order_across_parts(spark, part_turns):
    cases = {
        "system user assistant user assistant": (5, None),
        "user assistant tool tool assistant": (5, None),
        "system user assistant user": (4, "unfinished"),
        "assistant user assistant": (0, "unexpected_role"),
        "user assistant assistant user assistant": (2, "unexpected_role"),
        "user assistant user system user assistant": (3, "unexpected_role"),
        "user narrator": (1, "unexpected_role"),
    }
    turns_df = _make_turns_df(
        spark, [[(role, "x") for role in roles.split()] for roles in cases]
    )
    formatted_df = chat.format_conversations(turns_df, part_turns=part_turns)
    assert formatted_df.agg(F.max(F.size("segments"))).first()[0] <= 3 * part_turns
    validation_df = chat.join_parts(formatted_df).select(
        "conv_id", "accepted_turns", "problem"
    )
    assert_same_rows(
        validation_df,
        [(conv_id, *expected) for conv_id, expected in enumerate(cases.values())],
    )


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), chat.CHATML], ids=["tags", "chatml"]
)
def test_round_trip_preserves_arbitrary_text(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls(in_role=True),
        *"012< 😀\r",
        "/turn>",
        "</tur",
        "|>",
        "\\E",
        "$1",
    ]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["assistant", generate_random_text()]), generate_random_text())
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(200)
    ]
    formatted_df = chat.join_parts(
        chat.format_conversations(
            _make_turns_df(spark, conversations), template, part_turns=4
        )
    )
    segments_col = F.col("segments")
    text_col = chat.formatted_text(segments_col)
    parsed_cols = chat.parse_turns(text_col, template), chat.extract_training_text(
        segments_col, template
    )
    rows_by_id = collect_by_id(formatted_df.select("conv_id", *parsed_cols, text_col))
    for conv_id, turns in enumerate(conversations):
        _, parsed_turns, training_text, formatted_text = rows_by_id[conv_id]
        assert list(map(tuple, parsed_turns)) == turns
        assert training_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (
            formatted_text.count(template.opening)
            == formatted_text.count(template.closing)
            == len(turns)
        )


def test_part_size_is_bounded_regardless_of_turn_numbering(spark, without_broadcasts):
    turn_numbers_by_id = {1: [*range(9), 2**62], 2: [None] * 10, None: [7] * 10}
    texts = [f"{'x' * 300} {index // 2}" for index in range(10)]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turns in turn_numbers_by_id.items()
        for turn, text in zip(turns, texts)
    ]
    formatted_df = chat.format_conversations(
        make_df(spark, rows[::-1], TURNS_SCHEMA), part_turns=3
    )
    parsed_df = formatted_df.select(
        "conv_id",
        "part",
        chat.parse_turns(chat.formatted_text(F.col("segments")))["text"],
    )
    expected = {
        (conv_id, part): texts[3 * part : 3 * part + 3]
        for conv_id in turn_numbers_by_id
        for part in range(4)
    }
    assert {
        (conv_id, part): parsed_texts
        for conv_id, part, parsed_texts in parsed_df.collect()
    } == expected
    assert not re.search("Python|Pandas|Arrow", plan_of(formatted_df))


def test_conversation_digests_handles_edge_cases(spark, without_broadcasts):
    long_text = "é" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [
        (2, 5, "assistant", "x"),
        (2, 5, "assistant", "x"),
        (None, 0, "user", ""),
        (None, 1, "assistant", long_text),
    ]
    expected = [
        (1, 4, "user\na\nuser\nb\n\n\nuser\nlast\n", "", False),
        (2, 2, "assistant\nx\n" * 2, "xx", False),
        (None, 2, f"user\n\nassistant\n{long_text}\n", long_text, True),
    ]
    digests_df = conversation_digests(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
    )
    assert_same_rows(
        digests_df.drop("formatted_chars", "problem"),
        [
            (
                conv_id,
                num_turns,
                sha256(transcript.encode()).hexdigest(),
                len(training_text),
                sha256(training_text.encode()).hexdigest(),
                is_valid,
            )
            for conv_id, num_turns, transcript, training_text, is_valid in expected
        ],
    )
    assert not re.search("Python|Pandas|Arrow", plan_of(digests_df))
    assert conversation_digests(make_df(spark, [], TURNS_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [{"opening": ""}, {"closing": "\\end"}, {"opening": "1."}, {"closing": "###"}],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="marker|ambiguous"):
        chat.ChatTemplate(**markers)
