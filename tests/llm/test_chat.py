"""All chat turns in this file are synthetic test data."""

import random
import re
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from courtcast.llm import chat
from courtcast.llm.chat import (
    CHATML,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.llm import corpus
from tests.llm.corpus import documents

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(
    "[TURN]", ": ", "[END]", ("[TURN]", "[END]"), escape="\\"
)


def test_segments_and_loss_flags(spark):
    turns = documents(
        spark, [(1, 1, "assistant", "No <|im_end|>"), (1, 0, "user", "Hi")], TURN_SCHEMA
    )
    result = format_conversations(turns)
    corpus.assert_no_python_udfs(result)
    row = result.first()
    assert (
        row.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nNo ␛2;<|im_end|>\n"
    )
    assert row.text == "".join(segment.text for segment in row.segments)
    assert [segment.text for segment in row.segments if segment.loss] == ["No ␛2;"]
    segments = (
        format_conversations(turns, ChatTemplate(train_turn_end=True)).first().segments
    )
    assert [segment.loss for segment in segments] == [False] * 4 + [True] * 2


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng, escape = random.Random(0), template.escape
    fragments = [
        *template.control_strings,
        escape,
        f"{escape}1;",
        "0;",
        "<|im_",
        "end|>",
        "[",
        "\n",
        ": ",
        ":",
        "🙂",
        " ",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, conversation in enumerate(conversations)
        for turn, message in enumerate(conversation)
    ]
    result = format_conversations(
        documents(spark, rows, TURN_SCHEMA), template, turns_per_part=3
    ).select(
        "conv_id",
        parse_turns(F.col("text"), template),
        extract_loss_text(F.col("segments"), template),
    )
    assert {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in result.collect()
    } == {
        conv_id: (
            conversation,
            "".join(text for role, text in conversation if role == "assistant"),
        )
        for conv_id, conversation in enumerate(conversations)
    }


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_turn_order_validation_on_all_short_sequences(spark, turns_per_part):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": None}
    sequences = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product(roles, repeat=length)
    ]
    rows = [
        (conv_id, turn, roles[letter], "")
        for conv_id, sequence in enumerate(sequences)
        for turn, letter in enumerate(sequence)
    ]
    complete_pattern = re.compile("s?ua([ut]a)*")
    parts = chat.format_parts(
        documents(spark, rows, TURN_SCHEMA), CHATML, turns_per_part
    )
    for row in chat.check_turn_order(parts).collect():
        sequence = sequences[row.conv_id]
        prefix_valid = [
            any(
                complete_pattern.fullmatch(prefix + suffix)
                for suffix in ("", "a", "ua")
            )
            for prefix in accumulate(sequence)
        ]
        status = (
            "complete"
            if complete_pattern.fullmatch(sequence)
            else "unfinished" if all(prefix_valid) else "out_of_order"
        )
        assert (row.status, row.bad_turn) == (
            status,
            None if all(prefix_valid) else prefix_valid.index(False),
        )


def test_handles_edge_case_rows(spark):
    long_text = "é" * 300_000
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", None),
        (1, 0, None, "b"),
        *[(1, 1, "assistant", long_text)] * 2,
    ]
    turns = corpus.with_clashing_columns(
        documents(spark, [*rows, (None, None, None, None)], TURN_SCHEMA)
    )
    result = dict(
        format_conversations(turns)
        .select("conv_id", parse_turns(F.col("text")))
        .collect()
    )
    assert result == {
        1: [("", "b"), ("user", ""), *[("assistant", long_text)] * 2, ("user", "z")],
        None: [("", "")],
    }
    assert format_conversations(turns.limit(0)).collect() == []


def test_long_conversation_is_formatted_and_validated_in_bounded_parts(spark):
    turns = spark.range(50_000).selectExpr(
        "1L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0 OR id = 40001, 'user', 'assistant') AS role",
        "string(id) AS text",
    )
    parts = chat.format_parts(turns)
    assert parts.selectExpr("max(size(segments))", "sum(size(segments))").first() == (
        3 * 256,
        3 * 50_000,
    )
    assert chat.check_turn_order(parts).collect() == [(1, "out_of_order", 40_001)]


@pytest.mark.parametrize(
    "settings",
    [{"turn_start": "### "}, {"escape": "|"}, {"escape": "7"}, {"role_end": ""}],
)
def test_rejects_templates_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)
