"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from raincheck.llm.chat_format import format_conversations, render_conversation
from raincheck.llm.chat_templates import Turn, parse_tagged, tagged_template, unescape
from raincheck.llm.queries import chat_round_trip
from raincheck.sources.literals import create_local_dataframe
from tests.support import collect_sorted_rows

TURNS_SCHEMA = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
TRAINED_ROLES = ("assistant",)
ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from(
        [
            "<turn>",
            "</turn>",
            "<role>",
            "</role>",
            "<",
            "/turn>",
            "\\",
            "\n",
            "a",
            "b",
            "😀",
        ]
    )
)
ADVERSARIAL_TURNS = st.lists(
    st.builds(
        Turn,
        st.just("assistant") | ADVERSARIAL_FRAGMENTS.map("".join),
        ADVERSARIAL_FRAGMENTS.map("".join),
    ),
    max_size=5,
)


def extract_spans(text, spans):
    return [text[start:end] for start, end in spans]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(ADVERSARIAL_TURNS)
def test_conversation_round_trip_is_lossless(turns):
    text, turn_spans, loss_spans, rewrites_history = render_conversation(
        turns, tagged_template, TRAINED_ROLES
    )
    assert (
        parse_tagged(text) == turns
        and text.count("</turn>") == len(turns)
        and not rewrites_history
    )
    assert extract_spans(text, turn_spans) == [
        tagged_template([turn]) for turn in turns
    ]
    assert list(map(unescape, extract_spans(text, loss_spans))) == [
        turn.text for turn in turns if turn.role == "assistant"
    ]


def test_computes_spans_for_custom_template():
    def template(turns):
        return "BEGIN" + "".join(
            f"\n{i}. {role}: {text.strip().upper()};"
            for i, (role, text) in enumerate(turns)
        )

    turns = [
        Turn("user", "assistant"),
        Turn("assistant", " assistant; "),
        Turn("assistant", ""),
    ]
    text, turn_spans, loss_spans, _ = render_conversation(
        turns, template, TRAINED_ROLES
    )
    assert extract_spans(text, turn_spans) == [
        "BEGIN\n0. user: ASSISTANT;",
        "\n1. assistant: ASSISTANT;;",
        "\n2. assistant: ;",
    ]
    assert loss_spans == [(40, 50), (66, 66)]


def test_detects_template_that_drops_earlier_reasoning():
    def template(turns):
        visible_texts = [
            text if i == len(turns) - 1 else text.rpartition("|")[2]
            for i, (_, text) in enumerate(turns)
        ]
        return "".join(f"[{text}]" for text in visible_texts)

    turns = [
        Turn("user", "2+2?"),
        Turn("assistant", "hm|4"),
        Turn("user", "3+3?"),
        Turn("assistant", "hm|6"),
    ]
    text, turn_spans, loss_spans, rewrites_history = render_conversation(
        turns, template, TRAINED_ROLES
    )
    assert (text, turn_spans, rewrites_history) == ("[2+2?][4][3+3?][hm|6]", None, True)
    assert extract_spans(text, loss_spans) == ["4", "hm|6"]


def test_omitted_turn_has_no_loss_span():
    turns = [Turn("assistant", "old"), Turn("assistant", "new")]
    text, _, loss_spans, rewrites_history = render_conversation(
        turns, lambda turns: turns[-1].text, TRAINED_ROLES
    )
    assert rewrites_history and extract_spans(text, loss_spans) == ["new"]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    turns = [
        (1, None, "assistant", "last"),
        (1, 1, "user", "b"),
        (1, 1, "assistant", "</turn>"),
        (1, 1, "assistant", "</turn>"),
        (1, 0, None, None),
        (None, 0, "user", "lost"),
    ]
    turns_df = create_local_dataframe(spark, TURNS_SCHEMA, turns).withColumns(
        dict.fromkeys(["section", "piece", "n_turns"], F.lit("x"))
    )
    expected_transcript = (
        "\n\nassistant\n</turn>\nassistant\n</turn>\nuser\nb\nassistant\nlast\n"
    )
    assert collect_sorted_rows(chat_round_trip(turns_df).drop("formatted_chars")) == [
        (None, 1, sha256_hex("user\nlost\n"), 0, sha256_hex(""), False),
        (
            1,
            5,
            sha256_hex(expected_transcript),
            18,
            sha256_hex("</turn></turn>last"),
            False,
        ),
    ]


def test_splits_long_conversations_into_bounded_chunks(spark):
    turn_numbers = [*range(10), *[5] * 6, None]
    turns_df = create_local_dataframe(
        spark,
        TURNS_SCHEMA,
        [(1, turn_number, "user", "hi") for turn_number in turn_numbers],
    )
    chunks_by_turns = collect_sorted_rows(
        format_conversations(turns_df, max_turns=4), "section", "piece", "n_turns"
    )
    assert chunks_by_turns == [
        (None, 0, 1),
        (0, 0, 4),
        (1, 0, 4),
        (1, 1, 4),
        (1, 2, 2),
        (2, 0, 2),
    ]
    chunks_by_chars = collect_sorted_rows(
        format_conversations(turns_df, max_chars=19), "section", "piece", "n_turns"
    )
    assert chunks_by_chars == [(None, 0, 1), (0, 0, 10), (0, 1, 6)]


def test_is_whole_requires_all_turns_in_one_sample(spark):
    turns_by_conv = {1: [0, 1], 2: [0, 2], 3: [0, 0, 0], 4: [5], 5: [1, None]}
    turns_df = create_local_dataframe(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, turn_number, "user", "")
            for conv_id, turn_numbers in turns_by_conv.items()
            for turn_number in turn_numbers
        ],
    )
    samples = collect_sorted_rows(
        format_conversations(turns_df, max_turns=2), "conv_id", "is_whole"
    )
    assert samples == [
        (1, True),
        *((conv_id, False) for conv_id in (2, 2, 3, 3, 4, 5, 5)),
    ]


def test_round_trip_preserves_many_turns_and_long_text(spark):
    texts = ["\\" * 2_000_000, *map(str, range(1000))]
    turns_df = create_local_dataframe(
        spark,
        TURNS_SCHEMA,
        [(1, turn_number, "assistant", text) for turn_number, text in enumerate(texts)],
    )
    assert collect_sorted_rows(chat_round_trip(turns_df), "n_turns", "loss_sha256") == [
        (1001, sha256_hex("".join(texts)))
    ]


def test_empty_input_returns_no_samples(spark):
    assert (
        collect_sorted_rows(
            chat_round_trip(create_local_dataframe(spark, TURNS_SCHEMA))
        )
        == []
    )
