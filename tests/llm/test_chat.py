"""Tests for chat template rendering and loss masking. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linktide.llm.chat import (
    TaggedTemplate,
    Turn,
    audit_formatting,
    format_conversations,
    render,
)
from tests.llm.corpus import LONG_TEXT, make_documents_df, sorted_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = TaggedTemplate()
CHAT = [
    Turn("user", "0"),
    Turn("assistant", "(hm) user: 1"),
    Turn("user", ""),
    Turn("assistant", "(so) yes"),
]

contents = st.lists(
    st.sampled_from([*TEMPLATE.CONTROL_STRINGS, *"\\<|>/s\n01é😀"]), max_size=6
).map("".join)
conversations = st.lists(
    st.builds(Turn, st.just("assistant") | contents, contents), max_size=5
)


def get_loss_texts(rendering):
    return [
        rendering.text[span.text_start : span.text_end]
        for span in rendering.spans
        if span.in_loss
    ]


def expected_audit(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_digest, loss_digest = (
        hashlib.sha256(content.encode()).hexdigest()
        for content in (turns_text, loss_text)
    )
    return (
        conv_id,
        len(turns),
        turns_digest,
        len(loss_text),
        loss_digest,
        len(TEMPLATE(turns)),
        False,
    )


@given(conversations)
def test_content_cannot_inject_turns_or_shift_loss_mask(turns):
    rendering = render(TEMPLATE, turns)
    assert TEMPLATE.parse(rendering.text) == turns
    assert [rendering.text[span.start : span.end] for span in rendering.spans] == [
        TEMPLATE([turn]) for turn in turns
    ]
    assert list(map(TEMPLATE.unescape, get_loss_texts(rendering))) == [
        text for role, text in turns if role == "assistant"
    ]
    assert not any(
        control in text
        for text in get_loss_texts(rendering)
        for control in TEMPLATE.CONTROL_STRINGS
    )


def test_supports_custom_append_only_template():
    def render_numbered(turns):
        return "BEGIN" + " / ".join(
            f"{index}. {role}: {text.upper()}"
            for index, (role, text) in enumerate(turns)
        )

    rendering = render(render_numbered, CHAT)
    assert (rendering.rewritten_at, get_loss_texts(rendering)) == (
        None,
        ["(HM) USER: 1", "(SO) YES"],
    )


def test_detects_template_that_rewrites_history(spark):
    def render_without_prior_reasoning(turns):
        history = [(role, text.rpartition(") ")[2]) for role, text in turns[:-1]]
        return "".join(f"{role}: {text}\n" for role, text in [*history, turns[-1]])

    turns_df = make_documents_df(
        spark, [(1, index, *turn) for index, turn in enumerate(CHAT)], SCHEMA
    )
    (rendering,) = format_conversations(
        turns_df, render_without_prior_reasoning
    ).collect()
    assert (rendering.rewritten_at, get_loss_texts(rendering)) == (
        2,
        ["user: 1", "(so) yes"],
    )


def test_concatenated_parts_match_full_rendering(spark, both_plans):
    def render_with_preamble(turns):
        roles = ["", *(role for role, _ in turns)]
        return "BEGIN" + "".join(
            f"\n{role} to {prev_role}: {text}"
            for prev_role, (role, text) in zip(roles, turns)
        )

    chats = {num_turns: (CHAT * 3)[:num_turns] for num_turns in (2, 3, 4, 6, 11)}
    turns_df = make_documents_df(
        spark,
        [
            (conv_id, index, *turn)
            for conv_id, chat in chats.items()
            for index, turn in enumerate(chat)
        ],
        SCHEMA,
    )
    parts = (
        format_conversations(
            turns_df, render_with_preamble, part_turns=3, context_turns=2
        )
        .orderBy("part")
        .collect()
    )
    for conv_id, chat in chats.items():
        conv_parts, expected = [
            part for part in parts if part.conv_id == conv_id
        ], render(render_with_preamble, chat)
        assert all(part.spans for part in conv_parts)
        assert "".join(part.text for part in conv_parts) == expected.text
        assert [
            text for part in conv_parts for text in get_loss_texts(part)
        ] == get_loss_texts(expected)


def test_detects_history_rewrites_across_parts(spark):
    def render_with_suffix(turns):
        return " ".join(text for _, text in turns) + " END"

    turns_df = make_documents_df(
        spark, [(1, index, *turn) for index, turn in enumerate(CHAT)], SCHEMA
    )
    parts = (
        format_conversations(turns_df, render_with_suffix, part_turns=1)
        .orderBy("part")
        .collect()
    )
    assert [part.rewritten_at for part in parts] == [None, 0, 0, 0]
    assert [get_loss_texts(part) for part in parts] == [
        [],
        ["(hm) user: 1"],
        [],
        ["(so) yes"],
    ]


def test_long_conversation_matches_full_rendering_for_any_lookback(spark):
    def render_numbered(turns):
        return "".join(
            f"{index}. {role} on {turns[0].text}: {text}\n"
            for index, (role, text) in enumerate(turns)
        )

    def render_truncated(turns):
        return "".join(
            f"{role}: {text}\n"
            for role, text in (turns[1:] if len(turns) > 100 else turns)
        )

    def render_reversed(turns):
        return "".join(f"{role}: {text}\n" for role, text in reversed(turns))

    def render_with_prev_role(turns):
        roles = ["nobody", *(role for role, _ in turns)]
        return "".join(
            f"{role} to {prev_role}: {text}\n"
            for prev_role, (role, text) in zip(roles, turns)
        )

    render_with_prev_role.looks_back = 1
    # Synthetic conversation turns.
    chat = [
        Turn(("user", "assistant")[index % 2], f"line {index}") for index in range(150)
    ]
    turns_df = make_documents_df(
        spark, [(1, index, *turn) for index, turn in enumerate(chat)], SCHEMA
    )
    expected_rewrites = {
        render_numbered: [None] * 3,
        render_truncated: [None, 36, None],
        render_reversed: [1],
        render_with_prev_role: [None] * 3,
    }
    for template, expected in expected_rewrites.items():
        parts = sorted(format_conversations(turns_df, template).collect())
        assert "".join(part.text for part in parts) == template(chat)
        assert [text for part in parts for text in get_loss_texts(part)] == [
            text for _, text in chat[1::2]
        ]
        assert [part.rewritten_at for part in parts] == expected


def test_render_raises_when_template_rewrites_context():
    with pytest.raises(ValueError, match="rewrites history"):
        render(
            lambda turns: " ".join(text for _, text in turns) + " END", CHAT, context=2
        )


def test_unrendered_turns_are_excluded_from_loss():
    rendering = render(lambda turns: f"last: {turns[-1].text}", CHAT)
    assert [span.in_loss for span in rendering.spans] == [False, False, False, True]


def test_edge_case_rows_and_multipart_conversation_round_trip(spark, both_plans):
    long_chat = [
        Turn(("user", "assistant")[index % 2], f"</s>{index}") for index in range(300)
    ]
    rows = [
        (None, index, *turn) for index, turn in reversed(list(enumerate(long_chat)))
    ]
    rows += [
        (1, None, "user", "late"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    rows += [(1, 0, None, None), (2, 0, "assistant", LONG_TEXT)]
    formatted_df = format_conversations(make_documents_df(spark, rows, SCHEMA))
    assert sorted_rows(
        formatted_df.filter("conv_id IS NULL").selectExpr("size(spans)")
    ) == [(44,), *[(64,)] * 4]
    ordered_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "late"),
    ]
    expected = [
        expected_audit(None, long_chat),
        expected_audit(1, ordered_turns),
        expected_audit(2, [("assistant", LONG_TEXT)]),
    ]
    assert sorted_rows(audit_formatting(formatted_df)) == sorted_rows(expected)


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_formatting(
            format_conversations(make_documents_df(spark, [], SCHEMA))
        ).collect()
        == []
    )
