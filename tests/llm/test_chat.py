"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.chat import (
    VOCABULARY_FILE,
    ChatTemplate,
    format_conversations,
    decode_conversations,
)
from shoptrail.llm.chat_digests import conversation_digests
from shoptrail.llm.tokens import byte_level_encoding, resolve_tokenizer_path
from shoptrail.session import create_local_df
from tests.brute_force import group_by_key
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

TEMPLATE = ChatTemplate(resolve_tokenizer_path(VOCABULARY_FILE))
TURNS = [
    *(
        (1, turn, role, text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
        for role in ("user", "assistant")
    ),
    *(
        (2, turn, "assistant", f"{token}\\{token}\\")
        for turn, token in enumerate(TEMPLATE.controls)
    ),
    *[
        (3, None, "user", "last"),
        (3, 5, None, "no role"),
        (3, -1, "to[SAYS]ol", "x"),
        *[(3, 2, "assistant", "2x")] * 2,
    ],
    *[
        (4, 0, "system", " " * 200_000),
        (4, 1, "assistant", "long " * 100_000),
        (None, 0, "user", "no id"),
    ],
    *((5, 1000 * turn, "assistant", str(turn)) for turn in range(300, 0, -1)),
]


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "conv_id LONG, turn LONG, role STRING, text STRING"
        )
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TEMPLATE.controls, "\\", "<", "[", "/", "s>", "\n", "é"])
    ).map("".join)
)
def test_escaping_leaves_no_control_tokens_and_is_reversible(text):
    escaped = TEMPLATE.escape(text)
    assert (
        not any(token in escaped for token in TEMPLATE.controls)
        and TEMPLATE.unescape(escaped) == text
    )
    assert max(TEMPLATE.text_ids(text), default=0) < TEMPLATE.first_reserved_id


@pytest.mark.parametrize("train_on_end", [True, False])
def test_control_tokens_wrap_turns_and_loss_mask_covers_reply(spark, train_on_end):
    template = ChatTemplate(TEMPLATE.ranks_file, train_on_end=train_on_end)
    turns = create_turns_df(
        spark, [(1, 1, "assistant", "Hello there"), (1, 0, "user", "Hi")]
    )
    (row,) = format_conversations(turns, template).collect()
    encode = byte_level_encoding(template.ranks_file).encode_ordinary
    encode_control = template.mark_ids
    prompt_ids = (
        encode_control("<s>")
        + encode_control("[INST]")
        + encode("Hi")
        + encode_control("[/INST]")
        + encode_control("[REPLY]")
    )
    assert row.input_ids == prompt_ids + encode("Hello there") + encode_control("</s>")
    assert row.loss_mask == [False] * len(prompt_ids) + [True, True, train_on_end]


@pytest.mark.parametrize("part_turns, most_parts", [(1000, 1), (7, 43)])
def test_conversations_round_trip_even_when_split_into_parts(
    spark, part_turns, most_parts
):
    expected = []
    for conv_id, turns in group_by_key(
        (c, (t is None, t, role or "", text or "")) for c, t, role, text in TURNS
    ).items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    decoded = decode_conversations(
        format_conversations(create_turns_df(spark, TURNS), TEMPLATE, part_turns),
        TEMPLATE,
    )
    assert_same_rows(conversation_digests(decoded).drop("formatted_chars"), expected)
    parts = group_by_key(collect_rows(decoded.select("conv_id", "formatted")))
    assert len(parts[5]) == most_parts and parts[None] == ["<s>[INST]no id[/INST]"]


def test_empty_input_returns_no_conversations(spark):
    formatted = format_conversations(create_turns_df(spark, []), TEMPLATE)
    assert (
        collect_rows(conversation_digests(decode_conversations(formatted, TEMPLATE)))
        == []
    )


def test_rejects_ambiguous_control_tokens():
    with pytest.raises(ValueError):
        ChatTemplate(TEMPLATE.ranks_file, begin="</s>")
