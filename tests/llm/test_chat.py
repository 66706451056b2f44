"""Round-trip tests for chat formatting. All conversations here are synthetic."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.chat import (
    ESCAPE,
    ChatTemplate,
    audit_formatting,
    format_conversations,
)
from tests.llm.corpus import with_conflicting_columns, prose, rows
from tests.support import get_executed_plan, collect_by_key

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*"<|>/s[]\né", ESCAPE, *ChatTemplate().controls])
).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_text_and_loss_mask_match_expected_values(spark):
    turns = [
        (1, 2, "assistant", "né 🙂"),
        (1, 1, "user", "a</s>"),
        (1, 3, "assistant", ""),
        (2, 0, "user", "x"),
    ]
    formatted = format_conversations(rows(spark, TURNS_SCHEMA, turns))
    first, second = formatted.orderBy("conv_id").collect()
    assert (
        first.text
        == f"<|user|>\na<{ESCAPE}/s></s>\n<|assistant|>\nné 🙂</s>\n<|assistant|>\n</s>\n"
    )
    assert [first.text[start:end] for start, end in first.loss_spans] == ["né 🙂", ""]
    assert (second.part, second.text, second.loss_spans) == (0, "<|user|>\nx</s>\n", [])
    assert get_executed_plan(formatted).count("- Exchange") == 1


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), min_size=1))
def test_escaping_prevents_turn_injection(turns):
    template = ChatTemplate()
    roles, texts = (
        template.escape(pa.array(column)).to_pylist() for column in zip(*turns)
    )
    assert not any(
        control in escaped for escaped in roles + texts for control in template.controls
    )
    assert (
        template.parse(
            "".join(f"<|{role}|>\n{text}</s>\n" for role, text in zip(roles, texts))
        )
        == turns
    )


def test_rejects_unescapable_marker():
    with pytest.raises(ValueError, match="###"):
        ChatTemplate(turn_start="### ")


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[ROLE]", "[TEXT]", "[END]\n", trained_role="user")],
)
def test_edge_case_and_long_conversations_round_trip(spark, template):
    conversations = {
        1: [
            (-5, "system", None),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (None, None, "[END]</s>"),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"{turn}<|{ESCAPE}")
            for turn in range(100)
        ],
        3: [(0, "assistant", prose(400_000, 1)), (1, "user", "")],
        4: [(0, "tool|>", "[INST]")],
        None: [(None, "user", f"{i:04}") for i in range(2000)],
    }
    turns_df = rows(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns[::-1]
        ],
    )
    audits = collect_by_key(
        audit_formatting(
            with_conflicting_columns(turns_df), template, turns_per_part=8
        ),
        "conv_id",
    )
    assert audits.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        trained_text = "".join(
            text or "" for _, role, text in turns if role == template.trained_role
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assert audits[conv_id][1:5] == (
            len(turns),
            sha256(transcript),
            len(trained_text),
            sha256(trained_text),
        )
    assert (
        format_conversations(turns_df, template, turns_per_part=8).count()
        == 1 + 13 + 1 + 1 + 250
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_formatting(rows(spark, TURNS_SCHEMA, [])).isEmpty()
