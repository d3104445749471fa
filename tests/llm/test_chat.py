"""Tests for chat templates and conversation formatting. All chat turns in this module are synthetic."""

from __future__ import annotations

import random

import pytest

from rillmark.llm.chat import (
    TAGGED_TURNS,
    ChatFormat,
    format_conversations,
    parse_tagged_turns,
)
from rillmark.llm.chat_template import (
    Block,
    Constant,
    Template,
    TemplateError,
    Variable,
    Output,
)
from rillmark.llm.tables import SCHEMAS, read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, with_conflicting_columns

pytestmark = pytest.mark.side_by_side


def loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def get_loss_span_texts(row) -> list[str]:
    return [
        ChatFormat.unescape(row.formatted[start:end]) for start, end in row.loss_spans
    ]


def test_folds_constants_and_eliminates_dead_branches():
    body = "<{{ upper(tag) + '|' }}{% if n - 1 > 2 %}{{ m.role }}{% elif n in [1, 2] %}two{% endif %}>{{ m.content }}"
    _, turn_ast, _ = Template(loop(body), {"tag": "s", "n": 2}).trees
    assert turn_ast == Block((Output(Constant("<S|two>")), Output(Variable("content"))))


def test_chunked_rendering_matches_full_rendering():
    body = """{# numbered #} {{- loop.index }}/{{ loop.length }}
        {%- if loop.index0 % 2 == 1 and not m['role'] == 'tool' or loop.last -%}
        {% generation %}{{ trim(m.content) }}.{% endgeneration %}{% else %}{{ capitalize(m.role) }}{% endif %};"""
    template = Template("^" + loop(body) + "$")
    messages = [
        ("user", "a"),
        ("bot", " b "),
        ("user", "c"),
        ("tool", "d"),
        ("bot", "e"),
    ]
    rendered = template.render(messages)
    assert rendered.text == "^1/5User;2/5b.;3/5User;4/5Tool;5/5e.;$"
    assert [rendered.text[start:end] for start, end in rendered.spans] == ["b.", "e."]
    assert (
        template.render(messages[:2], 0, 5).text
        + template.render(messages[2:], 2, 5).text
        == rendered.text
    )


@pytest.mark.parametrize(
    "source",
    [
        loop("{{ m.__class__ }}"),
        loop("{{ m.content.upper() }}"),
        loop("{{ __import__('os') }}"),
        loop("{{ 'a' * 999999999 }}"),
        loop("{{ '%999999999d' % 1 }}"),
        loop("{{ [x for x in m] }}"),
        loop("{{ messages }}"),
        loop("{{ 1 + }}"),
        loop("{{ m.role"),
        loop("{% if m.role %}"),
        loop(loop("")),
        loop("") + "{{ m.role }}",
        "no loop",
    ],
)
def test_rejects_unsupported_template_syntax(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_messages_cannot_inject_control_strings():
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<role>",
        "</role>",
        "</TURN>",
        "\\",
        "<",
        "/",
        "turn>",
        "\n",
        "😀",
    ]
    for _ in range(2000):
        messages = [
            tuple("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in "rt")
            for _ in range(2)
        ]
        text = TAGGED_TURNS.render(messages).text
        assert (
            parse_tagged_turns(text) == messages and text.lower().count("</turn>") == 2
        )


def test_sample_conversations_round_trip(spark, sample_tables):
    turns_df = read_table(spark, sample_tables, "conversations")
    expected = {}
    for conv_id, _, role, text in sorted(turns_df.collect()):
        expected.setdefault(conv_id, []).append((role, text))
    rows = format_conversations(turns_df).collect()
    assert {row.conv_id: parse_tagged_turns(row.formatted) for row in rows} == expected
    for row in rows:
        assert get_loss_span_texts(row) == [
            text for role, text in expected[row.conv_id] if role == "assistant"
        ]


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = sorted(
        [(1, turn, "assistant", f"say {turn}") for turn in range(-9, 40)]
        + [(1, 5, "user", "again")] * 30
    )
    turns_df = create_df(spark, rows, SCHEMAS["conversations"])
    parts = format_conversations(turns_df, part_turns=8).sort("first_turn").collect()
    assert max(part.n_turns for part in parts) <= 8
    assert (
        "".join(part.formatted for part in parts)
        == TAGGED_TURNS.render([row[2:] for row in rows]).text
    )
    assert sum(map(get_loss_span_texts, parts), []) == [
        text for _, _, role, text in rows if role == "assistant"
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, 20, None, "tie"),
        (None, 20, "user", "tie"),
        (None, None, "user", "last"),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMAS["conversations"])
    )
    formatted = "".join(
        part.formatted
        for part in format_conversations(turns_df).sort("first_turn").collect()
    )
    assert parse_tagged_turns(formatted) == [
        (role or "", text or "") for _, _, role, text in rows
    ]
    assert (
        format_conversations(create_df(spark, [], SCHEMAS["conversations"])).collect()
        == []
    )
