"""Tests for chat formatting. All turns and templates are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlens.llm import chat
from playlens.llm.escaping import unescape
from playlens.llm.template_compiler import compile_template
from playlens.llm.template_syntax import Constant, Loop, Output, TemplateError, Variable
from playlens.operators.relational import create_literal_table

MESSAGE_LOOP_TEMPLATE = "{{% for m in messages %}}{}{{% endfor %}}".format
TURNS = [("system", " Be brief. "), ("user", "Hi"), ("assistant", "Hello")]
FRAGMENTS = ["#", "###", "</turn>", "</", "\\", "\\x23;", ": ", "\n", "assistant", "😀"]
ADVERSARIAL_FRAGMENTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            MESSAGE_LOOP_TEMPLATE(
                "{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}"
            ),
            "1/3,2/3,3/3",
        ),
        (
            MESSAGE_LOOP_TEMPLATE("{{ '<' + m['content'] | trim | upper + '>' }}"),
            "<BE BRIEF.><HI><HELLO>",
        ),
        (
            MESSAGE_LOOP_TEMPLATE(
                "{% if loop.first %}a{% elif 'H' in m.content and loop.index0 % 2 %}b{% else %}c{% endif %}"
            ),
            "abc",
        ),
        (
            MESSAGE_LOOP_TEMPLATE(
                "  {{- m.role | replace('s', '') | length -}} \n{# note #}"
            ),
            "436",
        ),
        (
            "{% set x = 'a' %}"
            + MESSAGE_LOOP_TEMPLATE(
                "{% if loop.first %}{% set x = 'b' %}{% endif %}{{ x }}"
            )
            + "{{ x }}",
            "baaa",
        ),
        (
            MESSAGE_LOOP_TEMPLATE(
                "{% set x = 1 %}{% if loop.last %}{% set x = m.role %}{% endif %}{{ x }}"
            ),
            "11assistant",
        ),
        (
            "{{ '}} %} \\'' }}{{ none or 5 - 2 - 1 }}"
            + MESSAGE_LOOP_TEMPLATE("{{ loop.first or '' }}"),
            "}} %} '2True",
        ),
    ],
)
def test_rendering(source, expected):
    assert compile_template(source).render(TURNS)[0] == expected


def test_constants_are_folded_and_dead_branches_dropped():
    source = "{% set n = 1 + 2 %}a{{ bos | upper }}{% if n > 2 %}b{% else %}{{ dead }}{% endif %}"
    template = compile_template(
        source + MESSAGE_LOOP_TEMPLATE("{{ n ~ '' }}:{{ m.role if true else dead }}"),
        bos="<s>",
    )
    body = (Output(Constant("3:")), Output(Variable("m.role")))
    assert template.tree == (Output(Constant("a<S>b")), Loop("m", body))


@pytest.mark.parametrize(
    "source",
    [
        MESSAGE_LOOP_TEMPLATE("{{ m.content.__class__ }}"),
        MESSAGE_LOOP_TEMPLATE("{{ m['__dict__'] }}"),
        MESSAGE_LOOP_TEMPLATE("{{ m.content.upper() }}"),
        MESSAGE_LOOP_TEMPLATE("{{ open }}"),
        MESSAGE_LOOP_TEMPLATE("{{ m.content | eval }}"),
        MESSAGE_LOOP_TEMPLATE("{{ 'a' * 9999999999 }}"),
        MESSAGE_LOOP_TEMPLATE("{{ '%9999999999d' % 1 }}"),
        MESSAGE_LOOP_TEMPLATE("{% import 'os' %}"),
        MESSAGE_LOOP_TEMPLATE(MESSAGE_LOOP_TEMPLATE("")),
        MESSAGE_LOOP_TEMPLATE(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
        MESSAGE_LOOP_TEMPLATE("{% if true %}"),
        MESSAGE_LOOP_TEMPLATE("{{ 1 %}"),
        MESSAGE_LOOP_TEMPLATE("") + "{{ m.role }}",
        MESSAGE_LOOP_TEMPLATE("") + "{{ 1",
        "no loop",
    ],
)
def test_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_rendering_in_parts_matches_full_render():
    template = compile_template(
        "<"
        + MESSAGE_LOOP_TEMPLATE(
            "{{ loop.index }}{% generation %}{{ m.role }}{% endgeneration %}"
        )
        + ">"
    )
    assert template.render(TURNS) == (
        "<1system2user3assistant>",
        [(2, 8), (9, 13), (14, 23)],
    )
    assert [template.render([turn], i, 3)[0] for i, turn in enumerate(TURNS)] == [
        "<1system",
        "2user",
        "3assistant>",
    ]


def test_appends_generation_prompt():
    text, spans = chat.standard_template(add_generation_prompt=True).render(
        [("user", "Hi")]
    )
    assert (text, spans) == ("### user: Hi</turn>\n### assistant: ", [])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_FRAGMENTS.map("".join), ADVERSARIAL_FRAGMENTS.map("".join)
        ),
        max_size=4,
    )
)
def test_adversarial_turns_round_trip_without_marker_injection(turns):
    text, spans = chat.standard_template().render(turns)
    assert chat.parse_standard(text) == turns
    assert text.count(chat.TURN_START) == text.count(chat.TURN_END) == len(turns)
    responses = [content for role, content in turns if role == "assistant" and content]
    assert [unescape(text[slice(*span)]) for span in spans] == responses


def test_audit_matches_source_digests(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"### é{turn}") for turn in range(50)
    ]
    rows += [
        (2, 0, None, None),
        (2, 1, "assistant", "a"),
        (2, 1, "assistant", "a"),
        (2, 1, "assistant", "b"),
    ]
    rows += [
        (2, None, "assistant", "\\" * 100_000),
        (None, 0, "user", ""),
        (None, 5, "assistant", None),
    ]
    turns_df = create_literal_table(
        spark, rows[::-1], "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    template = chat.standard_template()
    formatted_df = chat.format_conversations(
        turns_df.selectExpr("*", "1 AS part", "2 AS place"), template, turns_per_part=8
    )
    assert formatted_df.filter("conv_id = 1").count() == 7

    actual = chat.audit_conversations(formatted_df).collect()
    assert {row.conv_id for row in actual} == {1, 2, None}
    for row in actual:
        messages = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        digests = (
            sha256(text.encode()).hexdigest()
            for text in ("".join(f"{r}\n{t}\n" for r, t in messages), assistant_text)
        )
        assert row[1:] == (
            len(messages),
            next(digests),
            len(assistant_text),
            next(digests),
            len(template.render(messages)[0]),
        )
