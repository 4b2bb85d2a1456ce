"""Tests for chat templates and formatting. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest

from tests.llm import plain
from tests.llm.support import sha256, create_turns_df
from tests.support import assert_same_rows, records, rows
from tripflow.llm.chat_format import (
    CHATML,
    TAGGED,
    ChatFormat,
    format_conversations,
    parse_turns,
)
from tripflow.llm.summaries import summarize_formatting
from tripflow.llm.template_compiler import RefusedConversationError, compile_template
from tripflow.llm.template_syntax import Node, TemplateError

CHAT = [("system", "Be brief."), ("user", " Hi "), ("assistant", "Hé 𝒳!")]
LOOP_TEMPLATE = "{%% for m in messages %%}%s{%% endfor %%}"
# A format whose markers overlap with themselves and with each other.
HASH_FORMAT = ChatFormat("### ", ": ", "##!", ("«x»",))

STRICT_TEMPLATE = """
{%- set skipped = 1 if messages[0]['role'] == 'system' else 0 -%}
{%- if not skipped %}[no system]{% endif -%}
{%- for m in messages -%}
    {%- if loop.index0 >= skipped and m.role != ('user' if (loop.index - skipped) % 2 else 'assistant') -%}
        {{ raise_exception('turn ' ~ loop.index0 ~ ' is out of order') }}
    {%- endif -%}
    {% generation %}{{ m.content }}{% endgeneration %}@{{ messages[0].content }};
{%- endfor -%}
"""


def generate_adversarial_turns(chat_format: ChatFormat) -> list[tuple]:
    """Generate turns whose texts and roles contain markers, partial markers and escape-like sequences."""
    rng = random.Random(2)
    markers = [chat_format.opening, chat_format.separator, chat_format.closing]
    parts = [
        *markers,
        *chat_format.controls,
        *(marker[:2] for marker in markers),
        *"%#<\\\n é𝒳",
        "%3C",
        "25",
        "%0A",
    ]
    return [
        (
            conv_id,
            rng.choice([None, 1, turn, turn]),
            rng.choice(["user", "assistant", "assistant", None, role]),
            text,
        )
        for conv_id in [None, *range(80)]
        for turn in range(rng.randint(1, 9))
        for role in ["".join(rng.choices(parts, k=2))]
        for text in [
            rng.choice([None, *["".join(rng.choices(parts, k=rng.randint(0, 7)))] * 7])
        ]
        * rng.randint(1, 2)
    ]


@pytest.mark.parametrize(
    ("body", "rendered"),
    [
        (
            "{{ m['role'] | upper }}:{{ m.content | trim | length }} ",
            "SYSTEM:9 USER:2 ASSISTANT:5 ",
        ),
        ("{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}", "1/3,2/3,3/3"),
        (
            "{% if loop.first %}a{% elif 's' in m.role and loop.index0 % 2 == 1 %}b{% else %}c{% endif %}",
            "abc",
        ),
        ("{{ 1 + 7 % 4 - 2 }}{{ '' or 'x' }}{{ (true and 0) ~ '}}' }}", "2x0}}" * 3),
        (" a {# note #} {{- 'b\\n' -}} \n c", " a b\nc" * 3),
        (
            "{% set n = 'x' %}{% if loop.last %}{% set n = n + m.role|capitalize %}{% endif %}{{ n }}",
            "xxxAssistant",
        ),
        (
            "{{ m.role not in ['user', 'assistant',] }} {{ not m.role in [] }} ",
            "True True False True False True ",
        ),
        ("{{ m['content'].strip().upper() | replace('H', '-') }}", "BE BRIEF.-I-É 𝒳!"),
        ("{{ (m.role ~ ' x').title() if m.role.startswith('u') }}", "User X"),
        (
            "{% if tools is defined and tools %}{{ tools }}{% elif m.name is not defined %}-{% endif %}",
            "---",
        ),
        (
            "{{ messages[0]['role'] }}{{ messages | length }}{{ m.role is defined }} ",
            "system3True " * 3,
        ),
        ("{{ loop.index0 and 6 % loop.index0 or m.role }} ", "system user assistant "),
    ],
)
def test_renders_supported_template_syntax(body, rendered):
    assert compile_template(LOOP_TEMPLATE % body).render(CHAT) == (rendered, [])


def test_loop_assignments_are_scoped_to_one_iteration():
    body = "{{ n }}{% if loop.first %}{% set n = n + 1 %}{% endif %}{{ n }} "
    assert (
        compile_template(LOOP_TEMPLATE % body + "{{ n }}", {"n": 1}).render(CHAT)[0]
        == "12 11 11 1"
    )


def test_compiles_long_or_chain():
    chain = " or ".join(
        [*(f"m.role == 'tool{index}'" for index in range(60)), "m.role"]
    )
    assert (
        compile_template(LOOP_TEMPLATE % f"{{{{ {chain} }}}} ").render(CHAT)[0]
        == "system user assistant "
    )


def test_raise_exception_respects_short_circuit_evaluation():
    template = compile_template(
        LOOP_TEMPLATE % "{{ m.role != 'system' or raise_exception('no system turns') }}"
    )
    assert template.render(CHAT[1:])[0] == "TrueTrue"
    with pytest.raises(RefusedConversationError, match="no system turns"):
        template.render(CHAT)


@pytest.mark.parametrize("segment_turns", [2, 100])
def test_first_turn_and_refusal_propagate_to_all_segments(spark, segment_turns):
    roles = {"s": "system", "u": "user", "a": "assistant"}
    chats = {1: "suaua", 2: "uaua", 3: "uauaau", 4: "a", None: "suauu"}
    turns = [
        (key, turn, roles[code], f"{code}{turn}")
        for key, chat in chats.items()
        for turn, code in enumerate(chat)
    ]
    df = create_turns_df(spark, turns, ["refusal", "first_turn"])
    segments = records(
        format_conversations(
            df, replace(TAGGED, template=STRICT_TEMPLATE), segment_turns
        ).orderBy("segment")
    )
    texts = {
        key: "".join(
            segment["text"] for segment in segments if segment["conv_id"] == key
        )
        for key in chats
    }
    refusals = {
        key: f"turn {turn} is out of order"
        for key, turn in {3: 4, 4: 0, None: 4}.items()
    }
    accepted = {
        1: "s0@s0;u1@s0;a2@s0;u3@s0;a4@s0;",
        2: "[no system]u0@u0;a1@u0;u2@u0;a3@u0;",
    }
    assert texts == accepted | dict.fromkeys(refusals, "")
    for segment in segments:
        assert segment["refusal"] == refusals.get(segment["conv_id"])
        assert bool(segment["loss_spans"]) == (segment["conv_id"] in accepted)


def test_constants_are_folded_and_dead_branches_dropped():
    source = (
        "{% set a = bos ~ '-' %}{% if 1 > 2 or not quiet %}loud{% else %}{{ a | upper }}{% endif %}!"
        + LOOP_TEMPLATE % ""
    )
    _, text, loop = compile_template(
        source, {"bos": "<s>", "quiet": True}
    ).tree.children
    assert text == Node("output", None, (Node("constant", "<S>-!"),)) and loop == Node(
        "for", "m", (Node("block"),)
    )


@pytest.mark.parametrize(
    ("source", "complaint"),
    [
        (LOOP_TEMPLATE % "{{ m.content.__class__ }}", "not among the names"),
        (LOOP_TEMPLATE % "{{ ''.__class__ }}", "expected the end of the tag"),
        (LOOP_TEMPLATE % "{{ open('notes') }}", "expected the end of the tag"),
        (LOOP_TEMPLATE % "{{ m.role | eval }}", "no filter"),
        (LOOP_TEMPLATE % "{{ '{0.__class__}'.format(m.role) }}", "no filter or method"),
        (LOOP_TEMPLATE % "{{ messages[1].role }}", "not among the names"),
        (
            LOOP_TEMPLATE
            % "{% if loop.last %}{% set a = 1 %}{% endif %}{{ a is defined }}",
            "only some branches",
        ),
        (LOOP_TEMPLATE % "{{ [1, 2 }}", "expected ','"),
        (LOOP_TEMPLATE % "{% include 'other' %}", "expected a statement or endfor"),
        (
            LOOP_TEMPLATE % "{% if loop.last %}{% set a = 1 %}{% endif %}{{ a }}",
            "not among the names",
        ),
        (LOOP_TEMPLATE % "{{ '%999999999d' % 1 }}", "does not apply"),
        (LOOP_TEMPLATE % (LOOP_TEMPLATE % ""), "exactly one loop"),
        (LOOP_TEMPLATE % "" + "{{ m.role }}", "not among the names"),
        ("{% for m in range %}{% endfor %}", "expected 'messages'"),
        ("{% for m in messages %}", "before the template ends"),
        ("{{ 1 + }}", "expected a value"),
        ("{{ 'open }}", "not closed"),
        ("plain text", "exactly one loop"),
    ],
)
def test_rejects_unsafe_or_invalid_templates_at_compile_time(source, complaint):
    with pytest.raises(TemplateError, match=complaint):
        compile_template(source)


def test_renders_loss_mask_and_generation_prompt():
    text, spans = CHATML.compile(add_generation_prompt=True, learn_closing=True).render(
        CHAT[1:]
    )
    expected = (
        "<|im_start|>user\n Hi <|im_end|>\n<|im_start|>assistant\nHé 𝒳!<|im_end|>\n"
    )
    assert text == expected + "<|im_start|>assistant\n"
    assert [text[start:end] for start, end in spans] == ["Hé 𝒳!<|im_end|>"]
    nested = "-{% generation %}a{% generation %}b{% endgeneration %}{% endgeneration %}"
    assert compile_template(LOOP_TEMPLATE % nested).render(CHAT[:2]) == (
        "-ab-ab",
        [(1, 3), (4, 6)],
    )


def test_escapes_only_control_strings_and_their_escape_sequences():
    text, spans = TAGGED.compile().render([("assistant", "5% <b>\\ </turn> %3C %20")])
    assert (text, spans) == (
        "<turn>assistant\n5% <b>\\ %3C/turn> %253C %20</turn>\n",
        [(16, 43)],
    )


@pytest.mark.parametrize("chat_format", [TAGGED, CHATML, HASH_FORMAT])
def test_adversarial_turns_round_trip(spark, chat_format):
    turns = generate_adversarial_turns(chat_format)
    formatted_df = format_conversations(
        create_turns_df(spark, turns, ["turns", "rendered", "loss_spans"]), chat_format
    )
    parsed = rows(formatted_df.select("conv_id", parse_turns(chat_format)))
    actual = {
        conv_id: [tuple(turn.values()) for turn in chat] for conv_id, chat in parsed
    }
    assert actual == {
        conv_id: [turn[1:] for turn in chat]
        for conv_id, chat in plain.group_conversations(turns).items()
    }


def test_concatenated_segments_match_full_text_and_digests(spark):
    turns = [
        *generate_adversarial_turns(TAGGED),
        (99, 0, "assistant", "long </turn>" * 100_000),
        (99, 1, "assistant", "!"),
    ]
    formatted_df = format_conversations(
        create_turns_df(spark, turns), segment_turns=3, add_generation_prompt=True
    )
    segments = records(formatted_df.orderBy("segment"))
    expected = []
    for conv_id, chat in plain.group_conversations(turns).items():
        full_text, _ = TAGGED.compile(add_generation_prompt=True).render(
            [turn[1:] for turn in chat]
        )
        assert (
            "".join(
                segment["text"] for segment in segments if segment["conv_id"] == conv_id
            )
            == full_text
        )
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in chat)
        loss_text = "".join(text for _, role, text in chat if role == "assistant")
        expected.append(
            (
                conv_id,
                len(chat),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                len(full_text),
            )
        )
    assert_same_rows(summarize_formatting(formatted_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(summarize_formatting(format_conversations(create_turns_df(spark, []))))
        == []
    )


@pytest.mark.parametrize("closing", ["", "100%", "Done"])
def test_rejects_markers_that_conflict_with_escape_sequences(closing):
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatFormat("<turn>", "\n", closing)
