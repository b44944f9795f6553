"""Templates, escaping and exact round trips of conversations. All chat turns
here are made up for the tests."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marquee.llm.chat import conversation_digests, escape, format_conversations, read_conversations, unescape
from marquee.llm.templates import TemplateError, compile_template, fold_body, parse

CONTROL_STRINGS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"]


def render(source, **scope):
    return "".join(compile_template(source, {"upper": str.upper})(**scope).parts)


def test_language():
    people = [{"name": "Ann", "old": True}, {"name": "Bo", "old": False}]
    source = "{% for p in people %}{% if p.old and not p.gone %}{{ p.name | upper }}{% elif p['name'] == 'Bo' %}b{% else %}-{% endif %};{% endfor %}"
    assert render(source, people=people) == "ANN;b;"
    assert render("{{ 'a' + 'b' != 'ab' or 'x' }}{{ missing }}") == "x"
    out = compile_template("ab{% generation %}{{ t }}{% endgeneration %}c", {})(t="xyz")
    assert out.spans == [(2, 5)] and "".join(out.parts) == "abxyzc"


def test_constants_are_folded():
    assert fold_body(parse("a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}no{% else %}d{% endif %}"), {"upper": str.upper}) == [("text", "abCd")]


@pytest.mark.parametrize("source", ["{% for x %}{% endfor %}", "{% if 1 %}", "{{ a. }}", "{{ f(1) }}", "{% import os %}", "{{ a | none }}", "{{ }}"])
def test_bad_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


def test_python_attributes_are_out_of_reach():
    with pytest.raises(TemplateError):
        render("{{ text.__class__ }}", text="x")


@given(st.lists(st.sampled_from([*CONTROL_STRINGS, "\\", "<", "[", "/", "s>", "INST]", "a"])).map("".join))
def test_escaping_is_reversible_and_complete(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL_STRINGS)


def test_conversations_round_trip(spark):
    tricky = "".join(CONTROL_STRINGS) + "<\\s>\\"
    rows = [(1, 1, "assistant", "Hello 🤷"), (1, 0, "user", "Hi\n"), (2, 0, None, None), (2, None, "system", tricky), (2, 5, "assistant", tricky),
            (2, 5, "assistant", tricky), (3, 0, "assistant", ""), (4, 0, tricky, "a" * 200_000)]
    table = spark.createDataFrame([(*r, "kept out") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    back = {r.conv_id: r for r in read_conversations(format_conversations(table)).collect()}
    turns = {c: [tuple(t) for t in r.turns] for c, r in back.items()}
    assert turns == {1: [("user", "Hi\n"), ("assistant", "Hello 🤷")],
                     2: [("system", tricky), ("", ""), ("assistant", tricky), ("assistant", tricky)],
                     3: [("assistant", "")], 4: [(tricky, "a" * 200_000)]}
    assert {c: r.learned for c, r in back.items()} == {1: "Hello 🤷", 2: tricky * 2, 3: "", 4: ""}
    first = conversation_digests(table).where("conv_id = 1").first()
    assert first.turns_sha256 == hashlib.sha256("user\nHi\n\nassistant\nHello 🤷\n".encode()).hexdigest()
    assert (first.n_turns, first.loss_chars) == (2, 7)
    assert first.loss_sha256 == hashlib.sha256("Hello 🤷".encode()).hexdigest()


def test_no_conversations(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
