"""Conversations as training text, with the parts that the model learns to say."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.templates import compile_template

TEMPLATE = """\
{% for m in messages %}<s>[ROLE]{{ m.role | escape }}[/ROLE]\
{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}\
{% else %}[INST]{{ m.text | escape }}[/INST]{% endif %}</s>{% endfor %}"""

#: A control string of the template with any number of backslashes inside.
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]|ROLE\]))")
TURN = re.compile(r"<s>\[ROLE\](.*?)\[/ROLE\](?:\[INST\](.*?)\[/INST\]|(.*?))</s>", re.DOTALL)

MESSAGES = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def escape(text: str | None) -> str:
    """Puts one more backslash inside whatever looks like a control string."""
    return CONTROL.sub(r"\1\2\\\3", text or "")


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def format_conversations(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``formatted`` text and the ``generated`` spans of every conversation.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Turns
    come in order of ``turn``, missing ones first and equal ones by role and
    text. Missing roles and texts count as empty. Spans are (start, end) in
    characters. A conversation is one text, so one task holds it whole."""

    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = compile_template(template, {"escape": escape, "trim": lambda x: (x or "").strip()})
        for batch in batches:
            done = [run(messages=messages.as_py()) for messages in batch]
            yield pa.StructArray.from_arrays(
                [pa.array(["".join(x.parts) for x in done], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in x.spans] for x in done],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["formatted", "generated"])

    render.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    formatted = F.arrow_udf(render, "formatted string, generated array<struct<start: bigint, end: bigint>>")
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("m"))
    return turns.select("conv_id", formatted("m").alias("f")).select("conv_id", "f.formatted", "f.generated")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back: ``turns`` (role and text of each) and
    ``learned``, the text inside the generated spans, both without escapes."""

    @F.arrow_udf("turns array<struct<role: string, text: string>>, learned string")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        turns, learned = [], []
        for text, generated in zip(texts.to_pylist(), spans.to_pylist()):
            turns.append([{"role": unescape(m[1]), "text": unescape(m[3] if m[2] is None else m[2])}
                          for m in TURN.finditer(text)])
            learned.append("".join(unescape(text[s["start"] : s["end"]]) for s in generated))
        return pa.StructArray.from_arrays([pa.array(turns, MESSAGES), pa.array(learned, pa.string())], ["turns", "learned"])

    return formatted.withColumn("back", read("formatted", "generated")).select("*", "back.turns", "back.learned").drop("back")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations and digests what their formatted text gives back:
    number and digest of the turns, length and digest of the learned text."""
    back = read_conversations(format_conversations(rows))
    turns = F.concat_ws("", F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
