"""Write conversations as one training text each, with a loss mask, from a declarative template."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are marked, which may follow which, and whose text is learnt.

    ``follows`` maps a state (the role before, or ``start``) to the roles that may
    come next. ``escape`` goes into control strings found inside texts, after
    their first character, so that a text can never open or close a turn.
    """

    before: str = "<|im_start|>{role}\n"
    after: str = "<|im_end|>\n"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    escape: str = "\\"
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "start": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})


CHAT = Template()


def _inside(template: Template, extra: str) -> re.Pattern:
    """A control string inside a text, with any number of escapes (and ``extra``) after its first character."""
    mark = re.escape(template.escape)
    return re.compile("|".join(f"({re.escape(c[0])}{mark}*){extra}({re.escape(c[1:])})" for c in template.controls))


def escaped(text: str, template: Template = CHAT) -> str:
    """``text`` with one more escape in each control string, also in those that hold some already."""
    return _inside(template, "").sub(lambda m: template.escape.join(x for x in m.groups() if x is not None), text)


def unescaped(text: str, template: Template = CHAT) -> str:
    """Undo :func:`escaped` exactly."""
    return _inside(template, re.escape(template.escape)).sub(lambda m: "".join(x for x in m.groups() if x is not None), text)


def segments(turns: list[tuple[str, str]], template: Template = CHAT) -> tuple[list[tuple[str, bool]], int | None]:
    """Walk the roles as states: text segments with their loss flags, and the first turn out of order (or None).

    Every turn gives three segments: its opening, its text and its closing. Only
    the text of learnt roles carries loss. A turn out of order is still written,
    and the walk goes on from it.
    """
    out, state, wrong = [], "start", None
    for at, (role, text) in enumerate(turns):
        if wrong is None and role not in template.follows.get(state, ()):
            wrong = at
        out += [(template.before.format(role=escaped(role, template)), False),
                (escaped(text, template), role in template.learnt), (template.after, False)]
        state = role
    if wrong is None and state == "start":
        wrong = 0
    return out, wrong


def read_turns(formatted: str, template: Template = CHAT) -> list[tuple[str, str]]:
    """The turns of a formatted conversation: the inverse of :func:`segments` joined."""
    head, tail = template.before.split("{role}")
    out, at = [], 0
    while at < len(formatted):
        at += len(head)
        end = formatted.index(tail, at)
        close = formatted.index(template.after, end + len(tail))
        out.append((unescaped(formatted[at:end], template), unescaped(formatted[end + len(tail):close], template)))
        at = close + len(template.after)
    return out


def formatted_conversations(rows: DataFrame, template: Template = CHAT) -> DataFrame:
    """One training text per conversation.

    ``rows`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by number (NULL first), then role and text;
    repeated rows stay. NULL text and role are empty. Returns ``conv_id``,
    ``formatted``, ``learnt`` (spans of the characters under the loss mask, as
    ``start`` and ``end``), ``valid`` (turn order accepted) and ``wrong_turn`` (the
    place of the first turn out of order, from 0). All rows with a NULL
    ``conv_id`` are one conversation. An empty table gives an empty result.
    """
    @F.arrow_udf("formatted string, learnt array<struct<start:int,end:int>>, valid boolean, wrong_turn int")
    def write(conversations: pa.Array) -> pa.Array:
        out = []
        for turns in conversations.to_pylist():
            parts, wrong = segments([(t["role"], t["text"]) for t in turns], template)
            spans, at = [], 0
            for text, learnt in parts:
                if learnt:
                    spans.append({"start": at, "end": at + len(text)})
                at += len(text)
            out.append({"formatted": "".join(text for text, _ in parts), "learnt": spans,
                        "valid": wrong is None, "wrong_turn": wrong})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("formatted", pa.string()), ("learnt", pa.list_(span)),
                                        ("valid", pa.bool_()), ("wrong_turn", pa.int32())]))

    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", write("turns").alias("w")).select("conv_id", "w.*"))
