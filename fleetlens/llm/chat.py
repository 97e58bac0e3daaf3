"""Formatting conversations with a chat template that is only known by what it renders.

A template is a function from turns to text. To find out where each turn stands
in the output, successive prefixes of a conversation are rendered and compared:
what a turn adds is its span, and a mark in place of its text shows where the
text begins. A template that changes earlier output when a turn is added is
reported instead of trusted.

Control strings of the template are escaped inside texts, so a text can never
open or close a turn, and can be read back exactly.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
SEGMENT_TURNS = 32
_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """``render(turns, continues)`` formats turns; ``continues`` says that others of the conversation came before.

    ``controls`` are the strings with a meaning of their own; ``parse`` reads turns back from rendered text.
    ``appends`` promises that a further turn never changes earlier output, so long conversations may be rendered in segments.
    """

    render: Callable[[list[Turn], bool], str]
    controls: tuple[str, ...]
    parse: Callable[[str], list[Turn]]
    appends: bool = False
    _patterns: tuple[re.Pattern, re.Pattern] = field(init=False, repr=False)

    def __post_init__(self):
        # An escape follows a control string's first character; those already there get one more.
        plain = "|".join(f"{re.escape(c[0])}(?={re.escape(_ESCAPE)}*{re.escape(c[1:])})" for c in self.controls)
        escaped = "|".join(f"{re.escape(c[0] + _ESCAPE)}(?={re.escape(_ESCAPE)}*{re.escape(c[1:])})" for c in self.controls)
        object.__setattr__(self, "_patterns", (re.compile(plain), re.compile(escaped)))

    def escape(self, text: str) -> str:
        return self._patterns[0].sub(lambda m: m.group() + _ESCAPE, text)

    def unescape(self, text: str) -> str:
        return self._patterns[1].sub(lambda m: m.group()[0], text)


def _render_instructions(turns: list[Turn], continues: bool) -> str:
    parts = [] if continues else ["<s>"]
    for role, text in turns:
        if role == "user":
            parts.append(f"[INST] {text} [/INST]")
        elif role == "assistant":
            parts.append(f" {text} </s>")
        else:
            parts.append(f"[ROLE]{role}[/ROLE] {text} </s>")
    return "".join(parts)


_INSTRUCTION_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[ROLE\](.*?)\[/ROLE\] (.*?) </s>| (.*?) </s>", re.DOTALL)


def _parse_instructions(text: str) -> list[Turn]:
    turns = []
    for m in _INSTRUCTION_TURN.finditer(text.removeprefix("<s>")):
        user, role, other, assistant = m.groups()
        turns.append(("user", user) if user is not None else ("assistant", assistant) if assistant is not None else (role, other))
    return turns


INSTRUCTIONS = ChatTemplate(_render_instructions, ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"), _parse_instructions, appends=True)


def _place_mark(turns: list[Turn]) -> str:
    """A text that stands in none of the turns."""
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    return next(mark for i in itertools.count() if (mark := f"\ue000text{i}\ue001") not in said)


def locate_turns(turns: list[Turn], template: ChatTemplate, continues: bool = False) -> tuple[str, list[dict]]:
    """Render escaped turns and find, for each, its span, its text's span, and whether it changed earlier output.

    A text's span is null where the template does not keep the text as it is.
    """
    output, mark = template.render([], continues), _place_mark(turns)
    spans = []
    for i, (role, text) in enumerate(turns):
        longer = template.render(turns[: i + 1], continues)
        start = len(output) if longer.startswith(output) else len(os.path.commonprefix([output, longer]))
        begin = template.render([*turns[:i], (role, mark)], continues).find(mark)
        spans.append({"role": role, "start": start, "end": len(longer), "text_start": begin, "text_end": begin + len(text), "rewrites": start < len(output)})
        output = longer
    for span, (_, text) in zip(spans, turns):
        if span["text_start"] < 0 or output[span["text_start"] : span["text_end"]] != text:
            span["text_start"] = span["text_end"] = None
    return output, spans


_SPAN = pa.struct([("role", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("text_start", pa.int64()), ("text_end", pa.int64()), ("rewrites", pa.bool_())])
_FORMATTED = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(_SPAN))])


def _format_batches(batches: Iterator[pa.RecordBatch], template: ChatTemplate, size: int | None) -> Iterator[pa.RecordBatch]:
    nothing = object()
    current, segment, turns = nothing, 0, []

    def done() -> dict:
        text, spans = locate_turns(turns, template, segment > 0)
        return {"conv_id": current, "segment": segment, "formatted": text, "turns": spans}

    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if turns and (conv_id != current or len(turns) == size):
                rows.append(done())
                segment, turns = (segment + 1 if conv_id == current else 0), []
            current = conv_id
            turns.append((template.escape(role or ""), template.escape(text or "")))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _FORMATTED)
    if turns:
        yield pa.RecordBatch.from_pylist([done()], _FORMATTED)


def format_conversations(rows: DataFrame, template: ChatTemplate = INSTRUCTIONS, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Format conversations, one row for every ``segment_turns`` turns, or one row each if the template may change earlier output.

    Reads ``conv_id, turn, role, text``. Returns ``conv_id``, ``segment`` (from
    0), ``formatted`` (a conversation's text is that of its segments in order)
    and ``turns``: for each its role, span, text span, and whether it rewrites
    earlier output. Turns are ordered by ``turn`` (null first), ties by role and
    text; repeated rows are turns of their own. Null roles and texts are empty.
    A null ``conv_id`` is a conversation like any other. An empty table gives an
    empty result.

    Rows pass in order, so with a template that only appends, memory holds one
    segment however long a conversation is, and comparing prefixes stays linear in
    its length. Other templates need the whole conversation at every turn.
    """
    size = segment_turns if template.appends else None
    ordered = rows.select(F.col("conv_id").cast("long").alias("conv_id"), "role", "text", "turn").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    turns = "array<struct<role:string,start:long,end:long,text_start:long,text_end:long,rewrites:boolean>>"
    return ordered.mapInArrow(lambda b: _format_batches(b, template, size), f"conv_id long, segment long, formatted string, turns {turns}")


def _digest_batches(batches: Iterator[pa.RecordBatch], template: ChatTemplate) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    state = None

    def done() -> list:
        conv_id, n, turns, chars, loss, length = state
        return [conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), length]

    def batch_of(rows: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        rows = []
        for conv_id, segment, text, spans in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if segment == 0:
                if state:
                    rows.append(done())
                state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in template.parse(text):
                state[1] += 1
                state[2].update(f"{template.unescape(role)}\n{template.unescape(said)}\n".encode())
            for span in spans:
                if span["role"] == "assistant" and span["text_start"] is not None:
                    learned = template.unescape(text[span["text_start"] : span["text_end"]])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
            state[5] += len(text)
        if rows:
            yield batch_of(rows)
    if state:
        yield batch_of([done()])


def digest_conversations(formatted: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Read formatted conversations back, one row each: turns, digests of all turns and of the text to learn, and lengths.

    Takes the result of :func:`format_conversations` as it is, with each conversation's segments in order.
    """
    return formatted.mapInArrow(
        lambda b: _digest_batches(b, template),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
