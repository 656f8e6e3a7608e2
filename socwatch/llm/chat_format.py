"""Chat formatting: render conversations with any template and find each turn in the output.

The template is a black box.  The formatter renders one more turn at a time
and compares each output with the one before: what was added is the new
turn's span.  Two further renders, with a one-character text in place of the
turn's own, show where in that span the text begins and ends.  A template
that changes text it rendered earlier (say, one that drops older reasoning)
is detected, and its texts are then located in the final output.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socwatch.llm.texts import map_columns

Turn = tuple[str, str]
Render = Callable[[Sequence[Turn]], str]

#: Strings that steer a chat model.  Inside roles and texts they are written with a backslash after the first
#: character; texts that already hold such a form get one more, so unescaping gives every text back.
CONTROL = r"([<\[])(\\*(?:/?s>|/?INST\]))"
ESCAPED = r"([<\[])\\(\\*(?:/?s>|/?INST\]))"
TURNS = "array<struct<start:int, text_start:int, text_end:int, end:int, role:string>>"


def escape(text: str) -> str:
    return re.sub(CONTROL, r"\1\\\2", text)


def unescape(text: str) -> str:
    return re.sub(ESCAPED, r"\1\2", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The default template: ``<s>role``, a new line, the text, ``</s>`` and a new line for each turn."""
    return "".join(f"<s>{escape(role)}\n{escape(text)}</s>\n" for role, text in turns)


class Span(NamedTuple):
    start: int
    text_start: int
    text_end: int
    end: int


class Rendered(NamedTuple):
    output: str
    spans: list[Span]
    rewritten_at: list[int]


def _shared(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def render_turns(render: Render, turns: Sequence[Turn]) -> Rendered:
    """Render ``turns`` and locate each turn and its text; offsets count code points.

    Every prefix of the conversation is rendered, so time grows with the square of
    its length.  A turn that the template leaves out has an empty span at the end.
    ``rewritten_at`` lists the turns whose arrival changed earlier output; if
    there are any, a span covers the turn's text alone.
    """
    turns = list(turns)

    def text_bounds(k: int, until: int, known: int) -> tuple[int, int]:
        """Start of turn k's text in the render of ``turns[:until]``, and how much follows it.

        ``known`` characters are the same whatever the text is."""
        a, b = (render([*turns[:k], (turns[k][0], probe), *turns[k + 1 : until]]) for probe in "01")
        start = known + _shared(a[known:], b[known:])
        # A template may leave the turn out; both renders are then equal, and its span is empty.
        return start, max(0, len(a) - start - 1)

    output, spans, rewritten = render([]), [], []
    for k in range(len(turns)):
        longer = render(turns[: k + 1])
        if not longer.startswith(output):
            rewritten.append(k)
        elif not rewritten:
            start, after = text_bounds(k, k + 1, len(output))
            spans.append(Span(len(output), start, len(longer) - after, len(longer)))
        output = longer
    if rewritten:  # earlier places no longer hold: find every text in the final output
        bounds = [text_bounds(k, len(turns), 0) for k in range(len(turns))]
        spans = [Span(start, start, len(output) - after, len(output) - after) for start, after in bounds]
    return Rendered(output, spans, rewritten)


def format_conversations(conversations: DataFrame, render: Render = marked_turns) -> DataFrame:
    """One row per conversation: conv_id, formatted, turns (spans and roles) and rewrites_history.

    Turns stand in order of ``turn``, a null one first; rows with equal turns
    are ordered by role and text, and repeated rows all stay.  A null role or
    text is empty.  Rows without a conv_id form one conversation.  A
    conversation is one training example, so one task must hold it.
    """
    ordered = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    grouped = conversations.select("conv_id", "turn", "role", "text").groupBy("conv_id").agg(ordered.alias("turns"))

    def compute(conversations: list[list[dict]]) -> tuple[list, list, list]:
        made = []
        for rows in conversations:
            out = render_turns(render, [(row["role"], row["text"]) for row in rows])
            spans = [span._asdict() | {"role": row["role"]} for span, row in zip(out.spans, rows, strict=True)]
            made.append((out.output, spans, bool(out.rewritten_at)))
        return tuple(map(list, zip(*made, strict=True)))

    return map_columns(grouped, ["turns"], f"formatted string, turns {TURNS}, rewrites_history boolean", compute, keep=["conv_id"])


def turn_text(formatted: Column, turn: Column) -> Column:
    """The text of a located turn, read from the output and unescaped."""
    return F.regexp_replace(F.substring(formatted, turn["text_start"] + 1, turn["text_end"] - turn["text_start"]), ESCAPED, "$1$2")


def turn_role(formatted: Column, turn: Column) -> Column:
    """The role of a located turn of the default template, read from the output and unescaped."""
    header = F.substring(formatted, turn["start"] + 4, turn["text_start"] - turn["start"] - 4)
    return F.regexp_replace(header, ESCAPED, "$1$2")


def trained_text(formatted: Column, turns: Column, role: str = "assistant") -> Column:
    """All text under the loss mask: the texts of one role, in order, with nothing between."""
    own = F.filter(turns, lambda turn: turn["role"] == role)
    return F.array_join(F.transform(own, lambda turn: turn_text(formatted, turn)), "")
