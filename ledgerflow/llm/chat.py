"""Chat formatting with turn spans found from the rendered text alone.

A template is any function from a list of turns to a string.  It is treated as
a black box: successive prefixes of a conversation are rendered, and what a
prefix adds to the one before it is the new turn's span.  A template that
changes earlier output when a turn is added rewrites history; such a
conversation is flagged instead of getting wrong spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]
#: Prefixes grow to this many turns, then start again from the last turn, so that a long
#: conversation costs time in proportion to its length.  A template may look back that far.
PREFIX_TURNS = 16

_OPENS = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Put one more backslash into each ``<|``, ``<\|`` and so on, so that no text holds a control string."""
    return _OPENS.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def marked_turns(turns: list[Turn]) -> str:
    """The default template: ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break."""
    return "".join(f"<|im_start|>{_escape_role(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def turn_spans(turns: list[Turn], template: Template, prefix_turns: int | None = PREFIX_TURNS) -> tuple[str, list[tuple[int, int]]] | None:
    """The formatted conversation and the range of each turn's text in it, or None if the template rewrites history.

    The text's place inside a turn's span is where the renderings of two other
    texts in its place begin to differ, and what follows an empty text ends it.
    If the turns found from ``prefix_turns`` before them do not add up to the
    whole conversation as formatted, each turn is found from all before it.
    """
    parts, spans, length = [], [], 0
    context: list[Turn] = []
    before = template([])
    parts.append(before)
    length = len(before)
    frames: dict[tuple, tuple[str, str]] = {}
    for role, text in turns:
        if prefix_turns and len(context) >= prefix_turns:
            context = context[-1:]
            before = template(context)
        now = template([*context, (role, text)])
        if not now.startswith(before):
            return None
        frame = (role, len(context) if len(context) < 2 else 2)
        added = now[len(before):]
        head, tail = frames.get(frame, ("", ""))
        if frame not in frames or not (added.startswith(head) and added.endswith(tail)):
            empty, a, b = (template([*context, (role, t)])[len(before):] for t in ("", "a", "b"))
            head = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(empty))
            head, tail = frames[frame] = empty[:head], empty[head:]
        spans.append((length + len(head), length + len(added) - len(tail)))
        parts.append(added)
        length += len(added)
        context.append((role, text))
        before = now
    joined = "".join(parts)
    if prefix_turns and len(turns) > prefix_turns and joined != template(turns):
        return turn_spans(turns, template, None)
    return joined, spans


_FORMATTED = "conv_id long, formatted string, loss_spans array<struct<first:int,last:int>>, rewrites_history boolean"
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def format_conversations(conversations: DataFrame, template: Template = marked_turns,
                         trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: the formatted text and the ranges under the loss mask.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Turns come in order of
    ``turn`` (nulls first); rows that share one are ordered by role and text,
    and repeated rows all stay.  A null role or text counts as empty, and rows
    without ``conv_id`` form one conversation.  ``loss_spans`` holds code point
    ranges of the texts of ``trained_role``; it is null where
    ``rewrites_history`` is true.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done, size = [], 0
        for conv_id, own in groupby(turns, key=lambda r: r[0]):
            own = [(role, text) for _, _, role, text in own]
            found = turn_spans(own, template)
            if found is None:
                done.append((conv_id, template(own), None, True))
            else:
                spans = [{"first": a, "last": b} for (role, _), (a, b) in zip(own, found[1]) if role == trained_role]
                done.append((conv_id, found[0], spans, False))
            size += len(done[-1][1])
            if size > 1 << 22:
                yield batch_of(done)
                done, size = [], 0
        if done:
            yield batch_of(done)

    def batch_of(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.string(), _SPANS, pa.bool_()))],
            ["conv_id", "formatted", "loss_spans", "rewrites_history"])

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, _FORMATTED))


def read_marked_turns(formatted: DataFrame) -> DataFrame:
    """Read turns back from text in the default template.

    Adds ``turns`` (array of role and text) and ``loss_text``, the unescaped
    text under the loss mask, each range after the other.
    """
    @F.udf("struct<turns:array<struct<role:string,text:string>>,loss_text:string>", useArrow=True)
    def read(text, spans):
        turns = [{"role": _unescape_role(role), "text": unescape(said)} for role, said in _TURN.findall(text)]
        return {"turns": turns, "loss_text": "".join(unescape(text[s["first"]:s["last"]]) for s in spans or ())}

    return formatted.withColumn("read", read("formatted", "loss_spans")).select(
        *formatted.columns, "read.turns", "read.loss_text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and return its sizes and digests."""
    back = read_marked_turns(format_conversations(conversations))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "rewrites_history")
