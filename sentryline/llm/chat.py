"""Conversations as training text, with the place of every turn and a loss mask.

A template is any function from a list of messages to a text; nothing is known
about how it works.  The conversation is rendered after every turn.  What a turn adds to
the output of the turns before it is its span.  A template that changes earlier
output is noticed, since the new output doesn't begin with the old one.  Inside a
turn's span, the message text lies between what stays the same when only the text
is exchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Message = dict[str, str]
Template = Callable[[list[Message]], str]

START, END = "<|im_start|>", "<|im_end|>"
_SPANS = ("array<struct<role:string,start:bigint,end:bigint,text_start:bigint,text_end:bigint,loss:boolean>>")


def escape(text: str) -> str:
    """Text without control strings: every ``<|``, also one with backslashes inside, gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def marked_turns(messages: list[Message]) -> str:
    """The default template: a marker, the role, a line feed, the text and an end marker for every turn."""
    return "".join(f"{START}{escape_role(m['role'])}\n{escape(m['text'])}{END}\n" for m in messages)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that ``marked_turns`` wrote."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        turns.append((unescape_role(role), unescape(text[:text.rindex(END)])))
    return turns


def shared(a: str, b: str) -> int:
    """How many characters both texts start with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def render(messages: list[Message], template: Template, learn: str = "assistant") -> tuple[str, list[dict], list[int]]:
    """The formatted text, the turns' spans, and the numbers of turns at which earlier output changed.

    Spans hold character positions.  ``loss`` marks the turns of the role to be
    learned.  Every turn is rendered after all turns before it, since a template may
    do anything with them.  After a change of earlier output, the spans found so far
    no longer fit: they are dropped and the next one starts where the outputs part.
    """
    before, spans, rewrites = "", [], []
    for k, message in enumerate(messages):
        now = template(messages[:k + 1])
        start = shared(before, now)
        if start < len(before):
            rewrites.append(k)
            spans.clear()
        # Two texts that differ in their first and last character show where the text stands.
        one, two = (template([*messages[:k], {**message, "text": probe}]) for probe in ("a", "b"))
        head = shared(one, two)
        tail = len(one) - head - 1
        spans.append({"role": message["role"], "start": start, "end": len(now), "text_start": head,
                      "text_end": len(now) - tail, "loss": message["role"] == learn})
        before = now
    return before, spans, rewrites


def format_conversations(turns: DataFrame, template: Template = marked_turns, learn: str = "assistant",
                         id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``spans`` and ``rewrites``.

    ``turns`` has an id, ``turn``, ``role`` and ``text``.  Turns are put in order
    of their number (NULL first), then role and text; repeated rows are repeated
    turns, NULL roles and texts are empty, and other columns are ignored.  A NULL
    id is a conversation of its own.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    whole = turns.groupBy(id_column).agg(F.sort_array(F.collect_list(turn)).alias("messages"))
    schema = StructType([whole.schema[0], *StructType.fromDDL(
        f"formatted string, spans {_SPANS}, rewrites array<int>")])
    types = [to_arrow_type(f.dataType) for f in schema[1:]]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [render(messages, template, learn) for messages in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([d[i] for d in done], t) for i, t in enumerate(types))], names=names)

    return whole.mapInArrow(run, schema)


def conversation_digests(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What ``marked_turns`` texts hold, read back from the text and spans of ``format_conversations``.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` all text under the loss mask.
    """
    schema = StructType([conversations.schema[id_column], *StructType.fromDDL(
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")])
    types = [to_arrow_type(f.dataType) for f in schema[1:]]
    names = schema.names

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(formatted)
                learned = "".join(unescape(formatted[s["text_start"]:s["text_end"]]) for s in spans if s["loss"])
                rows.append((len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)),
                             len(learned), digest(learned), len(formatted)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))], names=names)

    return conversations.select(id_column, "formatted", "spans").mapInArrow(run, schema)
