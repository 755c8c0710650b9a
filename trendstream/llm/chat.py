"""Conversations as training texts, with the parts that a model learns to write."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from trendstream.llm.templates import compile_template

START, END = "<|start|>", "<|end|>"
# Every turn: its role on the marker's line, its text, an end marker; a model learns the assistant's texts.
TURNS = (
    "{% for turn in turns %}{{ '" + START + "' }}{{ line(turn.role) }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ safe(turn.text) }}{% endgeneration %}{% else %}{{ safe(turn.text) }}{% endif %}"
    "{{ '" + END + "' }}\n{% endfor %}"
)
FORMATTED = "conv_id long, text string, loss array<struct<start:int,end:int>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ESCAPED = re.compile(r"<\\|\\\\|\\n")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)


def safe(text: str) -> str:
    """``text`` without any marker in it; ``plain`` gives the text back."""
    return text.replace("\\", "\\\\").replace("<", "<\\")


def line(text: str) -> str:
    """``safe`` text on one line."""
    return safe(text).replace("\n", "\\n")


def plain(text: str) -> str:
    """The text that ``safe`` or ``line`` was given."""
    return _ESCAPED.sub(lambda m: {"<\\": "<", "\\\\": "\\", "\\n": "\n"}[m[0]], text)


def conversations_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict[str, str]]]]:
    """Whole conversations from rows that come sorted by conversation; one is held at a time."""
    current: tuple[int | None] | None = None
    turns: list[dict[str, str]] = []
    for batch in batches:
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if current != (conv,):
                if current:
                    yield current[0], turns
                current, turns = (conv,), []
            turns.append({"role": role or "", "text": text or ""})
    if current:
        yield current[0], turns


def format_conversations(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per conversation: conv_id, the formatted text, and its learned spans in code points.

    Rows are turns, ordered by turn, then role and text where turns tie; a
    repeated row is a turn of its own.  Null roles and texts are empty ones,
    and rows with a null conv_id form one conversation.  Markers inside texts
    are escaped.  Other columns are ignored.
    """
    compile_template(template, {"safe": safe, "line": line})  # a faulty template fails here, not in a task

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"safe": safe, "line": line})
        rows: list[tuple] = []
        size = 0
        for conv, turns in conversations_of(batches):
            text, spans = render(turns=turns)
            rows.append((conv, text, spans))
            size += len(text)
            if size > 1 << 22:
                yield as_batch(rows)
                rows, size = [], 0
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        ids, texts, spans = zip(*rows)
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        loss = pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(span))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), loss], ["conv_id", "text", "loss"])

    rows = conversations.select("conv_id", "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(formatted, FORMATTED)


def read_back(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text formatted by the ``TURNS`` template."""
    return [(plain(role), plain(said)) for role, said in _TURN.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their texts: turns and learned text, with digests."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss"))):
                turns = read_back(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                learned = "".join(plain(text[s["start"] : s["end"]]) for s in loss)
                rows.append((conv, len(turns), sha256(said), len(learned), sha256(learned), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return formatted.mapInArrow(digests, DIGESTS)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
