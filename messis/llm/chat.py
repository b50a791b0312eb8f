"""Render conversations in a chat template that can be read back without loss.

A turn is ``<|turn|>role<|text|>text<|end|>``. A rendered conversation is parsed again and compared
with its source. Where content looks like a mark, the parser would recover something else; such
content is escaped with a backslash after ``<`` until the two agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_MARK, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Put a backslash into everything that could be read as a mark."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"<\1|", text)


def parse(rendered: str) -> list[tuple[str, str, int, int]] | None:
    """Recover (role, text, start, end) of each turn, with the span of the text as rendered; None if it isn't in the template."""
    turns, at = [], 0
    while at < len(rendered):
        turn = _TURN.match(rendered, at)
        if not turn:
            return None
        turns.append((unescape(turn[1]), unescape(turn[2]), *turn.span(2)))
        at = turn.end()
    return turns


def render(turns: list[tuple[str, str]]) -> str:
    """Render (role, text) turns so that ``parse`` gives them back."""
    source, written = turns, turns
    while True:
        rendered = "".join(f"<|turn|>{role}<|text|>{text}<|end|>" for role, text in written)
        back = parse(rendered)
        if back is not None and [x[:2] for x in back] == source:
            return rendered
        conflicts = [(escape(a), escape(b)) for a, b in source]
        if conflicts == written:
            raise ValueError("a conversation can't be rendered without loss")
        written = conflicts


def _format(trained_role: str):
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks = [], []
            for turns in batch["turns"].to_pylist():
                rendered = render([(x["role"] or "", x["text"] or "") for x in turns])
                texts.append(rendered)
                masks.append([{"start": a, "end": b} for role, _, a, b in parse(rendered) if role == trained_role])
            yield pa.record_batch([batch["conv_id"], pa.array(texts, pa.string()), pa.array(masks, span)], names=["conv_id", "formatted", "loss_spans"])

    return run


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Return (conv_id, formatted, loss_spans), one row per conversation of ``turns`` (conv_id, turn, role, text).

    ``loss_spans`` gives the [start, end) character spans of ``formatted`` that a model is trained to write: the
    texts of ``trained_role``. Turns are in order of ``turn``, nulls first and ties by role and text; repeated rows
    are turns of their own. Null roles and texts are empty ones, rows with a null conv_id form one
    conversation, and other columns are ignored. A conversation is one training example and must fit in one row.
    """
    row = F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return grouped.mapInArrow(_format(trained_role), "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, formatted, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_spans")), strict=True):
            turns = parse(formatted)
            trained = "".join(unescape(formatted[x["start"] : x["end"]]) for x in spans)
            said = "".join(f"{role}\n{text}\n" for role, text, _, _ in turns)
            rows.append({"conv_id": conv_id, "n_turns": len(turns), "turns_sha256": sha256(said.encode()).hexdigest(), "loss_chars": len(trained), "loss_sha256": sha256(trained.encode()).hexdigest(), "formatted_chars": len(formatted)})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_DIGEST)


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the trained text, read from the output of ``format_conversations`` alone.

    A pipeline compares them with digests of its source to prove that nothing was lost.
    """
    return formatted.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
