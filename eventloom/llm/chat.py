"""Conversations as training texts, with the spans that a model should learn.

A template is a black box that renders a list of turns. It is called for one more turn at a time, and comparing each text
with the one before locates the turn, whatever the template writes around it. Where a new turn changes what stood before (some
templates drop earlier reasoning, say), the text so far becomes a sample of its own and a new one begins, so every
assistant turn is learned once and in the context that the template gave it.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
_SAMPLES = "array<struct<text:string,spans:array<struct<start:int,stop:int>>>>"
_SAMPLE_TYPE = pa.list_(pa.struct([("text", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]))

_MARK = re.compile(r"<(/?)(\\*)turn")
_MARKED = re.compile(r"<(/?)\\(\\*)turn")
_TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.S)
_ROLE = {"\\": r"\\", ">": r"\g", "\n": r"\n"}


@functools.lru_cache(1024)
def _turn(role: str, text: str) -> str:
    role = "".join(_ROLE.get(c, c) for c in role)
    return f"<turn {role}>\n{escaped(text)}</turn>\n"


def escaped(text: str) -> str:
    """The text with one more backslash in everything that reads like a mark of the template."""
    return _MARK.sub(r"<\1\\\2turn", text)


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return _MARKED.sub(r"<\1\2turn", text)


def render_turns(turns: Sequence[Turn]) -> str:
    """The default template: each turn between marks that name its role and that no text can imitate."""
    return "".join(_turn(role, text) for role, text in turns)


def parse_turns(text: str) -> list[Turn]:
    """The turns of a text of :func:`render_turns`."""
    role = lambda r: re.sub(r"\\(.)", lambda m: {"g": ">", "n": "\n"}.get(m[1], m[1]), r)
    return [(role(r), unescaped(t)) for r, t in _TURN.findall(text)]


def _shared(a: str, b: str) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def training_samples(turns: Sequence[Turn], render: Callable[[Sequence[Turn]], str], learned: frozenset[str]) -> list[tuple[str, list[tuple[int, int]]]]:
    """Texts with the spans (start, stop in code points) of the turns whose role is in ``learned``.

    Two short probe texts in place of the turn's own show where the template puts it. A template that writes the text
    itself differently depending on its content (trimmed, say) gets the span of what it wrote.
    """
    samples, before, spans = [], "", []
    for k, (role, text) in enumerate(turns):
        now = render(turns[: k + 1])
        if not now.startswith(before):
            if spans:
                samples.append((before, spans))
            spans = []
        before = now
        if role in learned:
            one, other = (render([*turns[:k], (role, probe)]) for probe in "\ue000\ue001")
            start = _shared(one, other)
            stop = len(now) - (len(one) - start - 1)
            if one == other or one[:start] != now[:start] or one[start + 1 :] != now[stop:]:
                raise ValueError(f"the template does not show where turn {k} of role {role!r} stands")
            spans.append((start, max(start, stop)))
    return [*samples, (before, spans)]


def format_conversations(turns: DataFrame, render: Callable[[Sequence[Turn]], str] = render_turns, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row for each conversation: ``conv_id`` and ``samples``, each a text and its spans to learn.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns stand in the order of turn (nulls first), then
    role and text, and repeated rows stay. A null role or text is empty; rows with a null conv_id form one conversation. The last
    sample holds the whole conversation as the template writes it in the end; a template that never changes earlier turns
    gives just this one. A conversation is one text, so it has to fit into a task.
    """
    roles = frozenset(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                rows = batch.slice(a, 256)
                found = [training_samples([(t["role"], t["text"]) for t in said], render, roles) for said in rows.column("said").to_pylist()]
                samples = [[{"text": text, "spans": [{"start": a, "stop": b} for a, b in spans]} for text, spans in one] for one in found]
                yield pa.RecordBatch.from_arrays([rows.column("conv_id"), pa.array(samples, _SAMPLE_TYPE)], ["conv_id", "samples"])

    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    said = F.sort_array(F.collect_list(F.struct("turn", filled("role"), filled("text")))).alias("said")
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(said)
    return grouped.mapInArrow(run, f"conv_id long, samples {_SAMPLES}")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what the default template's texts hold, to compare with the conversations they came from.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a line feed after each), loss_chars and loss_sha256 (the
    original text under the spans) and formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = parse_turns(row["samples"][-1]["text"])
                loss = "".join(unescaped(s["text"][p["start"] : p["stop"]]) for s in row["samples"] for p in s["spans"])
                said = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                size = sum(len(s["text"]) for s in row["samples"])
                rows.append((row["conv_id"], len(turns), said.hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), size))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names) if rows else pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
