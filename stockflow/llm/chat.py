"""Format conversations for training from a declarative template.

A template names the marks around a turn, which roles may follow each other, and
which roles the model learns from. A state machine over the roles walks through
each conversation and emits its text in segments, each with a flag that says
whether it counts towards the loss. Marks that occur inside a text are broken up
with backslashes, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import ship_package

START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """How turns look, who may speak after whom, and whose text is learnt."""

    opening: str = "### "
    named: str = ":\n"
    closing: str = "</turn>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learnt: tuple[str, ...] = ("assistant",)

    def escape(self, text: str) -> str:
        """text with its backslashes doubled and one more inside every mark."""
        return _marks(self).sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> Iterator[tuple[str, bool]]:
        """The text of one turn in segments with their loss flags."""
        yield f"{self.opening}{self.escape(role)}{self.named}", False
        yield self.escape(text), role in self.learnt
        yield self.closing, False

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Roles and texts of formatted turns."""
        at = 0
        while at < len(formatted):
            name = formatted.index(self.named, at)
            end = formatted.index(self.closing, name + len(self.named))
            yield self.unescape(formatted[at + len(self.opening):name]), self.unescape(formatted[name + len(self.named):end])
            at = end + len(self.closing)


@functools.lru_cache(maxsize=8)
def _compiled(marks: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in marks))


def _marks(template: ChatTemplate) -> re.Pattern:
    return _compiled((template.opening, template.named, template.closing.strip()))


SEGMENT_SCHEMA = "conv_id long, turn_no long, segment int, text string, loss boolean, in_order boolean"


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Segments of every conversation in turns (conv_id, turn, role, text).

    Returns conv_id, turn_no (from 0), segment, text, loss and in_order, which says
    whether the turn's role may follow the one before. Each conversation's
    segments lie in one partition in order, so its text is their concatenation.
    Turns are sorted by turn, then role and text; repeated rows are turns of their own,
    null roles and texts are empty. A conversation passes through a task row by
    row, so its length doesn't matter.
    """
    ship_package(turns.sparkSession)
    template = template or ChatTemplate()

    def emit(batches):
        conversation, number, role = object(), 0, START
        for batch in batches:
            rows = []
            for conv_id, said_by, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv_id != conversation:
                    conversation, number, role = conv_id, 0, START
                in_order = said_by in template.follows.get(role, ())
                rows += [(conv_id, number, k, part, loss, in_order) for k, (part, loss) in enumerate(template.segments(said_by, text))]
                number, role = number + 1, said_by
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_())
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["conv_id", "turn_no", "segment", "text", "loss", "in_order"])

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(emit, SEGMENT_SCHEMA)


def read_back(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation, read from the output of format_conversations.

    n_turns and turns_sha256 (of role, newline, text, newline per turn) come from
    parsing the formatted text; loss_chars and loss_sha256 from the segments that
    count towards the loss; formatted_chars is its whole length, valid whether all
    turns were in order.
    """
    template = template or ChatTemplate()

    def digest(batches):
        conversation, state = None, None
        for batch in batches:
            done = []
            for conv_id, text, loss, in_order in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "in_order")), strict=True):
                if state is None or conv_id != conversation:
                    done += [state.row(conversation)] if state else []
                    conversation, state = conv_id, _Reading(template)
                state.add(text, loss, in_order)
            yield _rows(done)
        yield _rows([state.row(conversation)] if state else [])

    return segments.mapInArrow(digest, DIGEST_SCHEMA)


DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long, valid boolean")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in DIGEST_SCHEMA.split(", ")]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


class _Reading:
    """What was read of one conversation so far; of its text, only the open turn is held."""

    def __init__(self, template: ChatTemplate):
        self.template, self.open, self.valid = template, "", True
        self.turns = self.chars = self.loss_chars = 0
        self.said, self.learnt = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: bool, in_order: bool) -> None:
        self.open += text
        self.chars += len(text)
        self.valid &= in_order
        if loss:
            plain = self.template.unescape(text)
            self.loss_chars += len(plain)
            self.learnt.update(plain.encode())
        if self.open.endswith(self.template.closing):
            for role, said in self.template.read(self.open):
                self.said.update(f"{role}\n{said}\n".encode())
                self.turns += 1
            self.open = ""

    def row(self, conv_id: int | None) -> tuple:
        return (conv_id, self.turns, self.said.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars, self.valid)
