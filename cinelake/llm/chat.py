"""Chat turns as one marked text: typed parts, reversible escapes and a loss mask.

A turn's content is a list of typed parts.  A visitor writes text parts as
escaped text and each image, audio clip or document as an ordered placeholder,
noting its reference and how many tokens it will expand to.  Turns are written
``<|im_start|>role\\ntext<|im_end|>\\n``, one row each, so no conversation has to
fit into one value however long it is.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"

#: Tokens that an attachment expands to: per image tile, second of audio and page of a document.
TILE_PIXELS, TILE_TOKENS, AUDIO_TOKENS, PAGE_TOKENS = 512, 256, 25, 700

CONTENT = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
TURN = ("struct<formatted:string,loss_start:bigint,loss_end:bigint,"
        "attachments:array<struct<kind:string,ref:string,tokens:bigint>>>")


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more into those that have some, so that no control string is left."""
    return re.sub(r"<(\\*+)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@dataclass
class PartVisitor:
    """Writes the parts of one turn in order; a part of unknown type counts as text.

    Neighbouring texts are escaped as one, as a control string may lie across them.
    """

    written: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part.get('type')}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.texts.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        tiles = math.ceil((part.get("width") or 1) / TILE_PIXELS) * math.ceil((part.get("height") or 1) / TILE_PIXELS)
        self._attach("image", part, tiles * TILE_TOKENS)

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil((part.get("seconds") or 0) * AUDIO_TOKENS))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part.get("pages") or 1) * PAGE_TOKENS)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self._close_text()
        self.written.append(f"<|{kind}_{len(self.attachments)}|>")
        self.attachments.append({"kind": kind, "ref": part.get("ref"), "tokens": tokens})

    def _close_text(self) -> None:
        self.written.append(escape("".join(self.texts)))
        self.texts.clear()

    def body(self) -> str:
        """All parts so far."""
        self._close_text()
        return "".join(self.written)


def format_turn(role: str | None, parts: list[dict] | None) -> dict:
    """One turn as text.  The loss mask covers what an assistant says, without the marks around it."""
    visitor = PartVisitor()
    for part in parts or []:
        visitor.visit(part)
    head, body = f"{START}{escape(role or '')}\n", visitor.body()
    end = len(head) + (len(body) if role == "assistant" else 0)
    return {"formatted": f"{head}{body}{END}\n", "loss_start": len(head), "loss_end": end, "attachments": visitor.attachments}


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders stay in the text as they are."""
    role, _, body = formatted[len(START):-len(END) - 1].partition("\n")
    return unescape(role), unescape(body)


def text_content(text: str) -> Column:
    """A text column as content with one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"))).cast("array<struct<type:string,text:string>>")


def format_turns(turns: DataFrame, role: str = "role", content: str = "content") -> DataFrame:
    """Add ``turn_out``: the formatted turn, the bounds of its loss mask and its attachments.

    ``content`` holds parts with any of the fields of ``CONTENT``.  A null role
    or content is written as an empty one.
    """
    ship_package(turns.sparkSession)

    @F.arrow_udf(TURN)
    def write(roles: pa.Array, contents: pa.Array) -> pa.Array:
        rows = [format_turn(r, c) for r, c in zip(roles.to_pylist(), contents.to_pylist(), strict=True)]
        kind = pa.struct([("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64()), (
            "attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])))])
        return pa.array(rows, kind)

    return turns.withColumn("turn_out", write(F.col(role), F.col(content)))


class _Digest:
    """What is read back from one conversation, a turn at a time."""

    def __init__(self, conversation: int | None):
        self.conversation, self.turns, self.loss_chars, self.chars = conversation, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        role, text = read_turn(formatted)
        learned = unescape(formatted[start:end])
        self.all.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())
        self.turns, self.loss_chars, self.chars = self.turns + 1, self.loss_chars + len(learned), self.chars + len(formatted)

    def row(self) -> dict:
        return {"conv_id": self.conversation, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


def digest_conversations(formatted: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Read formatted turns back, in order, and return digests of each conversation.

    A digest needs its conversation's turns one after another.  They stream
    through a sorted partition, with only the running digest in memory.  Equal
    turn numbers are ordered by the formatted text; null turns come first.
    """
    rows = formatted.select(
        F.col(conversation).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.col("turn_out.formatted").alias("formatted"),
        F.col("turn_out.loss_start").alias("start"), F.col("turn_out.loss_end").alias("end"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current.conversation != row["conv_id"]:
                    if current is not None:
                        done.append(current.row())
                    current = _Digest(row["conv_id"])
                current.add(row["formatted"], row["start"], row["end"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    return rows.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the turns of text conversations and return what reads back from the result."""
    return digest_conversations(format_turns(turns.withColumn("content", text_content("text"))))
