"""Chat formatting with a finite-state machine and a declarative template.

A template says which roles may follow each other and how each role's turn is
marked.  The machine walks over a conversation's turns, notes the first turn
that breaks the order, and emits text segments, each with a flag that says
whether a model is trained on it.  The segments joined are the formatted text.

Control strings inside a turn's text are broken up by an escape character, so
the formatted text can be cut at its markers and read back without loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and turn order of a chat format.

    ``turns`` maps a role to (opening, closing, trained).  Roles without an
    entry use ``other``, whose opening is followed by the role's escaped name
    and ``name_end``.  ``follows`` maps a role to those that may come next,
    with the empty name for the start of a conversation.
    """

    turns: dict[str, tuple[str, str, bool]]
    follows: dict[str, tuple[str, ...]]
    other: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    name_end: str = "[TEXT]"
    controls: tuple[str, ...] = field(default=())

    @cached_property
    def markers(self) -> re.Pattern[str]:
        """Any marker or further control string."""
        known = {m for opening, closing, _ in self.turns.values() for m in (opening, closing)}
        return re.compile("|".join(map(re.escape, sorted(known | {*self.other, self.name_end, *self.controls}, key=len, reverse=True))))

    @cached_property
    def _to_escape(self) -> re.Pattern[str]:
        return re.compile(f"{re.escape(ESCAPE)}|(?=({self.markers.pattern})).", re.DOTALL)

    def escape(self, text: str) -> str:
        """Text in which no marker occurs; ``unescape`` gives it back."""
        return self._to_escape.sub(lambda m: m[0] + ESCAPE, text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(f"{re.escape(ESCAPE)}(.)", r"\1", text, flags=re.DOTALL)

    def allows(self, role: str, before: str) -> bool:
        """Whether a turn of ``role`` may follow one of ``before``, the empty name at the start."""
        return role in self.follows.get(before, ())

    def turn_segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Segments (text, trained) of one turn."""
        if role in self.turns:
            opening, closing, trained = self.turns[role]
        else:
            opening, closing, trained = self.other[0] + self.escape(role) + self.name_end, self.other[1], False
        return [(opening, False), (self.escape(text), trained), (closing, False)]

    def segments(self, turns: list[tuple[str, str]]) -> tuple[list[tuple[str, bool]], int | None]:
        """Segments (text, trained) of (role, text) turns, and the first turn out of order."""
        before = ["", *(role for role, _ in turns)]
        wrong = next((at for at, (role, _) in enumerate(turns) if not self.allows(role, before[at])), None)
        return [segment for role, text in turns for segment in self.turn_segments(role, text)], wrong

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) turns of a formatted text."""
        of_opening = {opening: role for role, (opening, _, _) in self.turns.items()}
        turns, role, since = [], None, 0
        for marker in self.markers.finditer(formatted):
            inside = self.unescape(formatted[since : marker.start()])
            if role is None:
                role = of_opening.get(marker[0], "")
            elif marker[0] == self.name_end:
                role = inside
            else:
                turns.append((role, inside))
                role = None
            since = marker.end()
        return turns


INSTRUCTION_TEMPLATE = ChatTemplate(
    turns={"system": ("[SYS]", "[/SYS]", False), "user": ("[INST]", "[/INST]", False), "assistant": ("<s>", "</s>", True)},
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)

FORMATTED = "conv_id long, position long, segments array<struct<text: string, trained: boolean>>, allowed boolean"


def format_conversations(rows: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row per turn: conv_id, position (from 0), segments (text, trained) and allowed.

    ``rows`` has conv_id, turn, role and text.  Turns are ordered by ``turn``,
    nulls last, and on a tie by role and text; repeated rows are turns of
    their own.  Null roles and texts count as empty.  ``allowed`` says whether
    the template lets the turn follow the one before; others are formatted all
    the same.  Rows without a conv_id form one conversation.  Other columns are
    not read.

    The turns of a conversation stand in order in one partition.  They are
    sorted on disk and formatted one by one, so a conversation may be larger
    than memory.
    """
    turns = rows.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").isNull().alias("last"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "last", "turn", "role", "text").select("conv_id", "role", "text")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("text", pa.string()), ("trained", pa.bool_())])), pa.bool_()]
        names = ["conv_id", "position", "segments", "allowed"]
        current, position, before = None, 0, ""
        for batch in batches:
            made = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv_id != current:
                    current, position, before = conv_id, 0, ""
                segments = [{"text": part, "trained": trained} for part, trained in template.turn_segments(role, text)]
                made.append((conv_id, position, segments, template.allows(role, before)))
                position, before = position + 1, role
            columns = zip(*made, strict=True) if made else [[]] * len(kinds)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return ordered.mapInArrow(formatted, FORMATTED)
