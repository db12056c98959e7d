"""Find faults in conversations and repair them with the cheapest edits.

Rows of one conversation meet in one task as a sorted stream.  It first sees every row without its text,
which is enough to align the turns; then the texts pass by and are edited one at a time, so that
memory never depends on how much a conversation says.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.turn_alignment import cheapest_edits

_ID, _SHAPE, _TEXT = range(3)
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_BLANK = r"^[\x20\x09-\x0D]*\z"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"
ROWS_PER_BATCH = 2000


class _Conversation:
    """What is known of one conversation; its texts are not kept."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.rows: list[str] = []
        self.seen: set[int] = set()
        self.turns: list[int] = []  # distinct, ascending: only the first, the last and their number matter
        self.distinct = 0
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.initial: str | None = None
        self.audit: str | None = None
        self.at = self.turn_number = 0
        self.digest = hashlib.sha256()
        self.written = False

    def look(self, turn: int | None, role: str, key: int, blank: bool, ended: bool) -> None:
        initial = role[:1]
        if self.initial is not None:
            self.counts["illegal"] += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        row = initial if initial in ("s", "u", "a") else "-"
        if blank or key in self.seen:
            self.counts["blank" if blank else "duplicate"] += 1
            row = "x"
        elif not ended:
            self.counts["truncated"] += 1
            row = "_" if row == "-" else row.upper()
        self.seen.add(key)
        self.rows.append(row)
        if turn is not None:
            if not self.turns or turn != self.turns[-1]:
                self.distinct += 1
            self.turns = [self.turns[0] if self.turns else turn, turn]

    def settle(self) -> None:
        """Choose the edits once all rows have been looked at."""
        if self.audit is None:
            self.counts["cost"], self.audit = cheapest_edits("".join(self.rows))
            if self.turns:
                self.counts["gaps"] = self.turns[-1] - self.turns[0] + 1 - self.distinct
            self.rows, self.seen = [], set()

    def _insertions(self) -> Iterator[tuple[str, str, str]]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield "I", self._next_role(), ""

    def _next_role(self) -> str:
        self.turn_number += 1
        return "user" if self.turn_number % 2 else "assistant"

    def edit(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """The edits up to this row: edit, role and text after it."""
        self.settle()
        yield from self._insertions()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "R" or edit == "K" and (self.turn_number or role[:1] != "s"):
            needed = self._next_role()
            role = needed if edit == "R" else role
        yield edit, role, text

    def finish(self) -> Iterator[tuple[str, str, str]]:
        self.settle()
        yield from self._insertions()

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) * self.written}{role}:{text}".encode())
        self.written = True


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, int | None, tuple[str, str, str] | None]]:
    """Walk through the sorted rows: conversation, turn and edit; no edit where a conversation ends."""
    now: _Conversation | None = None
    for batch in batches:
        for conv_id, kind, turn, role, key, blank, ended, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    yield from ((now, None, e) for e in now.finish())
                    yield now, None, None
                now = _Conversation(conv_id)
            if kind == _SHAPE:
                now.look(turn, role, key, blank, ended)
            elif kind == _TEXT:
                yield from ((now, turn if e[0] != "I" else None, e) for e in now.edit(role, text))
    if now is not None:
        yield from ((now, None, e) for e in now.finish())
        yield now, None, None


def _streamed(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Sorted rows of every conversation: its id, its rows without text, then its rows with text."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text")).withColumn("key", F.xxhash64("role", "text"))
    nothing = F.lit(None).cast("string")
    shape = F.col("kind") == _SHAPE
    rows = rows.withColumn("kind", F.explode(F.array(F.lit(_SHAPE), F.lit(_TEXT)))).select(
        "conv_id", "kind", "turn", "role", "key", (shape & F.col("text").rlike(_BLANK)).alias("blank"),
        (shape & F.col("text").rlike(_ENDED)).alias("ended"), F.when(~shape, F.col("text")).alias("text"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select(
            "conv_id", F.lit(_ID), F.lit(None).cast("long"), nothing, F.lit(None).cast("long"), F.lit(False), F.lit(False), nothing))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "key")


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, edit, turn, role, text`` for every edit of every conversation, in order.

    A repaired conversation may open with a system turn, then alternates between user and assistant.  Its
    rows are kept (``K``), given the other role (``R``), deleted (``D``, with the old role and text) or
    inserted with an empty text (``I``).  Blank rows and exact repeats always go.  ``turns`` has ``conv_id``,
    ``turn``, ``role`` and ``text``; rows are read by turn, NULL first, rows of one turn by role and a hash
    of role and text.  NULL roles and texts count as one space, and rows with a NULL ``conv_id`` as one
    conversation.  An empty table gives an empty one, and other columns are ignored.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place = [], 0
        for conversation, turn, edit in _edits(batches):
            if edit is None:
                place = 0
                continue
            rows.append((conversation.conv_id, place, edit[0], turn, *edit[1:]))
            place += 1
            if len(rows) >= ROWS_PER_BATCH:
                yield _table(rows, schema)
                rows = []
        if rows:
            yield _table(rows, schema)

    return _streamed(turns, None).mapInArrow(run, "conv_id long, place long, edit string, turn long, role string, text string")


def repair_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the edits that ``repair_turns`` makes, and a digest of the result.

    ``gaps`` counts turn numbers left out between the first and the last.  ``blank``, ``duplicate`` and
    ``truncated`` (no full stop, exclamation or question mark at the end) count rows by their first fault,
    ``illegal`` neighbours whose roles may not follow each other.  ``audit`` has the edits' initials, ``cost`` is
    their sum, and ``repaired_sha256`` digests the remaining ``role:text`` lines.  Ids in ``conversations`` get
    a row even if ``turns`` has none for them.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conversation, _, edit in _edits(batches):
            if edit is None:
                rows.append((conversation.conv_id, *conversation.counts.values(), conversation.audit, conversation.digest.hexdigest()))
            elif edit[0] != "D":
                conversation.write(*edit[1:])
            if len(rows) >= ROWS_PER_BATCH:
                yield _table(rows, schema)
                rows = []
        if rows:
            yield _table(rows, schema)

    return _streamed(turns, conversations).mapInArrow(
        run, "conv_id long, " + "".join(f"{c} long, " for c in _COUNTS) + "audit string, repaired_sha256 string")
