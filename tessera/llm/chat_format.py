"""Turn prompt, instruction and message layouts into canonical chat turns and training text.

A fingerprint of the nested field paths of a table selects a declarative mapping to canonical
turns (conversation, position, role, text).  A reversible template then marks the turns: control
strings inside texts are escaped, so the formatted text can always be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

#: Opening and closing marks of a turn by role; other roles use the general form with their name.
MARKS = {"user": ("<s>[INST] ", " [/INST]"), "assistant": (" ", " </s>"), "system": ("<<SYS>>\n", "\n<</SYS>>\n")}
#: Texts never hold these two characters unescaped, and every control string holds one of them.
ESCAPES = [("\\", "\\\\"), ("<", "\\l"), ("[", "\\b")]

#: Characters of a formatted conversation that are read back at once.
JOINED_CHARS = 1 << 20


def field_paths(data_type: T.DataType, prefix: str = "") -> list[str]:
    """The nested field paths of a type with their leaf types, sorted; arrays add ``[]``."""
    if isinstance(data_type, T.StructType):
        return sorted(p for f in data_type for p in field_paths(f.dataType, f"{prefix}.{f.name}".strip(".")))
    if isinstance(data_type, T.ArrayType):
        return field_paths(data_type.elementType, f"{prefix}[]")
    return [f"{prefix}:{'text' if isinstance(data_type, T.StringType) else 'value'}"]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


#: Layouts by the field paths they need: how their rows become turns.  ``rows`` layouts hold a turn
#: per row; ``pair`` layouts list (role, SQL text) per row; ``list`` layouts an array of messages.
LAYOUTS = {
    ("conv_id:value", "role:text", "text:text", "turn:value"): {"rows": ("conv_id", "turn", "role", "text")},
    ("completion:text", "prompt:text"): {"pair": [("user", "prompt"), ("assistant", "completion")]},
    ("input:text", "instruction:text", "output:text"): {"pair": [
        ("user", "if(input is null or btrim(input) = '', instruction, concat(instruction, '\\n\\n', input))"),
        ("assistant", "output")]},
    ("messages[].content:text", "messages[].role:text"): {"list": ("messages", "role", "content")},
    ("conversations[].from:text", "conversations[].value:text"): {"list": ("conversations", "from", "value")},
}
MAPPINGS = {fingerprint(list(paths)): (set(paths), mapping) for paths, mapping in LAYOUTS.items()}
#: Other names that message lists use for the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def select_mapping(schema: T.StructType) -> dict:
    """The mapping under whose fingerprint the table's field paths fall.

    Columns that a layout does not name are ignored; of several layouts that a table holds, the one with
    most fields is taken.  A table that holds none raises ``ValueError``.
    """
    present = set(field_paths(schema))
    for key, (paths, mapping) in sorted(MAPPINGS.items(), key=lambda m: (-len(m[1][0]), m[0])):
        if fingerprint(list(present & paths)) == key:
            return mapping
    raise ValueError(f"no chat layout fits the fields {sorted(present)}")


def canonical_turns(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """``conv_id, turn, role, text`` of any known layout; NULL roles and texts become empty.

    Layouts with a conversation per row need ``id_column``.  A missing answer stays as an empty turn.
    """
    mapping = select_mapping(df.schema)
    if "rows" in mapping:
        conv, turn, role, text = map(F.col, mapping["rows"])
        turns = df.select(conv.alias("conv_id"), turn.alias("turn"), role.alias("role"), text.alias("text"))
    else:
        if id_column is None:
            raise ValueError("a layout with one conversation per row needs id_column")
        if "pair" in mapping:
            items = F.array(*[F.struct(F.lit(r).alias("role"), F.expr(t).alias("text")) for r, t in mapping["pair"]])
        else:
            field, role, text = mapping["list"]
            items = F.transform(field, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))
        turns = df.select(F.col(id_column).alias("conv_id"), F.posexplode(items).alias("turn", "m")).select(
            "conv_id", "turn", "m.role", "m.text")
    role = F.coalesce("role", F.lit(""))
    for other, name in ROLE_NAMES.items():
        role = F.when(F.col("role") == other, name).otherwise(role) if "list" in mapping else role
    return turns.withColumns({"role": role, "text": F.coalesce("text", F.lit(""))})


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``opening``, ``body`` and ``closing``, the template text of each turn, and ``in_loss``.

    The formatted conversation is these three, turn after turn.  ``in_loss`` is the loss mask: it tells whether
    the body counts.  Being per turn, no row ever holds a whole conversation.
    """
    def escape(column):
        for char, code in ESCAPES:
            column = F.replace(column, F.lit(char), F.lit(code))
        return column

    opening = F.concat(F.lit("<|"), F.replace(escape(F.col("role")), F.lit("|"), F.lit("\\p")), F.lit("|>"))
    closing = F.lit("<|/|>")
    for role, (before, after) in MARKS.items():
        opening = F.when(F.col("role") == role, before).otherwise(opening)
        closing = F.when(F.col("role") == role, after).otherwise(closing)
    return turns.withColumns({"opening": opening, "body": escape(F.col("text")), "closing": closing, "in_loss": F.col("role") == "assistant"})


def _unescape(text: str) -> str:
    if "\\" not in text:
        return text
    parts = text.split("\\\\")
    for code, char in (("\\l", "<"), ("\\b", "["), ("\\p", "|")):
        parts = [part.replace(code, char) for part in parts]
    return "\\".join(parts)


#: A formatted turn.  Roles and bodies hold no mark, since these all contain an escaped character.
TURN = re.compile("|".join(
    [f"{re.escape(before)}(?P<{role}>[^<[]*){re.escape(after)}" for role, (before, after) in MARKS.items()]
    + [r"<\|(?P<name>[^<[|]*)\|>(?P<other>[^<[]*)<\|/\|>"]))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation; anything else raises ``ValueError``."""
    at = 0
    while at < len(text):
        turn = TURN.match(text, at)
        if turn is None:
            raise ValueError(f"no turn starts at character {at}")
        role = turn.lastgroup
        yield (_unescape(turn["name"]) if role == "other" else role), _unescape(turn[role])
        at = turn.end()


class _Summary:
    """Running digests of one conversation, read back from its joined text and its loss mask."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss, self.chars = conv_id, 0, 0, 0
        self.turns_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()
        self.pieces: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.size = 0

    def add(self, segment: str, start: int, length: int, in_loss: bool) -> None:
        if in_loss:
            self.spans.append((self.size + start, self.size + start + length))
        self.pieces.append(segment)
        self.size += len(segment)
        if self.size >= JOINED_CHARS:
            self.read()

    def read(self) -> None:
        text = "".join(self.pieces)
        for role, said in read_turns(text):
            self.turns += 1
            self.turns_hash.update(f"{role}\n{said}\n".encode())
        for start, end in self.spans:
            said = _unescape(text[start:end])
            self.loss += len(said)
            self.loss_hash.update(said.encode())
        self.chars += len(text)
        self.pieces, self.spans, self.size = [], [], 0

    def row(self) -> tuple:
        self.read()
        return self.conv_id, self.turns, self.turns_hash.hexdigest(), self.loss, self.loss_hash.hexdigest(), self.chars


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    current: _Summary | None = None
    for batch in batches:
        done = []
        for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv != current.conv_id:
                if current is not None:
                    done.append(current.row())
                current = _Summary(conv)
            current.add(*turn)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(current.row(), schema)], schema=schema)


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted text.

    Turns are ordered by ``turn``, then role and text, so ties and repeated rows have one defined
    order; NULL turns come first, and rows with a NULL ``conv_id`` form one conversation.  An empty table
    gives no rows.  A conversation is joined and read in portions of ``JOINED_CHARS``, so its length does not
    matter for memory.
    """
    return (
        formatted.select("conv_id", "turn", "role", "text", F.concat("opening", "body", "closing").alias("segment"),
                         F.length("opening").alias("start"), F.length("body").alias("length"), "in_loss")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "segment", "start", "length", "in_loss")
        .mapInArrow(_digest_conversations, "conv_id long, n_turns long, turns_sha256 string, "
                    "loss_chars long, loss_sha256 string, formatted_chars long")
    )


def digest_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations of any known layout and summarize what reads back from the output."""
    return summarize_formatted(format_turns(canonical_turns(conversations)))


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The formatted turns of the conversations table."""
    turns = read_table(spark, folder, "conversations", ["conv_id", "turn", "role", "text"])
    return format_turns(canonical_turns(turns))
