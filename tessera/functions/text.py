"""Text column expressions with exact, engine-independent white-space rules.

Two notions of white space are used on purpose:

* ``space_trim`` removes only U+0020 at both ends (what corpus profiling uses),
  and words are split at runs of the six ASCII white-space characters.
* ``strip`` removes every character Python's ``str.isspace`` accepts (Unicode
  spaces, no-break space, line and paragraph separators, the information
  separators U+001C..U+001F), which is what prompt formatting uses.

Both are built-in trims that read a text once, however much white space it holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _char_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(c):X}}}" for c in chars) + "]"


# Every code point that Python's str.isspace() accepts, derived by that rule.
UNICODE_SPACE_CHARS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
# The same without the newline: white space within a line.
INLINE_SPACE_CHARS = UNICODE_SPACE_CHARS.replace("\n", "")
UNICODE_SPACE = _char_class(UNICODE_SPACE_CHARS)
UNICODE_SPACE_NO_NEWLINE = _char_class(INLINE_SPACE_CHARS)

# The white space that separates words in corpus profiling: space, tab,
# newline, vertical tab, form feed and carriage return.
WORD_SEPARATOR = "[ \\t\\n\\x0B\\f\\r]+"

def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_empty(c: str | Column) -> Column:
    return F.coalesce(col_of(c), F.lit(""))


def strip(c: str | Column) -> Column:
    """Remove Unicode white space at both ends (Python ``str.strip``)."""
    return F.btrim(col_of(c), F.lit(UNICODE_SPACE_CHARS))


def lstrip(c: str | Column) -> Column:
    return F.ltrim(col_of(c), F.lit(UNICODE_SPACE_CHARS))


def rstrip(c: str | Column) -> Column:
    return F.rtrim(col_of(c), F.lit(UNICODE_SPACE_CHARS))


def space_trim(c: str | Column) -> Column:
    """Remove U+0020 only at both ends."""
    return F.btrim(col_of(c), F.lit(" "))


def word_count(c: str | Column) -> Column:
    """Pieces of the space-trimmed value split at ASCII white-space runs ('' gives 1)."""
    return F.size(F.split(space_trim(or_empty(c)), WORD_SEPARATOR)).cast("int")


def char_length(c: str | Column) -> Column:
    return F.length(or_empty(c)).cast("int")


def is_blank(c: str | Column) -> Column:
    """NULL, or empty after removing spaces at both ends."""
    return col_of(c).isNull() | (F.length(space_trim(c)) == 0)


def before_first(c: Column, marker: str) -> Column:
    """The part of ``c`` before the first ``marker`` (all of ``c`` when absent)."""
    return F.substring_index(c, marker, 1)


def after_first(c: Column, marker: str) -> Column:
    """The part of ``c`` after the first ``marker`` ('' when absent)."""
    pos = F.instr(c, marker)
    return F.when(pos > 0, F.substr(c, pos + F.lit(len(marker)))).otherwise(F.lit(""))
