"""Builders of DuckDB-dialect SQL text expressions mirroring the column rules in
``tessera.functions.text`` and ``tessera.operators.prompts``.

They let the equivalent-SQL constants of the jobs state the same white-space,
prompt-layout and section rules as the Spark code, written independently.
"""

from __future__ import annotations

from tessera.functions.text import (
    UNICODE_SPACE, UNICODE_SPACE_NO_NEWLINE,
)
from tessera.operators import prompts

WORD_SEPARATOR_SQL = "[ \\t\\n\\x0B\\f\\r]+"
NL = "chr(10)"
PREAMBLE_SQL = prompts.DEFAULT_PREAMBLE.replace("\n", "' || chr(10) || '")
MARK_SQL = f"('{prompts.RESPONSE_HEADER}' || {NL})"
_FAR = "1000000000"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{UNICODE_SPACE}+|{UNICODE_SPACE}+\\z', '', 'g')"


def lstrip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{UNICODE_SPACE}+', '')"


def rstrip_sql(x: str) -> str:
    return f"regexp_replace({x}, '{UNICODE_SPACE}+\\z', '')"


def words_sql(x: str) -> str:
    return (f"CAST(len(regexp_split_to_array(trim(COALESCE({x}, ''), ' '), "
            f"'{WORD_SEPARATOR_SQL}')) AS INTEGER)")


def len_sql(x: str) -> str:
    return f"CAST(length(COALESCE({x}, '')) AS INTEGER)"


def build_prompt_sql(instr: str, inp: str) -> str:
    i, p = strip_sql(f"COALESCE({instr}, '')"), strip_sql(f"COALESCE({inp}, '')")
    return (
        f"('{PREAMBLE_SQL}' || '{prompts.INSTRUCTION_HEADER}' || {NL} || {i} || {NL} || {NL} || "
        f"CASE WHEN length({p}) > 0 THEN '{prompts.INPUT_HEADER}' || {NL} || {p} || {NL} || {NL} "
        f"ELSE '' END || {MARK_SQL})"
    )


def after_header_sql(t: str, header: str) -> str:
    """Text after the first ``header`` and its white space up to the line end; NULL if absent."""
    pos = f"position('{header}' IN {t})"
    return (f"CASE WHEN {pos} > 0 THEN regexp_replace(substr({t}, {pos} + {len(header)}), "
            f"'^{UNICODE_SPACE_NO_NEWLINE}*\\n?', '') END")


def section_body_sql(body: str, ends: tuple[str, ...]) -> str:
    """Stripped section from ``body`` to the first of ``ends``; '' when it opens with one."""
    cuts = [f"CASE WHEN position(chr(10) || '{e}' IN {body}) > 0 "
            f"THEN position(chr(10) || '{e}' IN {body}) ELSE {_FAR} END" for e in ends]
    end = f"LEAST({', '.join(cuts)})" if len(cuts) > 1 else cuts[0]
    opens = " OR ".join(f"starts_with({body}, '{e}')" for e in ends)
    cut = f"CASE WHEN {end} = {_FAR} THEN {body} ELSE substr({body}, 1, {end} - 1) END"
    return f"CASE WHEN {body} IS NULL THEN '' WHEN {opens} THEN '' ELSE {strip_sql(cut)} END"


def parse_sql(t: str, mode: str) -> tuple[str, str]:
    """(instruction, input) SQL of a formatted text, as ``prompts.parse_prompt``."""
    ib = after_header_sql(t, prompts.INSTRUCTION_HEADER)
    pb = after_header_sql(t, prompts.INPUT_HEADER)
    instruction = section_body_sql(f"({ib})", (prompts.INPUT_HEADER, prompts.RESPONSE_HEADER))
    if mode == "serving":
        instruction = (f"CASE WHEN position('{prompts.INSTRUCTION_HEADER}' IN {t}) = 0 "
                       f"THEN {strip_sql(t)} ELSE {instruction} END")
    return instruction, section_body_sql(f"({pb})", (prompts.RESPONSE_HEADER,))
