"""Pull the generated text out of a logged model-server reply body.

Reply bodies come in several JSON shapes (a list, ``{"predictions": ...}``, an
object with ``generated_text`` / ``output`` / ``text``, a bare string) or as
plain text.  The shapes nest recursively, which a fixed path expression cannot
follow, so this is a small vectorized pandas UDF over the ``json`` module.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Object keys tried, in order, for the generated text.
TEXT_KEYS = ("generated_text", "output", "text")


def _compact(v) -> str:
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def resolve_reply(value):
    """The generated text of one decoded JSON value."""
    while True:
        if isinstance(value, list):
            if not value:
                return "[]"
            value = value[0]
            continue
        if isinstance(value, dict):
            if "predictions" in value:
                value = value["predictions"]
                continue
            for key in TEXT_KEYS:
                got = value.get(key)
                if isinstance(got, str) and got:
                    return got
            return _compact(value)
        if isinstance(value, str):
            return value
        return _compact(value)


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def generated_text_of(raw: str | None) -> str | None:
    """The generated text of a body; a body that is not valid JSON is returned unchanged.

    Half a character, as left by an escape that was cut off, becomes U+FFFD.
    """
    if raw is None:
        return None
    try:
        value = json.loads(raw, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return raw
    return resolve_reply(value).encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


@F.pandas_udf(StringType())
def _generated_text_udf(raw: pd.Series) -> pd.Series:
    return raw.map(generated_text_of, na_action="ignore")


def generated_text(raw: str | Column) -> Column:
    return _generated_text_udf(F.col(raw) if isinstance(raw, str) else raw)
