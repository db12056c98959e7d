"""Token ids and attention masks for training text.

The default ids are the UTF-8 bytes of the text: every text has exact ids, nothing is learned or
looked up, and the work stays in Spark's own functions.  A caller's own tokenizer is supplied as a
picklable factory and built once per task inside an iterator pandas UDF.  With ``max_length`` the ids
are truncated and padded to exactly that length (mask 0 on padding); without it they are not padded,
and only truncated if a supplied tokenizer states a limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tessera.functions.text import or_empty

#: The id of padding; a byte's id is its value plus one.
PAD_ID = 0

TOKENS = StructType([
    StructField("input_ids", ArrayType(IntegerType())),
    StructField("attention_mask", ArrayType(IntegerType())),
])


def byte_tokens(texts: DataFrame, column: str, max_length: int | None = None) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask``: each UTF-8 byte of ``column`` plus one; NULL is empty."""
    data = F.encode(or_empty(column), "UTF-8")
    if max_length:
        data = F.substring(data, 1, max_length)
    digits = F.regexp_extract_all(F.hex(data), F.lit("(..)"), F.lit(1))
    ids = F.transform(digits, lambda d: F.conv(d, 16, 10).cast("int") + 1)
    # The mask is made in a second step, so that the ids are computed once.
    out = texts.withColumn("input_ids", ids)
    if not max_length:
        return out.withColumn("attention_mask", F.transform("input_ids", lambda _: F.lit(1)))

    def filled(ids: Column, value: int) -> Column:
        return F.concat(ids, F.array_repeat(F.lit(value), F.lit(max_length) - F.size("input_ids")))

    return out.withColumn("attention_mask", filled(F.transform("input_ids", lambda _: F.lit(1)), 0)).withColumn(
        "input_ids", filled(F.col("input_ids"), PAD_ID))


def tokenize_column(text: str | Column, tokenizer_factory: Callable[[], object],
                    max_length: int | None = None) -> Column:
    """Struct column (input_ids, attention_mask) of ``text``."""

    @F.pandas_udf(TOKENS)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tok = tokenizer_factory()
        pad = getattr(tok, "pad_token_id", None)
        if pad is None:
            pad = getattr(tok, "eos_token_id", None)
        if pad is None:
            pad = 0
        limit = max_length or getattr(tok, "model_max_length", None)
        for texts in batches:
            encoded = tok.encode_batch(texts.fillna("").tolist())
            ids, masks = [], []
            for enc in encoded:
                seq = list(enc.ids)[:limit]
                mask = [1] * len(seq)
                if max_length:
                    fill = max_length - len(seq)
                    seq, mask = seq + [pad] * fill, mask + [0] * fill
                ids.append(seq)
                masks.append(mask)
            yield pd.DataFrame({"input_ids": ids, "attention_mask": masks})

    return encode(F.col(text) if isinstance(text, str) else text)
