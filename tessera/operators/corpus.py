"""Profiling, sampling and splitting of the instruction corpus.

Lengths count code points and NULL reads as ''.  Word counts and blank tests
use the space-only trim; see ``tessera.functions.text``.  Sampling and
splitting draw from an MD5 hash of the seed and the text, so they are
reproducible whatever the partitioning and identical texts fall together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (
    WORD_SEPARATOR, char_length, is_blank, or_empty, space_trim, word_count,
)
from tessera.operators.profile import ranked_limit

TEXT_COLUMNS = ("instruction", "input", "output", "text")
# Rank accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def has_input(c: str | Column = "input") -> Column:
    return F.length(space_trim(or_empty(c))) > 0


def text_lengths(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Add <c>_len (code points) and <c>_words for each column, and has_input."""
    extra = []
    for c in columns:
        extra += [char_length(c).alias(f"{c}_len"), word_count(c).alias(f"{c}_words")]
    return df.select(*columns, *extra, has_input("input").alias("has_input"))


def nonblank_filter(df: DataFrame, column: str = "text", complement: bool = False) -> DataFrame:
    keep = ~is_blank(column)
    return df.where(~keep if complement else keep)


def duplicate_groups(df: DataFrame, column: str = "instruction") -> DataFrame:
    """Values of ``column`` (exact match) occurring at least twice, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def corpus_summary(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Rows, duplicated instructions, empty-input share, median lengths, p95 output length."""
    groups = duplicate_groups(df).agg(F.count(F.lit(1))).scalar()
    lens = df.select(
        char_length("instruction").alias("il"),
        char_length("output").alias("ol"),
        char_length("text").alias("tl"),
        has_input("input").alias("hi"),
    )
    agg = lens.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("hi")).alias("_no_input"),
        F.percentile_approx("il", 0.5, accuracy).alias("im"),
        F.percentile_approx("ol", 0.5, accuracy).alias("om"),
        F.percentile_approx("tl", 0.5, accuracy).alias("tm"),
        F.percentile_approx("ol", 0.95, accuracy).alias("op"),
    )
    return agg.select(
        "rows",
        groups.alias("duplicate_groups"),
        F.coalesce(F.bround(F.try_divide(F.col("_no_input") * 100.0, F.col("rows")), 2),
                   F.lit(0.0)).alias("empty_input_pct"),
        *(F.coalesce(F.col(a), F.lit(0)).cast("int").alias(b) for a, b in [
            ("im", "instruction_len_median"), ("om", "output_len_median"),
            ("tm", "text_len_median"), ("op", "output_len_p95")]),
    )


def length_histogram(df: DataFrame, column: str = "output", bin_width: int = 50,
                     cut_quantile: float = 0.99, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Bins of ``bin_width`` characters over lengths at or below the approximate cut quantile."""
    lens = df.select(char_length(column).alias("_len"))
    cut = lens.agg(F.percentile_approx("_len", cut_quantile, accuracy)).scalar()
    kept = lens.where(F.col("_len") <= cut)
    return (
        kept.groupBy((F.floor(F.col("_len") / bin_width) * bin_width).cast("int").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("bin_start")
    )


def words(df: DataFrame, column: str = "instruction") -> DataFrame:
    """Lower-cased white-space tokens of ``column``, punctuation kept, empty tokens dropped."""
    tokens = F.explode(F.split(F.lower(space_trim(or_empty(column))), WORD_SEPARATOR))
    return df.select(tokens.alias("word")).where(F.length("word") > 0)


def top_words(df: DataFrame, column: str = "instruction", top_n: int = 25) -> DataFrame:
    counts = words(df, column).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return ranked_limit(counts, [F.col("n").desc(), F.col("word").asc()], top_n).select(
        "rank", "word", "n"
    ).orderBy("rank")


def hash_draw(seed: int, key: str | Column) -> Column:
    """A uniform draw in [0, 1) from the MD5 of '<seed>:<key>' (52 bits)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), or_empty(key)))
    return F.conv(F.substr(digest, F.lit(1), F.lit(13)), 16, 10).cast("double") / float(1 << 52)


def seeded_sample(df: DataFrame, n: int | None = 5000, seed: int = 42, column: str = "text"
                  ) -> DataFrame:
    """At most ``n`` non-blank texts in hash order; ``n`` of 0 or None keeps all."""
    eligible = df.where(~is_blank(column)).select(F.col(column).alias("text"))
    if not n:
        return eligible
    order = F.md5(F.concat(F.lit(f"{seed}:"), F.col("text")))
    return eligible.orderBy(order, F.col("text")).limit(n)


def random_split(df: DataFrame, test_frac: float = 0.1, seed: int = 42, column: str = "text"
                 ) -> DataFrame:
    """Each row goes to eval when its draw from (seed + 1, text) is below ``test_frac``."""
    split = F.when(hash_draw(seed + 1, column) < test_frac, F.lit("eval")).otherwise(F.lit("train"))
    return df.select(F.col(column).alias("text"), split.alias("split"))
