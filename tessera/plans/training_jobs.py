"""Training-data jobs: formatted, sampled, split and tokenized instruction texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import is_blank
from tessera.operators import corpus, prompts, tokenize
from tessera.sources.tables import read_table


def formatted(texts: DataFrame, mode: str = "plain") -> DataFrame:
    """Plain texts as stored, or chat renderings of their transcripts."""
    if mode == "plain":
        return texts.select("text")
    if mode == "chat":
        return prompts.render_chat(prompts.chat_messages(texts)).select(
            F.col("rendered").alias("text"))
    raise ValueError(f"unknown format {mode!r}")


def with_tokens(texts: DataFrame, max_length: int | None, tokenizer_factory=None) -> DataFrame:
    """Add token ids and masks of ``text``: by the supplied tokenizer, else its UTF-8 bytes."""
    if tokenizer_factory is None:
        return tokenize.byte_tokens(texts, "text", max_length)
    tokens = tokenize.tokenize_column("text", tokenizer_factory, max_length)
    return texts.withColumn("_tokens", tokens).select(*texts.columns, "_tokens.*")


def tokenize_pad(spark: SparkSession, folder: str, mode: str = "plain", max_length: int = 2048,
                 tokenizer_factory=None) -> DataFrame:
    """Token ids and masks of every non-blank corpus text, padded to ``max_length``."""
    texts = read_table(spark, folder, "instructions", ["text"]).where(~is_blank("text"))
    shaped = formatted(texts, mode)
    return with_tokens(shaped, max_length, tokenizer_factory)


def instruction_training_data(spark: SparkSession, folder: str, mode: str = "plain",
                              n: int = 5000, seed: int = 42, test_frac: float = 0.1,
                              max_length: int | None = None, tokenizer_factory=None) -> DataFrame:
    """Non-blank texts -> seeded sample -> train/eval split -> format -> tokens.

    Responses stand last in the texts, so texts are only cut, and padded, if ``max_length`` is given.
    """
    texts = read_table(spark, folder, "instructions", ["text"])
    split = corpus.random_split(corpus.seeded_sample(texts, n, seed), test_frac, seed)
    parts = []
    for name in ("train", "eval"):
        shaped = formatted(split.where(F.col("split") == name).select("text"), mode)
        parts.append(shaped.select(F.lit(name).alias("split"), "text"))
    both = parts[0].unionByName(parts[1])
    return with_tokens(both, max_length, tokenizer_factory)
