"""Completion cleaning, refusal flags, batch generation and generation metrics.

Per-model metrics are corpus aggregates computed by Spark.  Only the per-pair
statistics (stemmed LCS, n-gram overlap counts) run in Arrow-batched pandas
UDFs; their outputs are small fixed-size rows that Spark sums.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tessera.functions import textmetrics
from tessera.functions.replies import generated_text
from tessera.functions.text import col_of, or_empty
from tessera.operators.prompts import (
    CHAT_SYSTEM_PROMPT, clean_completion, normalize_prompt, parse_prompt, render_messages,
)

# Refusal phrases matched in lower-cased completions, evaluation variant.
REFUSAL_PATTERNS_EVALUATION = (
    "i['’]?m sorry",
    "i cannot\\b",
    "i can['’]t\\b",
    "as an ai\\b",
    "outside of my area",
    "programming-related",
    "only answer questions related to computer science",
    "do not have specific advice",
)
# Serving variant: the last phrase differs.
REFUSAL_PATTERNS_SERVING = REFUSAL_PATTERNS_EVALUATION[:-1] + ("unable to provide advice",)


def refusal_pattern(variant: str = "evaluation") -> str:
    patterns = REFUSAL_PATTERNS_SERVING if variant == "serving" else REFUSAL_PATTERNS_EVALUATION
    return "|".join(f"(?:{p})" for p in patterns)


def is_refusal(text: str | Column, variant: str = "evaluation") -> Column:
    """True when the lower-cased text matches any refusal pattern; NULL is false."""
    return F.coalesce(F.lower(col_of(text)).rlike(refusal_pattern(variant)), F.lit(False))


def with_completions(replies: DataFrame) -> DataFrame:
    """Add ``generated`` (from the raw body) and ``completion`` (cleaned) columns."""
    parsed = replies.withColumn("generated", generated_text("raw_response"))
    return parsed.withColumn("completion", clean_completion(F.col("generated"), F.col("prompt")))


@F.pandas_udf(DoubleType())
def _rouge_l_udf(pred: pd.Series, ref: pd.Series) -> pd.Series:
    return pd.Series([textmetrics.rouge_l_f1(p, r) for p, r in zip(pred, ref)], dtype="float64")


@F.pandas_udf(ArrayType(LongType()))
def _chrf_stats_udf(hyp: pd.Series, ref: pd.Series) -> pd.Series:
    return pd.Series([textmetrics.chrf_stats(h, r) for h, r in zip(hyp, ref)])


def rouge_l_column(prediction: str | Column, reference: str | Column) -> Column:
    return _rouge_l_udf(or_empty(prediction), or_empty(reference))


def chrf_from_sums(sums: list[Column], beta: float = 2.0) -> Column:
    """chrF from per-order (hyp, ref, match) corpus sums, on a 0..100 scale."""
    orders = len(sums) // 3
    precs, recs, used = [], [], []
    for i in range(orders):
        h, r, m = sums[3 * i], sums[3 * i + 1], sums[3 * i + 2]
        ok = (h > 0) & (r > 0)
        used.append(F.when(ok, 1).otherwise(0))
        precs.append(F.when(ok, m / h).otherwise(0.0))
        recs.append(F.when(ok, m / r).otherwise(0.0))
    n_used = sum(used[1:], used[0])
    p = F.try_divide(sum(precs[1:], precs[0]), n_used)
    r = F.try_divide(sum(recs[1:], recs[0]), n_used)
    b2 = beta * beta
    score = F.when((p + r) > 0, 100.0 * (1 + b2) * p * r / (b2 * p + r)).otherwise(0.0)
    return F.coalesce(score, F.lit(0.0))


def chrf_by(pairs: DataFrame, group: str, hyp: str, ref: str) -> DataFrame:
    """Corpus-level chrF++ per group (sums of n-gram statistics, not a mean of scores)."""
    n_stats = 3 * (textmetrics.CHAR_ORDER + textmetrics.WORD_ORDER)
    stats = pairs.select(group, _chrf_stats_udf(or_empty(hyp), or_empty(ref)).alias("_s"))
    sums = stats.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        *(F.sum(F.col("_s")[i]).alias(f"_s{i}") for i in range(n_stats)),
    )
    return sums.select(group, "n_pairs",
                       chrf_from_sums([F.col(f"_s{i}") for i in range(n_stats)]).alias("chrf"))


def rouge_l_by(pairs: DataFrame, group: str, prediction: str, reference: str) -> DataFrame:
    scored = pairs.select(group, rouge_l_column(prediction, reference).alias("_f"))
    return scored.groupBy(group).agg(F.count(F.lit(1)).alias("n_pairs"),
                                     F.avg("_f").alias("rouge_l"))


def generation_report(replies: DataFrame) -> DataFrame:
    """Per model: samples, ROUGE-L, chrF++, refusal rate and mean completion length."""
    return score_completions(with_completions(replies), "model")


def score_completions(pairs: DataFrame, *groups: str) -> DataFrame:
    """The quality of ``completion`` against ``reference``, per group or in one row over all pairs.

    One pass: the statistics of every pair are computed in one projection, and a single
    aggregate combines them (partial sums before the shuffle).
    """
    n_stats = 3 * (textmetrics.CHAR_ORDER + textmetrics.WORD_ORDER)
    done = pairs.select(
        *groups,
        rouge_l_column("completion", "reference").alias("_f"),
        _chrf_stats_udf(or_empty("completion"), or_empty("reference")).alias("_s"),
        is_refusal("completion").cast("double").alias("_refusal"),
        F.length(or_empty("completion")).alias("_chars"),
    )
    sums = done.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("_f").alias("rouge_l"),
        F.avg("_refusal").alias("refusal_rate"),
        F.avg("_chars").alias("avg_gen_chars"),
        *(F.sum(F.col("_s")[i]).alias(f"_s{i}") for i in range(n_stats)),
    )
    return sums.select(
        *groups, "n_samples", "rouge_l",
        chrf_from_sums([F.col(f"_s{i}") for i in range(n_stats)]).alias("chrf"),
        "refusal_rate", "avg_gen_chars",
    )


# --- Batch generation ----------------------------------------------------------------

class EchoInstructionModel:
    """Baseline generator: answers every prompt with its own instruction section.

    It needs no weights, so it doubles as a lower bound for the metrics and as a
    stand-in wherever a job's plumbing is exercised without a trained model.
    """

    def generate(self, prompts: list[str], max_new_tokens: int = 80, **_settings) -> list[str]:
        out = []
        for p in prompts:
            body = p.split("### Instruction:", 1)[-1].split("### Response:", 1)[0]
            out.append(" ".join(body.split()[:max_new_tokens]))
        return out


def batch_generate(
    df: DataFrame,
    model_factory: Callable[[], object],
    prompt_col: str = "prompt",
    out_col: str = "generated",
    max_new_tokens: int = 80,
    settings: dict | None = None,
    max_attempts: int = 5,
    backoff_seconds: float = 0.5,
    batch_size: int = 64,
) -> DataFrame:
    """Apply ``model_factory()`` (built once per task) to a prompt column.

    The model must offer ``generate(list_of_prompts, **settings)``; it gets the
    caller's ``settings`` and ``max_new_tokens``.  A
    failing batch is retried with exponential back-off up to ``max_attempts``
    times before the task fails (and Spark's own task retry takes over).
    """
    schema = StructType(list(df.schema.fields) + [StructField(out_col, StringType())])
    decoding = {**(settings or {}), "max_new_tokens": max_new_tokens}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            outs: list[str] = []
            prompts_ = pdf[prompt_col].fillna("").tolist()
            for start in range(0, len(prompts_), batch_size):
                chunk = prompts_[start:start + batch_size]
                for attempt in range(max_attempts):
                    try:
                        outs += list(model.generate(chunk, **decoding))
                        break
                    except Exception:
                        if attempt + 1 == max_attempts:
                            raise
                        time.sleep(backoff_seconds * (2 ** attempt))
            yield pdf.assign(**{out_col: outs})

    return df.mapInPandas(run, schema)


def chat_prompt(prompt: str | Column) -> Column:
    """The chat rendering (system, user, generation header) of a formatted prompt."""
    instruction, input_text = parse_prompt(prompt, "serving")
    user = F.concat(
        instruction,
        F.when(F.length(input_text) > 0, F.concat(F.lit("\n\n### Input:\n"), input_text))
        .otherwise(F.lit("")),
    )
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(CHAT_SYSTEM_PROMPT).alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")),
    )
    return render_messages(messages, add_generation_header=True)
