"""Jobs over the instruction-tuning corpus: profiles, samples and prompt formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import corpus, prompts
from tessera.plans.sql_text import (
    MARK_SQL, WORD_SEPARATOR_SQL, build_prompt_sql, len_sql, parse_sql, strip_sql, words_sql,
)
from tessera.sources.tables import read_table


def load_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "instructions", list(corpus.TEXT_COLUMNS))


def text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows with character lengths, word counts and whether there is input."""
    return corpus.text_lengths(load_corpus(spark, folder))


def nonblank_filter(spark: SparkSession, folder: str, column: str = "text",
                    complement: bool = False) -> DataFrame:
    """Corpus rows whose ``column`` is neither NULL nor blank (or, with ``complement``, the rest)."""
    return corpus.nonblank_filter(load_corpus(spark, folder), column, complement)


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row corpus profile: rows, duplicated instructions, empty-input share, length quantiles."""
    return corpus.corpus_summary(load_corpus(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Instruction values occurring at least twice, with their count."""
    return corpus.duplicate_groups(read_table(spark, folder, "instructions", ["instruction"]))


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Output lengths in bins of 50 characters, above the approximate 99th percentile dropped."""
    return corpus.length_histogram(read_table(spark, folder, "instructions", ["output"]))


def top_words(spark: SparkSession, folder: str, top_n: int = 25) -> DataFrame:
    """The ``top_n`` most frequent lower-cased instruction words."""
    return corpus.top_words(read_table(spark, folder, "instructions", ["instruction"]), top_n=top_n)


def seeded_sample(spark: SparkSession, folder: str, n: int | None = 5000, seed: int = 42
                  ) -> DataFrame:
    """A reproducible sample of at most ``n`` non-blank texts."""
    return corpus.seeded_sample(read_table(spark, folder, "instructions", ["text"]), n, seed)


def random_split(spark: SparkSession, folder: str, test_frac: float = 0.1, seed: int = 42
                 ) -> DataFrame:
    """The seeded sample split into train and eval by a hash draw."""
    sample = seeded_sample(spark, folder, 5000, seed)
    return corpus.random_split(sample, test_frac, seed)


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The formatted instruction prompt of every corpus row."""
    return prompts.build_prompts(read_table(spark, folder, "instructions", ["instruction", "input"]))


def parse_prompts(spark: SparkSession, folder: str, mode: str = "training") -> DataFrame:
    """Instruction and input recovered from each formatted corpus text."""
    return prompts.parse_prompts(read_table(spark, folder, "instructions", ["text"]), mode)


def generation_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The generation prompt of each row: its text through the first response header."""
    return prompts.generation_prompts(
        read_table(spark, folder, "instructions", ["instruction", "input", "text"]))


def extract_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The stripped answer after the first response header of each text."""
    return prompts.extract_responses(read_table(spark, folder, "instructions", ["text"]))


def eval_pairs(spark: SparkSession, folder: str, max_samples: int = 20) -> DataFrame:
    """Up to ``max_samples`` (prompt, reference) pairs with both sides non-blank."""
    return prompts.eval_pairs(
        read_table(spark, folder, "instructions", ["instruction", "input", "text"]), max_samples)


def chat_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus text as a system, user and (if answered) assistant transcript."""
    return prompts.chat_messages(read_table(spark, folder, "instructions", ["text"]))


def render_chat(spark: SparkSession, folder: str, bos: str = "",
                add_generation_header: bool = False) -> DataFrame:
    """Chat transcripts flattened into training text with role headers and end-of-turn tokens."""
    return prompts.render_chat(chat_messages(spark, folder), bos, add_generation_header)


# --- Equivalent SQL (DuckDB dialect) ----------------------------------------------------

TEXT_LENGTHS_SQL = (
    "SELECT instruction, input, output, text, "
    + ", ".join(f"{len_sql(c)} AS {c}_len, {words_sql(c)} AS {c}_words"
                for c in corpus.TEXT_COLUMNS)
    + ", length(trim(COALESCE(input, ''), ' ')) > 0 AS has_input FROM instructions"
)

NONBLANK_FILTER_SQL = """
SELECT instruction, input, output, text FROM instructions
WHERE text IS NOT NULL AND length(trim(text, ' ')) > 0"""

_RANKED_LENS = """
ranked AS (
  SELECT v, row_number() OVER (ORDER BY v) AS r, COUNT(*) OVER () AS n FROM lens
)"""

CORPUS_SUMMARY_SQL = f"""
WITH base AS (
  SELECT {len_sql('instruction')} AS il, {len_sql('output')} AS ol, {len_sql('text')} AS tl,
         length(trim(COALESCE(input, ''), ' ')) > 0 AS hi
  FROM instructions
),
q AS (
  SELECT 'il' AS c, 0.5 AS p UNION ALL SELECT 'ol', 0.5 UNION ALL SELECT 'tl', 0.5
  UNION ALL SELECT 'ol', 0.95
),
vals AS (
  SELECT 'il' AS c, il AS v FROM base UNION ALL SELECT 'ol', ol FROM base
  UNION ALL SELECT 'tl', tl FROM base
),
ranked AS (
  SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY v) AS r, COUNT(*) OVER (PARTITION BY c) AS n
  FROM vals
),
pick AS (
  SELECT q.c, q.p, ranked.v FROM q JOIN ranked ON ranked.c = q.c AND ranked.r = CEIL(q.p * ranked.n)
)
SELECT (SELECT COUNT(*) FROM base) AS rows,
       (SELECT COUNT(*) FROM (SELECT instruction FROM instructions WHERE instruction IS NOT NULL
                              GROUP BY instruction HAVING COUNT(*) > 1)) AS duplicate_groups,
       COALESCE(round_even(100.0 * (SELECT COUNT(*) FROM base WHERE NOT hi)
                           / NULLIF((SELECT COUNT(*) FROM base), 0), 2), 0) AS empty_input_pct,
       CAST(COALESCE((SELECT v FROM pick WHERE c = 'il' AND p = 0.5), 0) AS INTEGER) AS instruction_len_median,
       CAST(COALESCE((SELECT v FROM pick WHERE c = 'ol' AND p = 0.5), 0) AS INTEGER) AS output_len_median,
       CAST(COALESCE((SELECT v FROM pick WHERE c = 'tl' AND p = 0.5), 0) AS INTEGER) AS text_len_median,
       CAST(COALESCE((SELECT v FROM pick WHERE c = 'ol' AND p = 0.95), 0) AS INTEGER) AS output_len_p95"""

DUPLICATE_GROUPS_SQL = """
SELECT instruction, COUNT(*) AS n FROM instructions WHERE instruction IS NOT NULL
GROUP BY instruction HAVING COUNT(*) > 1"""

LENGTH_HISTOGRAM_SQL = f"""
WITH lens AS (SELECT {len_sql('output')} AS v FROM instructions),
{_RANKED_LENS.strip()},
cut AS (SELECT v FROM ranked WHERE r = CEIL(0.99 * n))
SELECT CAST(FLOOR(v / 50) * 50 AS INTEGER) AS bin_start, COUNT(*) AS n
FROM lens WHERE v <= (SELECT v FROM cut) GROUP BY 1 ORDER BY 1"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM (
  SELECT word, COUNT(*) AS n FROM (
    SELECT unnest(regexp_split_to_array(lower(trim(COALESCE(instruction, ''), ' ')), '{WORD_SEPARATOR_SQL}')) AS word
    FROM instructions)
  WHERE length(word) > 0 GROUP BY word ORDER BY n DESC, word LIMIT 25)
ORDER BY rank"""

SEEDED_SAMPLE_SQL = """
SELECT text FROM instructions WHERE text IS NOT NULL AND length(trim(text, ' ')) > 0
ORDER BY md5('42:' || text), text LIMIT 5000"""

RANDOM_SPLIT_SQL = """
SELECT text, CASE WHEN CAST(('0x' || substr(md5('43:' || text), 1, 13)) AS BIGINT) / 4503599627370496.0 < 0.1
                  THEN 'eval' ELSE 'train' END AS split
FROM (""" + SEEDED_SAMPLE_SQL + ")"

BUILD_PROMPTS_SQL = f"SELECT instruction, input, {build_prompt_sql('instruction', 'input')} AS prompt FROM instructions"

EXTRACT_RESPONSES_SQL = f"""
SELECT COALESCE(text, '') AS text,
       CASE WHEN position({MARK_SQL} IN COALESCE(text, '')) > 0
            THEN {strip_sql(f"substr(COALESCE(text, ''), position({MARK_SQL} IN COALESCE(text, '')) + 14)")}
            ELSE '' END AS response
FROM instructions"""

_T_SQL = strip_sql("COALESCE(text, '')")

GENERATION_PROMPTS_SQL = f"""
SELECT instruction, input, text,
       CASE WHEN position({MARK_SQL} IN {_T_SQL}) > 0
            THEN substr({_T_SQL}, 1, position({MARK_SQL} IN {_T_SQL}) - 1) || {MARK_SQL}
            ELSE {build_prompt_sql('instruction', 'input')} END AS prompt
FROM instructions"""

EVAL_PAIRS_SQL = f"""
SELECT substr(t, 1, position({MARK_SQL} IN t) - 1) || {MARK_SQL} AS prompt, reference FROM (
  SELECT {_T_SQL} AS t,
         CASE WHEN position({MARK_SQL} IN text) > 0
              THEN {strip_sql(f"substr(text, position({MARK_SQL} IN text) + 14)")} ELSE '' END
           AS reference
  FROM instructions WHERE text IS NOT NULL)
WHERE length(t) > 0 AND length(reference) > 0 AND position({MARK_SQL} IN t) > 0
ORDER BY t LIMIT 20"""

_PARSE_I, _PARSE_P = parse_sql("t", "training")

PARSE_PROMPTS_SQL = f"""
SELECT t AS text, {_PARSE_I} AS instruction, {_PARSE_P} AS input
FROM (SELECT COALESCE(text, '') AS t FROM instructions)"""

_SYS_SQL = prompts.CHAT_SYSTEM_PROMPT.replace("'", "''")
_MARK_POS = f"position({MARK_SQL} IN t)"
_PREFIX_I, _PREFIX_P = parse_sql("prefix", "training")

_CHAT_SQL = f"""
chats AS (
  SELECT text,
         CASE WHEN length(response) > 0 THEN
              [{{'role': 'system', 'content': '{_SYS_SQL}'}}, {{'role': 'user', 'content': user_msg}},
               {{'role': 'assistant', 'content': response}}]
         ELSE [{{'role': 'system', 'content': '{_SYS_SQL}'}}, {{'role': 'user', 'content': user_msg}}]
         END AS messages
  FROM (
    SELECT text, response,
           instr || CASE WHEN length(inp) > 0 THEN chr(10) || chr(10) || '### Input:' || chr(10) || inp
                         ELSE '' END AS user_msg
    FROM (
      SELECT text, response, {_PREFIX_I} AS instr, {_PREFIX_P} AS inp
      FROM (
        SELECT text,
               CASE WHEN {_MARK_POS} > 0 THEN substr(t, 1, {_MARK_POS} - 1) ELSE t END AS prefix,
               CASE WHEN {_MARK_POS} > 0 THEN {strip_sql(f"substr(t, {_MARK_POS} + 14)")} ELSE '' END
                 AS response
        FROM (SELECT text, {strip_sql('text')} AS t FROM instructions WHERE text IS NOT NULL)))))"""

CHAT_MESSAGES_SQL = "WITH " + _CHAT_SQL + "\nSELECT text, messages FROM chats"

RENDER_CHAT_SQL = "WITH " + _CHAT_SQL + f"""
SELECT messages,
       array_to_string(list_transform(messages, lambda m:
         CASE m.role WHEN 'user' THEN '### Instruction:' || chr(10) || m.content
                     WHEN 'assistant' THEN {MARK_SQL} || m.content || chr(10) || '{prompts.END_OF_TURN}'
                     ELSE m.content END), '') AS rendered
FROM chats"""
