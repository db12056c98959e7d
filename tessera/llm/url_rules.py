"""Allow or block URLs by host-suffix and path-prefix rules.

Each URL is expanded into the (host suffix, path prefix) expressions that a rule could hold.
Expressions and rules meet in an equi-join on a short hash prefix; the full digest then confirms
the match and the longest rule decides.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Verdict of a URL that no rule fits.
DEFAULT_VERDICT = "allow"
#: Hex digits of the digest on which expressions and rules are joined.
PREFIX_DIGITS = 8

#: (host, path, verdict) of the rules applied to crawled pages.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_parts(url) -> tuple:
    """Host (A-Z lower-cased) and path of a URL column; both empty for NULL or without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + F.lit(3), F.length(url))).otherwise(F.lit(""))
    no_query = F.substring_index(F.substring_index(rest, "#", 1), "?", 1)
    slash = F.instr(no_query, "/")
    host = F.when(slash > 0, F.substring(no_query, F.lit(1), slash - F.lit(1))).otherwise(no_query)
    path = F.when(slash > 0, F.substring(no_query, slash, F.length(no_query))).otherwise(F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def _digest(host, path):
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def apply_url_rules(urls: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` holds ``host``, ``path`` (a prefix, normally starting with ``/``) and ``verdict``.
    A rule fits its host and all subdomains when the URL's path starts with the rule's path.
    The rule with the longest text wins, then the one with the longer host, then the smaller
    verdict text (a rule listed twice with both verdicts allows).  URLs without a fitting rule,
    NULL and malformed ones get a NULL rule and the default verdict.  Rows are never merged:
    repeated rows stay, and columns of ``urls`` named like an added one are replaced.
    """
    host, path = url_parts(F.col(url_column))
    rows = urls.withColumns({"host": host, "path": path})
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        "host", "path", "verdict")
    # The shapes that rules have: a URL only needs the suffixes and prefixes of these lengths.
    # There are at most as many as the longest rule has labels or characters.
    shape = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
        F.collect_set(F.length("path")).alias("lengths"),
    ).first()
    labels = F.array(*map(F.lit, sorted(shape["labels"]))) if shape["labels"] else F.expr("array()").cast("array<int>")
    lengths = F.array(*map(F.lit, sorted(shape["lengths"]))) if shape["lengths"] else F.expr("array()").cast("array<int>")

    distinct = rows.select("host", "path").distinct()
    expanded = (
        distinct.withColumn("_labels", F.explode(
            F.filter(labels, lambda n: n <= F.size(F.split(F.col("host"), r"\.")))))
        .withColumn("_length", F.explode(F.filter(lengths, lambda n: n <= F.length("path"))))
        .withColumn("_digest", _digest(
            F.expr("substring_index(host, '.', -_labels)"), F.expr("substring(path, 1, _length)")))
        .select("host", "path", "_digest", F.substring("_digest", 1, PREFIX_DIGITS).alias("_key"))
    )
    keyed = rules.select(
        F.concat("host", "path").alias("rule"), F.col("verdict"), F.length("host").alias("_host_length"),
        _digest(F.col("host"), F.col("path")).alias("_rule_digest"),
    ).withColumn("_key", F.substring("_rule_digest", 1, PREFIX_DIGITS))
    decided = (
        expanded.join(keyed, "_key")
        .where(F.col("_digest") == F.col("_rule_digest"))
        .groupBy("host", "path")
        .agg(F.min(F.struct((-F.length("rule")).alias("a"), (-F.col("_host_length")).alias("b"),
                            "verdict", "rule")).alias("_best"))
        .select("host", "path", F.col("_best.rule").alias("rule"), F.col("_best.verdict").alias("verdict"))
    )
    return (
        rows.drop("rule", "verdict").join(decided, ["host", "path"], "left")
        .withColumn("verdict", F.coalesce("verdict", F.lit(DEFAULT_VERDICT)))
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and deciding rule for the URL of every crawled page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages", ["page_id", "url"])
    return apply_url_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")


#: The same verdicts in plain SQL, with the rules written out.
JUDGE_PAGES_SQL = r"""
WITH parts AS (
  SELECT page_id,
    CASE WHEN strpos(url, '://') > 0
         THEN regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*') ELSE '' END AS raw_host,
    CASE WHEN strpos(url, '://') > 0
         THEN regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*([^?#]*)', 1) ELSE '' END AS path
  FROM pages
), lowered AS (
  SELECT page_id, coalesce(translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         coalesce(path, '') AS path
  FROM parts
), judged AS (
  SELECT *, CASE
    WHEN ('.' || host) LIKE '%.www.example.com' AND path LIKE '/en/%' THEN 'www.example.com/en/'
    WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/en/%' THEN 'example.com/en/'
    WHEN ('.' || host) LIKE '%.net' AND path LIKE '/es/%' THEN 'net/es/'
    WHEN ('.' || host) LIKE '%.net' AND path LIKE '/fr/%' THEN 'net/fr/'
    WHEN ('.' || host) LIKE '%.com' AND path LIKE '/%' THEN 'com/' END AS rule
  FROM lowered
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('example.com/en/', 'net/es/', 'net/fr/') THEN 'block' ELSE 'allow' END AS verdict
FROM judged
"""
