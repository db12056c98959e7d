"""Find benchmark passages in documents: a prefix-filtered set join verified window by window.

An item's windows are runs of consecutive words.  A document can only hold a window if it holds the
window's rarest word, so that one word, the window's necessary prefix in rarity order, is joined
with the words of the documents.  The position of a match bounds where the window must start; the
words there are then compared exactly.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table

WINDOW_WORDS = 10
#: Word characters: digits, a-z and everything beyond ASCII, in text whose A-Z are lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A prefix index of at most so many rows is sent to every task; for a larger one the words of the documents are shuffled.
BROADCAST_ROWS = 200_000
_HITS = "array<struct<first:int,words:int>>"


def words_of(text):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), F.lit(WORD), F.lit(0))


def item_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, words`` for every window of every item; a shorter item is one window, an empty one none."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("w"))
    last = F.greatest(F.size("w") - F.lit(window), F.lit(0))
    return items.where(F.size("w") > 0).withColumn("at", F.explode(F.sequence(F.lit(0), last))).select(
        "item_id", F.slice("w", F.col("at") + 1, F.lit(window)).alias("words")).distinct()


def prefix_index(windows: DataFrame) -> DataFrame:
    """``word, ahead, words, items``: each distinct window under its rarest word.

    Rarity is the number of windows that hold a word, then greater length, then the word itself:
    one order for all.  ``ahead`` is how many words of the window precede the rarest.
    """
    distinct = windows.groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    placed = distinct.select("words", "items", F.posexplode("words").alias("ahead", "word"))
    rarity = placed.groupBy("word").agg(F.count("*").alias("n"))
    return placed.join(rarity, "word").groupBy("words", "items").agg(
        F.min(F.struct("n", (-F.length("word")).alias("shorter"), "word", "ahead")).alias("rarest")
    ).select("rarest.word", "rarest.ahead", "words", "items")


def _hits_in_place(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``doc_id, n_words, hits, item_ids`` of every row, with the whole ``index`` in every task."""
    # Each row also sends one NULL word, which matches nothing and keeps rows without a match.
    placed = rows.select("doc_id", "_text", "w", F.posexplode(F.concat("w", F.array(F.lit(None).cast("string")))).alias("at", "word"))
    start = F.col("at") - F.col("ahead")
    fits = (
        (F.col("word") == F.col("_word")) & (start >= 0)
        & (start + F.size("words") <= F.size("w"))
        & (F.slice("w", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words")))
    found = placed.join(F.broadcast(index), fits, "left").where(F.col("_word").isNotNull() | F.col("word").isNull())
    return found.groupBy("doc_id", "_text", F.size("w").alias("n_words")).agg(
        F.sum(F.col("word").isNull().cast("int")).alias("_copies"),
        F.sort_array(F.collect_set(F.when(F.col("_word").isNotNull(), F.struct(
            start.alias("first"), F.size("words").alias("words"))))).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
    ).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))


def _hits_by_shuffle(rows: DataFrame, index: DataFrame) -> DataFrame:
    """The same for an index of any size: single words find candidates, which each text then confirms once."""
    places = rows.select("_text", F.posexplode("w").alias("at", "_word"))
    candidates = places.join(index, "_word").where("at >= ahead").groupBy("_text").agg(
        F.collect_set(F.struct((F.col("at") - F.col("ahead")).alias("first"), "words", "items")).alias("_candidates"))
    fits = F.filter("_candidates", lambda c: F.slice("w", c["first"] + 1, F.size(c["words"])) == c["words"])
    found = rows.join(candidates, "_text", "left").select("doc_id", F.size("w").alias("n_words"), fits.alias("_found"))
    hits = F.array_distinct(F.transform("_found", lambda c: F.struct(c["first"].alias("first"), F.size(c["words"]).alias("words"))))
    return found.select(
        "doc_id", "n_words", F.coalesce(F.sort_array(hits), F.array().cast(_HITS)).alias("hits"),
        F.coalesce(F.sort_array(F.array_distinct(F.flatten("_found.items"))), F.array().cast("array<string>")).alias("item_ids"))


def find_benchmark_windows(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``documents``: its words, how many lie in benchmark windows, and whose.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (ascending strings) and ``spans``, the
    merged hit runs as (first word, words).  NULL texts have no words; repeated rows stay repeated.
    """
    index = cut_lineage(prefix_index(item_windows(benchmark, window)))
    rows = documents.select(F.col("doc_id"), words_of(F.col("text")).alias("w"), F.xxhash64("text").alias("_text"))
    find = _hits_in_place if index.count() <= BROADCAST_ROWS else _hits_by_shuffle
    grouped = find(rows, index.withColumnRenamed("word", "_word"))
    merged = F.aggregate("hits", F.array().cast(_HITS), lambda done, hit: F.when(
        (F.size(done) > 0) & (hit["first"] <= F.element_at(done, -1)["first"] + F.element_at(done, -1)["words"]),
        F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"),
            F.greatest(F.element_at(done, -1)["words"], hit["first"] + hit["words"] - F.element_at(done, -1)["first"])
            .alias("words"))))
    ).otherwise(F.concat(done, F.array(hit))))
    return grouped.withColumn("spans", merged).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["words"]).alias("n_hit"),
        "item_ids", "spans")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document."""
    found = find_benchmark_windows(
        read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark", ["item_id", "text"]))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
