"""Source-constraint checks and column conformance for raw dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ratings import ITEM, RATING, RATING_MAX, RATING_MIN, TS, USER


class MissingColumn(KeyError):
    """A required column has none of its candidate names in the input."""


def resolve_column(columns: Sequence[str], candidates: Sequence[str]) -> str | None:
    """The first candidate present by exact name, else the first matching ignoring case."""
    for c in candidates:
        if c in columns:
            return c
    lowered = {c.lower(): c for c in reversed(list(columns))}
    for c in candidates:
        if c.lower() in lowered:
            return lowered[c.lower()]
    return None


def conform_columns(df: DataFrame, spec: Sequence[tuple[str, Sequence[str], str]]) -> DataFrame:
    """Select, rename and cast columns by (target, candidate names, type) rules.

    Only the schema is inspected on the driver; the projection itself is lazy
    and prunes every other column from the scan.
    """
    cols = []
    for target, candidates, dtype in spec:
        found = resolve_column(df.columns, candidates)
        if found is None:
            raise MissingColumn(f"no column for {target!r}; tried {list(candidates)}")
        cols.append(F.col(f"`{found}`").cast(dtype).alias(target))
    return df.select(*cols)


# Target names, candidate source names and types of a raw ratings table.
RATINGS_SPEC = (
    ("user_id", ("userId",), "bigint"),
    ("item_id", ("movieId", "item_id"), "bigint"),
    ("rating", ("rating",), "double"),
    ("ts", ("timestamp", "ts"), "bigint"),
)


def rating_constraint_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Violations per source rule: rating_not_null, rating_range, movie_exists,
    key_unique and exact_repeat, with their share of all rating rows.

    Two aggregation levels: identical rows collapse first (map-side), then
    rows of one (user, film) key, so the counts need no per-key arrays.
    """
    known = movies.select(ITEM).distinct().withColumn("_known", F.lit(True))
    rows = ratings.groupBy(USER, ITEM, RATING, TS).agg(F.count(F.lit(1)).alias("_c"))
    rows = rows.join(known, ITEM, "left")
    rating = F.col(RATING)
    per_key = rows.groupBy(USER, ITEM).agg(
        F.sum("_c").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum(F.when(rating.isNull(), F.col("_c")).otherwise(0)).alias("_null"),
        F.sum(F.when(rating.isNotNull() & ((rating < RATING_MIN) | (rating > RATING_MAX)),
                     F.col("_c")).otherwise(0)).alias("_range"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_c")).otherwise(0)).alias("_missing"),
    )
    totals = per_key.agg(
        F.sum("_rows").alias("total"),
        F.sum("_null").alias("rating_not_null"),
        F.sum("_range").alias("rating_range"),
        F.sum("_missing").alias("movie_exists"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("key_unique"),
        (F.sum("_rows") - F.sum("_distinct_rows")).alias("exact_repeat"),
    )
    rules = ["rating_not_null", "rating_range", "movie_exists", "key_unique", "exact_repeat"]
    long = totals.select("total", F.inline(F.array(*(
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations"))
        for r in rules))))
    return long.select(
        "rule", "violations",
        F.coalesce(F.try_divide(F.col("violations").cast("double"), F.col("total")), F.lit(0.0))
        .alias("share"))
