"""Find films that the catalog holds under several ids, and give their ratings to one of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import UNICODE_SPACE, strip
from tessera.operators.ratings import ITEM, RATING, TS, USER, latest_per_pair


def film_name(title: Column) -> Column:
    """The title in lower case with single spaces, if it ends in a year; else NULL, as it names no certain film."""
    name = F.lower(F.regexp_replace(strip(title), UNICODE_SPACE + "+", " "))
    return F.when(name.rlike(r"\([0-9]{4}\)\z"), name)


def merged_catalog(movies: DataFrame) -> DataFrame:
    """``movieId, title, genres, merged_ids``: one row per film, as its smallest id describes it."""
    # Ids hold digits only, so they cannot equal a name.
    key = F.coalesce(film_name(F.col("title")), F.col(ITEM).cast("string"))
    return movies.groupBy(key.alias("_film")).agg(
        F.min(F.struct(ITEM, "title", "genres")).alias("_first"), F.sort_array(F.collect_set(ITEM)).alias("merged_ids")
    ).select("_first.*", "merged_ids")


def moved_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """The ratings under the ids that ``catalog`` keeps; of several by one user for one film the latest stays."""
    kept = catalog.select(F.col(ITEM).alias("_kept"), F.explode("merged_ids").alias(ITEM))
    return latest_per_pair(ratings.join(kept, ITEM).select(USER, F.col("_kept").alias(ITEM), RATING, TS))
