"""Valid ratings: the cleaned interaction table every recommender job starts from.

The ratings dump breaks its source rules: NULL or out-of-range ratings, films
missing from the catalog, exact repeats and re-ratings of the same film.  A
*valid rating* is a row with a non-NULL rating in [0.5, 5.0] whose film is in
the catalog, reduced to one row per (user, film): the greatest timestamp, then
the greatest rating.  The rating becomes a double equal to the decimal value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allowed star range of a rating, both ends inclusive (half steps).
RATING_MIN = 0.5
RATING_MAX = 5.0

USER, ITEM, RATING, TS = "userId", "movieId", "rating", "timestamp"


def rating_in_range(rating: Column) -> Column:
    # Decimal bounds keep a DECIMAL column uncast, so the test reaches the Parquet scan.
    low, high = F.lit(Decimal(str(RATING_MIN))), F.lit(Decimal(str(RATING_MAX)))
    return rating.isNotNull() & (rating >= low) & (rating <= high)


def latest_per_pair(df: DataFrame, user: str = USER, item: str = ITEM) -> DataFrame:
    """One row per (user, item): greatest timestamp, then greatest rating.

    A hash aggregate with map-side combine: re-ratings collapse before the
    shuffle and the shuffle key is the pair, which no single user can skew.
    """
    best = F.max(F.struct(F.col(TS), F.col(RATING))).alias("_best")
    return df.groupBy(user, item).agg(best).select(
        user, item, F.col(f"_best.{RATING}").alias(RATING), F.col(f"_best.{TS}").alias(TS)
    )


def valid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """userId, movieId, rating (double), timestamp: one row per rated pair."""
    # The range test runs on the stored column, so Parquet row groups outside
    # it are skipped by the scan; the cast to double comes after.
    in_range = ratings.where(rating_in_range(F.col(RATING))).select(
        USER, ITEM, F.col(RATING).cast("double").alias(RATING), TS
    )
    deduped = latest_per_pair(in_range)
    # Semi join: the catalog side only contributes its key column; Spark
    # broadcasts it when its measured size is under the threshold, otherwise
    # adaptive execution splits the hot-film partition of the rating side.
    return deduped.join(movies.select(ITEM), ITEM, "left_semi")


def quarantine_reason(movie_known: Column) -> Column:
    """Why a raw rating row is not valid, or NULL when it is."""
    rating = F.col(RATING)
    return (
        F.when(rating.isNull(), F.lit("rating_null"))
        .when((rating < RATING_MIN) | (rating > RATING_MAX), F.lit("rating_range"))
        .when(~movie_known, F.lit("movie_missing"))
    )
