"""Profiles of the rating table and the film catalog.

All of these are aggregates with map-side combine: per-film and per-user
counts shrink before the shuffle, so a blockbuster film or a very active user
costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ratings import ITEM, RATING, USER


def ratings_per_user(vr: DataFrame) -> DataFrame:
    return vr.groupBy(USER).agg(F.count(F.lit(1)).alias("n"))


def interaction_summary(vr: DataFrame, movies: DataFrame) -> DataFrame:
    """Users, films, ratings, range, mean, sample deviation, density, ratings per user."""
    catalog_items = movies.agg(F.count(F.lit(1))).scalar()
    stats = vr.agg(
        F.count_distinct(USER).alias("n_users"),
        F.count_distinct(ITEM).alias("n_items"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.min(RATING).alias("rating_min"),
        F.max(RATING).alias("rating_max"),
        F.avg(RATING).alias("rating_mean"),
        F.stddev_samp(RATING).alias("rating_stddev"),
    ).withColumn("catalog_items", catalog_items)
    return stats.select(
        "n_users", "n_items", "n_ratings", "rating_min", "rating_max", "rating_mean",
        "rating_stddev", "catalog_items",
        F.coalesce(
            F.try_divide(F.col("n_ratings") * 100.0, F.col("n_users") * F.col("catalog_items")),
            F.lit(0.0),
        ).alias("density_pct"),
        F.coalesce(F.try_divide(F.col("n_ratings").cast("double"), F.col("n_users")), F.lit(0.0)
                   ).alias("ratings_per_user"),
    )


def user_activity(vr: DataFrame) -> DataFrame:
    """Smallest, largest and mean number of ratings per user."""
    return ratings_per_user(vr).agg(
        F.min("n").alias("min_per_user"),
        F.max("n").alias("max_per_user"),
        F.avg("n").alias("mean_per_user"),
    )


def rating_distribution(vr: DataFrame) -> DataFrame:
    return (
        vr.groupBy(RATING).agg(F.count(F.lit(1)).alias("n_ratings")).orderBy(RATING)
    )


def activity_buckets(vr: DataFrame, cap: int = 200) -> DataFrame:
    """Users per rating count; counts above ``cap`` pool into ``'<cap>+'``."""
    per_user = ratings_per_user(vr)
    pooled = F.col("n") > cap
    bucketed = per_user.select(
        F.when(pooled, F.lit(f"{cap}+")).otherwise(F.col("n").cast("string")).alias("bucket"),
        F.when(pooled, F.lit(cap + 1)).otherwise(F.col("n")).cast("bigint").alias("bucket_order"),
    )
    return (
        bucketed.groupBy("bucket", "bucket_order")
        .agg(F.count(F.lit(1)).alias("n_users"))
        .orderBy("bucket_order")
    )


def ranked_limit(df: DataFrame, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n and one merge of at
    most n rows per partition; the rank is then numbered over those n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_films(vr: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-rated films with mean rating and title (ties: smaller id)."""
    per_film = vr.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(RATING).alias("mean_rating")
    )
    top = ranked_limit(per_film, [F.col("n_ratings").desc(), F.col(ITEM).asc()], n)
    # Valid ratings only name catalog films, so joining after the limit loses
    # nothing and touches only n catalog rows.
    return top.join(movies.select(ITEM, "title"), ITEM, "inner").select(
        "rank", ITEM, "title", "n_ratings", "mean_rating"
    ).orderBy("rank")


def genre_tags(movies: DataFrame) -> DataFrame:
    """One row per tag occurrence of the pipe-separated ``genres``; NULL gives none."""
    return movies.select(ITEM, F.explode(F.split(F.col("genres"), r"\|")).alias("tag"))


def top_genres(movies: DataFrame, n: int = 12) -> DataFrame:
    counts = genre_tags(movies).groupBy("tag").agg(F.count(F.lit(1)).alias("n_films"))
    return ranked_limit(counts, [F.col("n_films").desc(), F.col("tag").asc()], n).select(
        "rank", "tag", "n_films"
    ).orderBy("rank")


def user_item_sets(vr: DataFrame) -> DataFrame:
    """Per user the ascending array of rated films and their number."""
    return vr.groupBy(USER).agg(
        F.array_sort(F.collect_list(ITEM)).alias("items"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def enrich_films(vr: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach title and genre tags (split on '|', NULL stays NULL) to each rating."""
    catalog = movies.select(ITEM, "title", F.split(F.col("genres"), r"\|").alias("genres"))
    return vr.join(catalog, ITEM, "inner").select(USER, ITEM, RATING, "title", "genres")


def genre_rating_profile(vr: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre tag: rated films, ratings and mean rating of the valid ratings.

    Ratings are first reduced per film (count and sum, map-side combined), so
    the join to the tags carries one row per film and tag rather than one per
    rating; a blockbuster film costs no more than any other.
    """
    per_film = vr.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_n"), F.sum(RATING).alias("_s"))
    tags = genre_tags(movies)
    joined = per_film.join(tags, ITEM, "inner")
    return joined.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.sum("_n").alias("n_ratings"),
        (F.sum("_s") / F.sum("_n")).alias("mean_rating"),
    )
