"""Jobs that publish tables for other systems: nightly recommendations and the merged film catalog."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tessera.functions.text import UNICODE_SPACE
from tessera.operators.merge_films import merged_catalog, moved_ratings
from tessera.operators.ratings import ITEM, RATING, USER
from tessera.operators.recommend import requested_users
from tessera.operators.sequence import positions_within
from tessera.plans.factor_jobs import in_catalog, save_new_users, saved_factors, unseen_top_n
from tessera.plans.ingest_jobs import RATINGS_SNAPSHOT_SCHEMA, publish
from tessera.plans.ratings_jobs import load_valid_ratings
from tessera.plans.sql_text import strip_sql
from tessera.session import cut_lineage, new_work_folder, persist_for_reuse
from tessera.sources.tables import read_table, simple_schema

RECOMMENDATIONS_SCHEMA = simple_schema("userId bigint, rank int, source string, movieId bigint, title string, score double")
CATALOG_SCHEMA = simple_schema("movieId bigint, title string, genres string").add("merged_ids", ArrayType(LongType()))


def popular_unseen(ratings: DataFrame, users: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """``userId, rank, movieId, score``: for each user the ``n`` films with most ratings that they have not rated.

    A user who rated k films finds n others among the first n + k, so only so many are looked at.
    """
    counts = ratings.groupBy(ITEM).agg(F.count("*").alias("_n"))
    films = movies.select(ITEM).join(counts, ITEM, "left").select(ITEM, F.coalesce("_n", F.lit(0)).alias("score"))
    ranked = cut_lineage(positions_within(films, [], [F.col("score").desc(), ITEM], "place"))
    seen = ratings.join(users, USER, "left_semi").join(ranked, ITEM).select(USER, "place")
    depth = users.join(seen.groupBy(USER).agg(F.count("*").alias("_seen")), USER, "left").select(
        USER, F.explode(F.sequence(F.lit(1), F.lit(n) + F.coalesce("_seen", F.lit(0)))).alias("place"))
    order = Window.partitionBy(USER).orderBy("place")
    first = depth.join(seen, [USER, "place"], "left_anti").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return first.join(ranked, "place").select(USER, "rank", ITEM, F.col("score").cast("double").alias("score"))


def nightly_recommendations(spark: SparkSession, folder: str, n: int = 10, output: str | None = None,
                            database: str = "recommendations") -> DataFrame:
    """Publish ``n`` unseen films for every user of the request batch, from the best source there is for them.

    Users of the saved factor model are scored by it.  For others who rated one of its films, factors are
    worked out from their ratings.  Everyone else gets the films with most ratings.
    """
    root = output or new_work_folder(spark, "nightly-recommendations")
    vr = persist_for_reuse(load_valid_ratings(spark, folder))
    movies = read_table(spark, folder, "movies", [ITEM, "title"])
    user_factors, item_factors = saved_factors(spark, folder)
    items = in_catalog(item_factors, movies)
    users = cut_lineage(requested_users(read_table(spark, folder, "topk_requests", [USER])))
    known = user_factors.select(F.col("id").alias(USER))
    unknown = users.join(known, USER, "left_anti")
    new_factors = save_new_users(vr.join(unknown, USER, "left_semi"), item_factors, root)
    new = new_factors.select(F.col("id").alias(USER))
    parts = {
        "model": unseen_top_n(vr, users.join(known, USER, "left_semi"), user_factors, items, n),
        "new": unseen_top_n(vr, new, new_factors, items, n),
        "popular": popular_unseen(vr, unknown.join(new, USER, "left_anti"), movies, n),
    }
    rows = [part.select(USER, F.col("rank").cast("int").alias("rank"), F.lit(source).alias("source"), ITEM, F.col("score").cast("double").alias("score"))
            for source, part in parts.items()]
    titled = rows[0].union(rows[1]).union(rows[2]).join(movies, ITEM).select(*RECOMMENDATIONS_SCHEMA.names)
    version = publish(spark, titled, root, database, "nightly", RECOMMENDATIONS_SCHEMA)
    vr.unpersist()
    return spark.read.parquet(version)


def film_catalog_merge(spark: SparkSession, folder: str, output: str | None = None, database: str = "merged_films") -> DataFrame:
    """Publish a catalog in which films entered twice are one, and the ratings moved to the ids that it keeps."""
    root = output or new_work_folder(spark, "film-catalog-merge")
    movies = read_table(spark, folder, "movies", [ITEM, "title", "genres"])
    catalog = spark.read.parquet(publish(spark, merged_catalog(movies), root, database, "movies", CATALOG_SCHEMA))
    moved = moved_ratings(load_valid_ratings(spark, folder), catalog)
    ratings = spark.read.parquet(publish(spark, moved, root, database, "ratings", RATINGS_SNAPSHOT_SCHEMA))
    counts = ratings.groupBy(ITEM).agg(F.count("*").alias("n_ratings"), F.avg(RATING).alias("mean_rating"))
    return catalog.join(counts, ITEM, "left").select(
        ITEM, "title", "merged_ids", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating")


# --- Equivalent SQL (DuckDB dialect) ---------------------------------------------------

_VALID_RATINGS_SQL = """
vr AS (
  SELECT userId, movieId, CAST(arg_max(rating, ("timestamp", rating)) AS DOUBLE) AS rating, MAX("timestamp") AS ts FROM ratings
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0 AND movieId IN (SELECT movieId FROM movies)
  GROUP BY userId, movieId
)"""

FILM_CATALOG_MERGE_SQL = f"""
WITH {_VALID_RATINGS_SQL},
names AS (
  SELECT movieId, title, lower(regexp_replace({strip_sql('title')}, '{UNICODE_SPACE}+', ' ', 'g')) AS name FROM movies
),
films AS (
  SELECT movieId, title, MIN(movieId) OVER (PARTITION BY
           CASE WHEN regexp_matches(name, '\\([0-9][0-9][0-9][0-9]\\)\\z') THEN name ELSE CAST(movieId AS VARCHAR) END) AS kept
  FROM names
),
moved AS (
  SELECT userId, kept, arg_max(rating, (ts, rating)) AS rating FROM vr JOIN films USING (movieId) GROUP BY userId, kept
),
counts AS (SELECT kept, COUNT(*) AS n, AVG(rating) AS mean FROM moved GROUP BY kept),
merged AS (SELECT kept, list(movieId ORDER BY movieId) AS ids FROM films GROUP BY kept)
SELECT f.movieId, f.title, m.ids AS merged_ids, COALESCE(c.n, 0) AS n_ratings, c.mean AS mean_rating
FROM films f JOIN merged m ON m.kept = f.movieId LEFT JOIN counts c ON c.kept = f.movieId"""

#: The part of the nightly recommendations for users whom neither the model nor their ratings describe.
POPULAR_RECOMMENDATIONS_SQL = f"""
WITH {_VALID_RATINGS_SQL},
users AS (
  SELECT DISTINCT userId FROM topk_requests
  WHERE userId NOT IN (SELECT id FROM user_factors)
    AND userId NOT IN (SELECT userId FROM vr WHERE movieId IN (SELECT id FROM item_factors))
),
films AS (SELECT m.movieId, m.title, COUNT(vr.userId) AS n FROM movies m LEFT JOIN vr USING (movieId) GROUP BY ALL),
ranked AS (
  SELECT u.userId, row_number() OVER (PARTITION BY u.userId ORDER BY n DESC, f.movieId) AS rk, f.movieId, f.title, f.n
  FROM users u CROSS JOIN films f ANTI JOIN vr ON vr.userId = u.userId AND vr.movieId = f.movieId
)
SELECT userId, CAST(rk AS INTEGER) AS rank, 'popular' AS source, movieId, title, CAST(n AS DOUBLE) AS score
FROM ranked WHERE rk <= 10"""
