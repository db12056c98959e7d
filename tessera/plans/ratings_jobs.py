"""Jobs over the film catalog and the raw ratings dump: profiles, splits and
popularity-based ranking evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import history, profile, recommend
from tessera.operators.ratings import quarantine_reason, valid_ratings
from tessera.session import persist_for_reuse
from tessera.sources.tables import read_table

RATING_COLS = ["userId", "movieId", "rating", "timestamp"]


def load_valid_ratings(spark: SparkSession, folder: str) -> DataFrame:
    ratings = read_table(spark, folder, "ratings", RATING_COLS)
    movies = read_table(spark, folder, "movies", ["movieId"])
    return valid_ratings(ratings, movies)


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies", ["movieId", "title", "genres"])


def interaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: users, films, ratings, rating range, mean, deviation, density, ratings per user."""
    return profile.interaction_summary(load_valid_ratings(spark, folder), _movies(spark, folder))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest, largest and mean number of valid ratings per user."""
    return profile.user_activity(load_valid_ratings(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of valid ratings at each rating value, ascending."""
    return profile.rating_distribution(load_valid_ratings(spark, folder))


def activity_buckets(spark: SparkSession, folder: str, cap: int = 200) -> DataFrame:
    """Users per rating count, counts above ``cap`` pooled into '<cap>+'."""
    return profile.activity_buckets(load_valid_ratings(spark, folder), cap)


def top_films(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten films with the most valid ratings, with mean rating and title."""
    return profile.top_films(load_valid_ratings(spark, folder), _movies(spark, folder), n)


def top_genres(spark: SparkSession, folder: str, n: int = 12) -> DataFrame:
    """The ``n`` most frequent genre tags of the catalog, exactly as written."""
    return profile.top_genres(read_table(spark, folder, "movies", ["movieId", "genres"]), n)


def genre_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rated films, ratings and mean rating per genre tag (a film counts once per tag written)."""
    return profile.genre_rating_profile(
        load_valid_ratings(spark, folder), read_table(spark, folder, "movies", ["movieId", "genres"]))


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating rows per outcome: valid, or the first rule they break."""
    ratings = read_table(spark, folder, "ratings", RATING_COLS)
    known = read_table(spark, folder, "movies", ["movieId"]).distinct().withColumn(
        "_known", F.lit(True))
    tagged = ratings.join(known, "movieId", "left").select(
        F.coalesce(quarantine_reason(F.col("_known").isNotNull()), F.lit("valid")).alias("reason"))
    return tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def user_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per user the ascending array of validly rated films and their number."""
    return profile.user_item_sets(load_valid_ratings(spark, folder))


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """The valid ratings of the users named in the top-K request batch."""
    requests = read_table(spark, folder, "topk_requests", ["userId"])
    return recommend.user_history(load_valid_ratings(spark, folder), requests)


def enrich_films(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings with each film's title and genre tags."""
    return profile.enrich_films(load_valid_ratings(spark, folder), _movies(spark, folder))


def exclude_seen(spark: SparkSession, folder: str, depth: int = 100) -> DataFrame:
    """Popularity candidates (top ``depth`` films) of the requesting users, minus seen films."""
    vr = load_valid_ratings(spark, folder)
    users = recommend.requested_users(read_table(spark, folder, "topk_requests", ["userId"]))
    popular = recommend.short_list(recommend.popular_films(vr, depth), depth)
    candidates = recommend.fan_out(users, popular).select("userId", "movieId")
    return recommend.exclude_seen(candidates, vr)


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's earliest 80 percent of valid ratings are train, the rest test."""
    return recommend.temporal_split(load_valid_ratings(spark, folder))


def top_k_per_user(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each user's ``k`` best-rated films (then newer, then smaller id)."""
    return recommend.top_k_per_user(load_valid_ratings(spark, folder), k)


def split_for_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """The time split, kept for the several branches that read it.

    Safe to persist: its row numbers come from a checkpointed copy, so a lost
    cached partition recomputes to the same rows.
    """
    return persist_for_reuse(recommend.temporal_split(load_valid_ratings(spark, folder)))


def flag_hits(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each user's top-10 unseen popular films, flagged when in the user's test ratings."""
    return recommend.popularity_hits(split_for_reuse(spark, folder), k=k)


def precision_at_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Running precision at every hit of each user's popularity top-10."""
    return recommend.precision_at_hits(flag_hits(spark, folder))


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, MAP, hit rate and coverage of popularity lists at K = 5 and 10."""
    split = split_for_reuse(spark, folder)
    flags = recommend.popularity_hits(split, k=10)
    catalog = read_table(spark, folder, "movies", ["movieId"]).agg(F.count(F.lit(1))).scalar()
    return recommend.ranking_metrics(flags, recommend.split_users(split), catalog, ks=(5, 10))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE and R-squared of film-mean predictions on the test split."""
    split = split_for_reuse(spark, folder)
    return recommend.regression_metrics(recommend.film_mean_predictions(split))


def rating_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating with what was known about its user and its film before it was given."""
    return history.rating_features(persist_for_reuse(load_valid_ratings(spark, folder)))


# --- Equivalent SQL (DuckDB dialect) over the raw tables ------------------------------

VALID_RATINGS_SQL = """
vr AS (
  SELECT userId, movieId, rating, "timestamp" FROM (
    SELECT userId, movieId, CAST(rating AS DOUBLE) AS rating, "timestamp",
           row_number() OVER (PARTITION BY userId, movieId
                              ORDER BY "timestamp" DESC, rating DESC) AS rn
    FROM ratings
    WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0
      AND movieId IN (SELECT movieId FROM movies)
  ) WHERE rn = 1
)"""

SPLIT_SQL = VALID_RATINGS_SQL + """,
split AS (
  SELECT userId, movieId, rating, "timestamp",
         CASE WHEN row_number() OVER (PARTITION BY userId ORDER BY "timestamp", movieId)
                   <= GREATEST(FLOOR(0.8 * COUNT(*) OVER (PARTITION BY userId)), 1)
              THEN 'train' ELSE 'test' END AS split
  FROM vr
)"""

POPULARITY_HITS_SQL = SPLIT_SQL + """,
pop AS (
  SELECT movieId, row_number() OVER (ORDER BY n DESC, movieId) AS pos FROM (
    SELECT movieId, COUNT(*) AS n FROM split WHERE split = 'train' GROUP BY movieId
    ORDER BY n DESC, movieId LIMIT 100)
),
users AS (
  SELECT userId, COUNT(*) FILTER (WHERE split = 'test') AS n_relevant FROM split
  GROUP BY userId
  HAVING COUNT(*) FILTER (WHERE split = 'train') > 0 AND COUNT(*) FILTER (WHERE split = 'test') > 0
),
cand AS (
  SELECT u.userId, p.movieId, p.pos, u.n_relevant FROM users u CROSS JOIN pop p
  WHERE NOT EXISTS (SELECT 1 FROM split s WHERE s.split = 'train'
                    AND s.userId = u.userId AND s.movieId = p.movieId)
),
flags AS (
  SELECT c.userId, CAST(row_number() OVER (PARTITION BY c.userId ORDER BY c.pos) AS INTEGER) AS rank,
         c.movieId,
         EXISTS (SELECT 1 FROM split s WHERE s.split = 'test'
                 AND s.userId = c.userId AND s.movieId = c.movieId) AS hit,
         CAST(c.n_relevant AS BIGINT) AS n_relevant
  FROM cand c
)"""

INTERACTION_SUMMARY_SQL = "WITH " + VALID_RATINGS_SQL + """
SELECT COUNT(DISTINCT userId) AS n_users, COUNT(DISTINCT movieId) AS n_items,
       COUNT(*) AS n_ratings, MIN(rating) AS rating_min, MAX(rating) AS rating_max,
       AVG(rating) AS rating_mean, STDDEV_SAMP(rating) AS rating_stddev,
       (SELECT COUNT(*) FROM movies) AS catalog_items,
       COALESCE(100.0 * COUNT(*) / NULLIF(COUNT(DISTINCT userId) * (SELECT COUNT(*) FROM movies), 0), 0)
         AS density_pct,
       COALESCE(COUNT(*) / NULLIF(COUNT(DISTINCT userId), 0), 0) AS ratings_per_user
FROM vr"""

USER_ACTIVITY_SQL = "WITH " + VALID_RATINGS_SQL + """
SELECT MIN(n) AS min_per_user, MAX(n) AS max_per_user, AVG(n) AS mean_per_user
FROM (SELECT userId, COUNT(*) AS n FROM vr GROUP BY userId)"""

RATING_DISTRIBUTION_SQL = "WITH " + VALID_RATINGS_SQL + """
SELECT rating, COUNT(*) AS n_ratings FROM vr GROUP BY rating ORDER BY rating"""

ACTIVITY_BUCKETS_SQL = "WITH " + VALID_RATINGS_SQL + """
SELECT CASE WHEN n > 200 THEN '200+' ELSE CAST(n AS VARCHAR) END AS bucket,
       CAST(LEAST(n, 201) AS BIGINT) AS bucket_order, COUNT(*) AS n_users
FROM (SELECT userId, COUNT(*) AS n FROM vr GROUP BY userId)
GROUP BY 1, 2 ORDER BY 2"""

TOP_FILMS_SQL = "WITH " + VALID_RATINGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, f.movieId) AS INTEGER) AS rank,
       f.movieId, m.title, n_ratings, mean_rating
FROM (SELECT movieId, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating FROM vr
      GROUP BY movieId ORDER BY n_ratings DESC, movieId LIMIT 10) f
JOIN movies m ON m.movieId = f.movieId
ORDER BY rank"""

TOP_GENRES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_films DESC, tag) AS INTEGER) AS rank, tag, n_films
FROM (SELECT tag, COUNT(*) AS n_films
      FROM (SELECT unnest(string_split(genres, '|')) AS tag FROM movies WHERE genres IS NOT NULL)
      GROUP BY tag ORDER BY n_films DESC, tag LIMIT 12)
ORDER BY rank"""

USER_ITEM_SETS_SQL = "WITH " + VALID_RATINGS_SQL + """
SELECT userId, list(movieId ORDER BY movieId) AS items, COUNT(*) AS n_ratings
FROM vr GROUP BY userId"""

USER_HISTORY_SQL = "WITH " + VALID_RATINGS_SQL + """
SELECT userId, movieId, rating, "timestamp" FROM vr
WHERE userId IN (SELECT userId FROM topk_requests)"""

ENRICH_FILMS_SQL = "WITH " + VALID_RATINGS_SQL + """
SELECT v.userId, v.movieId, v.rating, m.title, string_split(m.genres, '|') AS genres
FROM vr v JOIN movies m ON m.movieId = v.movieId"""

EXCLUDE_SEEN_SQL = "WITH " + VALID_RATINGS_SQL + """,
pop AS (SELECT movieId FROM vr GROUP BY movieId ORDER BY COUNT(*) DESC, movieId LIMIT 100),
users AS (SELECT DISTINCT userId FROM topk_requests WHERE userId IN (SELECT userId FROM vr))
SELECT u.userId, p.movieId FROM users u CROSS JOIN pop p
WHERE NOT EXISTS (SELECT 1 FROM vr WHERE vr.userId = u.userId AND vr.movieId = p.movieId)"""

TEMPORAL_SPLIT_SQL = "WITH " + SPLIT_SQL + """
SELECT userId, movieId, rating, "timestamp", split FROM split"""

TOP_K_PER_USER_SQL = "WITH " + VALID_RATINGS_SQL + """
SELECT userId, CAST(rank AS INTEGER) AS rank, movieId, rating FROM (
  SELECT userId, movieId, rating,
         row_number() OVER (PARTITION BY userId ORDER BY rating DESC, "timestamp" DESC, movieId) AS rank
  FROM vr) WHERE rank <= 5"""

FLAG_HITS_SQL = "WITH " + POPULARITY_HITS_SQL + """
SELECT userId, rank, movieId, hit, n_relevant FROM flags WHERE rank <= 10"""

PRECISION_AT_HITS_SQL = "WITH " + POPULARITY_HITS_SQL + """
SELECT userId, rank, precision FROM (
  SELECT userId, rank, hit,
         SUM(CAST(hit AS INTEGER)) OVER (PARTITION BY userId ORDER BY rank
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / rank AS precision
  FROM flags WHERE rank <= 10) WHERE hit"""

RANKING_METRICS_SQL = "WITH " + POPULARITY_HITS_SQL + """,
ks AS (SELECT * FROM (VALUES (5), (10)) t(k)),
prec AS (
  SELECT userId, rank, movieId, hit, n_relevant,
         SUM(CAST(hit AS INTEGER)) OVER (PARTITION BY userId ORDER BY rank
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / rank AS p
  FROM flags
),
per_user AS (
  SELECT k, u.userId, COUNT(*) FILTER (WHERE hit) AS hits,
         COALESCE(SUM(p) FILTER (WHERE hit), 0) AS psum, MAX(u.n_relevant) AS rel
  FROM users u CROSS JOIN ks LEFT JOIN prec ON prec.userId = u.userId AND rank <= k GROUP BY k, u.userId
)
SELECT CAST(k AS INTEGER) AS k, COUNT(*) AS n_users, AVG(hits / k) AS precision_at_k,
       AVG(hits / rel) AS recall_at_k,
       AVG(CASE WHEN hits > 0 THEN psum / hits END) AS map_at_k,
       AVG(psum / LEAST(k, rel)) AS map_standard,
       AVG(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate,
       (SELECT COUNT(DISTINCT movieId) FROM prec WHERE rank <= pu.k) / (SELECT COUNT(*) FROM movies)
         AS coverage
FROM per_user pu GROUP BY k ORDER BY k"""

REGRESSION_METRICS_SQL = "WITH " + SPLIT_SQL + """,
pairs AS (
  SELECT t.rating, m.prediction FROM split t
  JOIN (SELECT movieId, AVG(rating) AS prediction FROM split WHERE split = 'train'
        GROUP BY movieId) m ON m.movieId = t.movieId
  WHERE t.split = 'test'
)
SELECT SQRT(AVG((prediction - rating) ^ 2)) AS rmse, AVG(ABS(prediction - rating)) AS mae,
       CASE WHEN VAR_POP(rating) * COUNT(*) > 0
            THEN 1 - SUM((prediction - rating) ^ 2) / (VAR_POP(rating) * COUNT(*)) END AS r2,
       COUNT(*) AS n
FROM pairs"""

GENRE_RATING_PROFILE_SQL = "WITH " + VALID_RATINGS_SQL + """,
per_film AS (SELECT movieId, COUNT(*) AS n, SUM(rating) AS s FROM vr GROUP BY movieId),
tags AS (SELECT movieId, unnest(string_split(genres, '|')) AS tag FROM movies WHERE genres IS NOT NULL)
SELECT tag, COUNT(*) AS n_films, SUM(n) AS n_ratings, SUM(s) / SUM(n) AS mean_rating
FROM per_film JOIN tags USING (movieId) GROUP BY tag"""

QUARANTINE_REASONS_SQL = """
SELECT CASE WHEN rating IS NULL THEN 'rating_null'
            WHEN rating < 0.5 OR rating > 5.0 THEN 'rating_range'
            WHEN movieId NOT IN (SELECT movieId FROM movies) THEN 'movie_missing'
            ELSE 'valid' END AS reason,
       COUNT(*) AS n_rows
FROM ratings GROUP BY 1"""

RATING_FEATURES_SQL = """
WITH vr AS (
  SELECT userId, movieId, CAST(arg_max(rating, ("timestamp", rating)) AS DOUBLE) AS rating, MAX("timestamp") AS "timestamp"
  FROM ratings
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0 AND movieId IN (SELECT movieId FROM movies)
  GROUP BY userId, movieId
)
SELECT userId, movieId, rating, "timestamp",
       COUNT(*) OVER u AS user_n, AVG(rating) OVER u AS user_mean, "timestamp" - MAX("timestamp") OVER u AS user_gap,
       COUNT(*) OVER f AS film_n, AVG(rating) OVER f AS film_mean
FROM vr
WINDOW u AS (PARTITION BY userId ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       f AS (PARTITION BY movieId ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
