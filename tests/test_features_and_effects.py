"""Features, effects, tuning and published tables against SQL, dense solutions and their own laws."""

import math
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators import effects, history
from tessera.plans import publishing_jobs, ratings_jobs
from tests.conftest import data_folder
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_rating_features_match_sql(spark, scale):
    assert_same(ratings_jobs.rating_features(spark, data_folder(scale)), duck(data_folder(scale)), ratings_jobs.RATING_FEATURES_SQL)


def test_rating_features_shuffle_once_per_side(spark):
    """Owners of ordinary size need one window; very large ones give the same features through slices."""
    ratings = ratings_jobs.load_valid_ratings(spark, data_folder("sf0.001")).cache()
    found = history.rating_features(ratings)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window ") == 2 and "Join" not in plan.split("InMemoryRelation")[0]
    for hot_rows in (0, 20):
        assert sorted(history.rating_features(ratings, hot_rows).collect(), key=str) == sorted(found.collect(), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_merged_catalog_matches_sql(spark, tmp_path, scale):
    merged = publishing_jobs.film_catalog_merge(spark, data_folder(scale), output=str(tmp_path), database=f"merged_{scale[4:]}")
    assert_same(merged, duck(data_folder(scale)), publishing_jobs.FILM_CATALOG_MERGE_SQL)


def test_films_merge_by_title_and_year(spark, tmp_path):
    """Made-up films: 1, 2 and 5 are one; without a year equal titles stay apart."""
    movies = [(5, "The  Hat (1999)", None), (2, " the hat (1999) ", None), (1, "THE HAT (1999)\n", "A"), (3, "Cat", None), (4, "Cat", None)]
    spark.createDataFrame(movies, "movieId long, title string, genres string").write.parquet(f"{tmp_path}/movies.parquet")
    rated = [(7, 5, 4.0, 10), (7, 2, 1.0, 20), (8, 5, 2.0, 1), (8, 3, 5.0, 1)]
    spark.createDataFrame(rated, "userId long, movieId long, rating double, timestamp long").select(
        "userId", "movieId", F.col("rating").cast("decimal(2,1)").alias("rating"), "timestamp").write.parquet(f"{tmp_path}/ratings.parquet")
    rows = publishing_jobs.film_catalog_merge(spark, str(tmp_path), output=str(tmp_path / "out"), database="merged_hats").collect()
    assert sorted(map(tuple, rows)) == [
        (1, "THE HAT (1999)\n", [1, 2, 5], 2, 1.5), (3, "Cat", [3], 1, 5.0), (4, "Cat", [4], 0, None)]


def test_effects_of_no_ratings(spark):
    nothing = spark.createDataFrame([], "userId long, movieId long, rating double")
    assert effects.fit_effects(nothing).effects.count() == 0


def test_effects_keep_ratings_with_their_user(spark, monkeypatch):
    """No step deals the ratings out by user again, and films too many to broadcast give the same effects."""
    rated = spark.createDataFrame([(u, f, 1.0 + u * f % 5) for u in range(40) for f in range(u % 7 + 2)], "userId long, movieId long, rating double")
    plans, cut_lineage = [], effects.cut_lineage
    monkeypatch.setattr(effects, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut_lineage(df))
    fitted = lambda: {(r.side, r.id): r.effect for r in effects.fit_effects(rated).effects.collect()}
    found = fitted()
    assert len(plans) > 2 and not any(re.search(r"hashpartitioning\(userId#\w+, \d+\), ENSURE_REQUIREMENTS", plan) for plan in plans)
    monkeypatch.setattr(effects, "BROADCAST_FILMS", 0)
    assert fitted() == pytest.approx(found, abs=1e-6)


def test_popular_films_leave_out_what_was_seen(spark):
    """Made-up ratings: user 1 has seen all but one film, user 2 nothing."""
    ratings = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (3, 11), (3, 12), (4, 12)], "userId long, movieId long")
    movies = spark.createDataFrame([(10,), (11,), (12,), (13,)], "movieId long")
    users = spark.createDataFrame([(1,), (2,)], "userId long")
    got = sorted(map(tuple, publishing_jobs.popular_unseen(ratings, users, movies, 2).collect()))
    assert got == [(1, 1, 13, 0.0), (2, 1, 12, 3.0), (2, 2, 11, 2.0)]
