import pytest
from pyspark.sql import functions as F

from tessera.operators import profile, recommend
from tessera.operators.sequence import positions_within
from tessera.plans import ratings_jobs
from tests.conftest import data_folder
from tests.oracle import assert_same, duck

QUERIES = [
    "interaction_summary", "user_activity", "rating_distribution", "activity_buckets", "top_films",
    "top_genres", "user_item_sets", "user_history", "enrich_films", "exclude_seen",
    "temporal_split", "top_k_per_user", "flag_hits", "precision_at_hits", "ranking_metrics",
    "regression_metrics", "genre_rating_profile", "quarantine_reasons",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, scale):
    folder = data_folder(scale)
    df = getattr(ratings_jobs, name)(spark, folder)
    assert_same(df, duck(folder), getattr(ratings_jobs, name.upper() + "_SQL"))


def _vr(spark, rows):
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")


def test_time_split_counts(spark):
    rows = []
    for user, n in [(1, 1), (2, 2), (3, 5), (4, 10)]:
        rows += [(user, m, 3.0, 100) for m in range(n)]  # equal timestamps: film id decides
    split = recommend.temporal_split(_vr(spark, rows))
    got = {(r["userId"], r["split"]): r["n"] for r in split.groupBy("userId", "split").count()
           .withColumnRenamed("count", "n").collect()}
    assert got == {(1, "train"): 1, (2, "train"): 1, (2, "test"): 1, (3, "train"): 4,
                   (3, "test"): 1, (4, "train"): 8, (4, "test"): 2}
    tests = {r["movieId"] for r in split.where("userId = 4 AND split = 'test'").collect()}
    assert tests == {8, 9}


def test_regression_example(spark):
    pairs = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "rating double, prediction double")
    r = recommend.regression_metrics(pairs).first()
    assert r["rmse"] == pytest.approx((4 / 3) ** 0.5)
    assert r["mae"] == pytest.approx(2 / 3)
    assert r["r2"] == pytest.approx(-1.0)
    assert r["n"] == 3


def test_ranking_example(spark):
    # K = 3, catalog of 10: A gets 1, 2, 3 with test {1, 3, 8, 9}; B gets 2, 4, 5 with test {7}.
    flags = spark.createDataFrame(
        [(1, 1, 1, True), (1, 2, 2, False), (1, 3, 3, True), (2, 1, 2, False), (2, 2, 4, False), (2, 3, 5, False)],
        "userId bigint, rank int, movieId bigint, hit boolean")
    users = spark.createDataFrame([(1, 4), (2, 1)], "userId bigint, n_relevant bigint")
    r = recommend.ranking_metrics(flags, users, 10, ks=(3,)).first()
    assert r["precision_at_k"] == pytest.approx(1 / 3)
    assert r["recall_at_k"] == pytest.approx(1 / 4)
    assert r["map_at_k"] == pytest.approx(5 / 6)
    assert r["hit_rate"] == pytest.approx(0.5)
    assert r["coverage"] == pytest.approx(0.5)


def test_activity_bucket_cap(spark):
    rows = [(1, m, 4.0, m) for m in range(200)] + [(2, m, 4.0, m) for m in range(201)]
    got = {r["bucket"]: r["bucket_order"] for r in profile.activity_buckets(_vr(spark, rows)).collect()}
    assert got == {"200": 200, "200+": 201}


def test_positions_match_row_number_with_a_hot_group(spark):
    # One group holds most rows, as a blockbuster user would.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 13).alias("g"),
        ((F.col("id") * 7919) % 5003).alias("o"), "id")
    got = positions_within(df.repartition(5), ["g"], ["o", "id"], "p", "n", hot_rows=1000)
    from pyspark.sql import Window
    want = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy("o", "id")))
    diff = got.select("id", "p").exceptAll(want.select("id", F.col("p").cast("bigint")))
    assert diff.count() == 0
    sizes = got.groupBy("g").agg(F.max("p").alias("mp"), F.first("n").alias("n")).collect()
    assert all(r["mp"] == r["n"] for r in sizes)


def test_positions_of_ordinary_groups_use_one_window(spark, capsys):
    df = spark.range(0, 300).select((F.col("id") % 7).alias("g"), (-F.col("id")).alias("o"))
    got = positions_within(df, ["g"], ["o"], "p", "n")
    got.explain()
    assert "rangepartitioning" not in capsys.readouterr().out
    first = got.where("p = 1").select("g", "o").collect()
    assert sorted((r["g"], r["o"]) for r in first) == sorted(
        (g, -max(i for i in range(300) if i % 7 == g)) for g in range(7))


def test_user_who_has_seen_every_popular_film_counts(spark):
    # Made-up split: the popularity list holds films 1 and 2; user 1 has seen both.
    split = spark.createDataFrame(
        [(1, 1, "train"), (1, 2, "train"), (1, 3, "test"), (2, 1, "train"), (2, 2, "test")],
        "userId bigint, movieId bigint, split string")
    flags = recommend.popularity_hits(split, k=5)
    r = recommend.ranking_metrics(flags, recommend.split_users(split), 3, ks=(5,)).first()
    assert r["n_users"] == 2
    assert r["hit_rate"] == pytest.approx(0.5)
    assert r["recall_at_k"] == pytest.approx(0.5)
