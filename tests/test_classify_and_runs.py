import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import classify, selection
from tessera.plans import runs_jobs, spells_jobs
from tests.conftest import data_folder
from tests.oracle import assert_same, duck


def test_labels(spark):
    # Made-up spell names around the positive class.
    names = [" Молния ", "молния", "Молния!", None, "", "Огненный шар"]
    df = spark.createDataFrame([(i, n, 1, 2) for i, n in enumerate(names)],
                               "id bigint, name string, mana_cost int, damage int")
    got = [r["label"] for r in classify.binary_labels(df).orderBy("id").collect()]
    assert got == [1, 0, 0, 0, 0, 0]


def test_holdout_keeps_class_shares(spark):
    split = spells_jobs.stratified_split(spark, data_folder("sf0.01"))
    per = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    for label in (0, 1):
        n = per.get((label, "train"), 0) + per.get((label, "holdout"), 0)
        assert per.get((label, "holdout"), 0) == math.ceil(0.25 * n)


def test_report_with_no_predicted_positives(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 0)], "label int, prediction int")
    rows = {r["scope"]: r for r in classify.classification_report(df).collect()}
    assert rows["1"]["precision"] == 0.0 and rows["1"]["f1"] == 0.0
    assert rows["0"]["recall"] == 1.0 and rows["weighted"]["support"] == 3


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1)], "label int, score double")
    pts = classify.roc_points(df).orderBy(F.col("threshold").desc()).collect()
    assert pts[0]["auc"] == pytest.approx(0.625)
    assert [(p["fpr"], p["tpr"]) for p in pts] == [(0.5, 0.5), (0.5, 1.0), (1.0, 1.0)]


def test_knn_matches_brute_force(spark):
    # Small made-up points with repeated coordinates so the id tie rule matters.
    pts = [(i, i % 2, float(i % 5), float((i * 3) % 4), "train" if i % 4 else "holdout")
           for i in range(1, 60)]
    z = spark.createDataFrame(pts, "id bigint, label int, z1 double, z2 double, split string")
    got = {r["id"]: r["score"] for r in classify.knn_scores(z, k=5, cell=0.5).collect()}
    train = [p for p in pts if p[4] == "train"]
    for q in [p for p in pts if p[4] == "holdout"]:
        near = sorted(train, key=lambda t: (math.dist(q[2:4], t[2:4]), t[0]))[:5]
        assert got[q[0]] == pytest.approx(sum(t[1] for t in near) / 5)


def test_lda_probabilities_are_sensible(spark):
    pred = spells_jobs.linear_discriminant(spark, data_folder("sf0.01"))
    assert pred.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0


def test_leaderboard_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    assert_same(runs_jobs.run_leaderboard(spark, folder), duck(folder), runs_jobs.RUN_LEADERBOARD_SQL)


def test_best_run_uses_first_available_metric(spark):
    board = spark.createDataFrame(
        [("e", "r1", "A", "2024-01-01 00:00:00", 0.5, 0.6, None),
         ("e", "r2", "B", "2024-02-01 00:00:00", None, 0.99, None)],
        "experiment string, run_id string, classifier string, start_time string, "
        "test_f1 double, test_roc_auc double, accuracy_real double"
    ).withColumn("start_time", F.to_timestamp("start_time"))
    best = selection.best_runs(board).first()
    assert (best["run_id"], best["metric"]) == ("r1", "test_f1")


def test_kernel_machine_probabilities(spark):
    pred = spells_jobs.rbf_svm(spark, data_folder("sf0.01"))
    assert pred.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0
    auc = classify.roc_points(pred.withColumnRenamed("prob", "score")).first()["auc"]
    assert auc > 0.5


def test_experiments_without_a_choice_are_reported(spark):
    runs = spark.createDataFrame(
        [("r1", "e1", "A", "FINISHED", "2024-01-01 00:00:00", None),
         ("r2", "e2", "B", "FINISHED", "2024-01-02 00:00:00", "B"),
         ("r3", "e3", "C", "FAILED", "2024-01-03 00:00:00", "C")],
        "run_id string, experiment string, run_name string, status string, start_time string, "
        "classifier string").withColumn("start_time", F.to_timestamp("start_time"))
    metrics = spark.createDataFrame(
        [("r1", "test_f1", 0.7, 0, "2024-01-01 00:00:01"),
         ("r2", "test_f1", float("nan"), 0, "2024-01-02 00:00:01")],
        "run_id string, key string, value double, step bigint, logged_at string"
    ).withColumn("logged_at", F.to_timestamp("logged_at"))
    board = selection.run_leaderboard(runs, metrics)
    errors = {r["experiment"]: r["error"] for r in selection.experiments_without_choice(board, runs).collect()}
    assert errors == {"e2": "no usable metric", "e3": "no finished run"}
    best = {r["experiment"]: r["run_id"] for r in selection.best_runs(board).collect()}
    assert best == {"e1": "r1"}


def test_neighbours_with_few_far_or_no_train_rows(spark):
    # Made-up points: three train rows, holdout rows near, far away and without a place.
    rows = [(1, 1, 0.0, 0.0, "train"), (2, 0, 1.0, 0.0, "train"), (3, 0, 900.0, 1.0, "train"),
            (4, 1, 0.0, 0.0, "holdout"), (5, 0, -5000.0, 7.0, "holdout"), (6, 0, float("nan"), 0.0, "holdout")]
    z = spark.createDataFrame(rows, "id bigint, label int, z1 double, z2 double, split string")
    assert {r["id"]: r["score"] for r in classify.knn_scores(z).collect()} == {
        4: pytest.approx(1 / 3), 5: pytest.approx(1 / 3), 6: None}
    assert {r["id"]: r["score"] for r in classify.knn_scores(z, k=1).collect()} == {4: 1.0, 5: 1.0, 6: None}
    assert [r["score"] for r in classify.knn_scores(z.where("split = 'holdout'")).collect()] == [None] * 3
