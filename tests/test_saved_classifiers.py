"""Saved classifiers give the scores they were fitted for, from raw values; logged runs lead back to them."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import classify
from tessera.operators.saved_classifier import KINDS, fit_classifier, load_classifier
from tessera.plans import spells_jobs
from tests.conftest import data_folder


@pytest.fixture(scope="module")
def split(spark):
    spells = spells_jobs.load_spells(spark, data_folder("sf0.01"))
    return classify.stratified_split(classify.labelled_spells(spells)).cache()


@pytest.mark.parametrize("name", list(KINDS))
def test_loaded_classifier_scores_as_fitted(spark, split, tmp_path, name):
    fitted = fit_classifier(name, split)
    root = str(tmp_path / name)
    fitted.save(root, spark)
    odd = spark.createDataFrame([(-1, 2.0, None), (-2, None, None), (-3, 1e6, -5.0)], "id long, x1 double, x2 double")
    rows = split.select("id", "x1", "x2").union(odd)
    before, after = ({r.id: r for r in c.score(rows).collect()} for c in (fitted, load_classifier(spark, root)))
    assert before == after and len(after) == rows.count()
    assert after[-1].prob is None and after[-1].x1 == 2.0 and after[-2].prob is None and 0 <= after[-3].prob <= 1


@pytest.mark.parametrize("job,name", [
    (spells_jobs.logistic_regression, "logistic_regression"), (spells_jobs.decision_tree, "decision_tree"),
    (spells_jobs.random_forest, "random_forest")])
def test_holdout_jobs_agree_with_the_classifier(spark, split, job, name):
    direct = {r.id: r.prob for r in fit_classifier(name, split).score(split.where("split = 'holdout'")).collect()}
    got = {r.id: r for r in job(spark, data_folder("sf0.01")).collect()}
    assert set(got) == set(direct)
    assert all(math.isclose(r.prob, direct[i], abs_tol=1e-6) and r.prediction == (r.prob > 0.5) for i, r in got.items())


def test_tree_and_forest_learn_a_simple_rule(spark):
    """Made-up spells whose class is whether the first feature exceeds five."""
    rows = [(i, int(i % 10 > 5), float(i % 10), float(i * 7 % 13), "holdout" if i % 4 == 0 else "train") for i in range(400)]
    table = spark.createDataFrame(rows, "id long, label int, x1 double, x2 double, split string")
    for name in ("decision_tree", "random_forest"):
        scored = fit_classifier(name, table).score(table)
        assert scored.where((F.col("prob") > 0.5).cast("int") != F.col("label")).count() == 0


def test_batch_predictions_cover_spells_and_grid(spark, split):
    rows = spells_jobs.batch_predict(spark, data_folder("sf0.01"))
    counts = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    assert counts == {"spell": split.count(), "grid": 13 * 151}
    assert rows.where("prediction <> cast(score > 0.5 as int) or score not between 0 and 1").count() == 0


def test_lifecycle_reloads_the_champion(spark, tmp_path):
    rows = spells_jobs.classifier_lifecycle(spark, data_folder("sf0.01"), output=str(tmp_path / "runs")).collect()
    assert {r.classifier for r in rows} == set(KINDS) and sorted(r.position for r in rows) == [1, 2, 3, 4, 5, 6]
    champion, = [r for r in rows if r.champion]
    assert champion.test_f1 == max(r.test_f1 for r in rows)
    assert champion.reloaded_accuracy == champion.accuracy_real
    assert all(r.reloaded_accuracy is None for r in rows if not r.champion)


def test_saved_scoring_keeps_every_spell(spark):
    folder = data_folder("sf0.001")
    rows = {r.id: r for r in spells_jobs.saved_classifier_scoring(spark, folder).collect()}
    assert len(rows) == spells_jobs.load_spells(spark, folder).select("id").distinct().count()
    for r in spells_jobs.logistic_regression(spark, folder).collect():
        assert math.isclose(rows[r.id].prob, r.prob, abs_tol=1e-9)
    assert all((r.prob is None) == (r.x1 is None or r.x2 is None) == (r.class_name is None) for r in rows.values())
