"""Jobs over the spell cards: labels, holdout split, six classifiers, metrics,
batch prediction and the logged comparison of all classifiers."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import classify, selection
from tessera.operators.run_log import logged_run, logged_runs
from tessera.operators.saved_classifier import KINDS, fit_classifier, load_classifier
from tessera.plans.sql_text import strip_sql
from tessera.session import new_work_folder, persist_for_reuse
from tessera.sources.tables import read_table

SPELL_COLS = ["id", "name", "mana_cost", "damage"]
GRID_X1 = range(0, 13)
GRID_X2 = range(0, 151)


def load_spells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "spells", SPELL_COLS)


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return classify.stratified_split(classify.labelled_spells(load_spells(spark, folder)))


def binary_label(spark: SparkSession, folder: str) -> DataFrame:
    """One row per spell: lightning label and the two features as doubles."""
    return classify.binary_labels(load_spells(spark, folder))


def class_profile(spark: SparkSession, folder: str, bins: int = 15) -> DataFrame:
    """Rows per class and an equal-width histogram of each feature within each class."""
    sl = classify.labelled_spells(load_spells(spark, folder))
    long = sl.select("label", F.inline(F.array(
        F.struct(F.lit("mana_cost").alias("feature"), F.col("x1").alias("v")),
        F.struct(F.lit("damage").alias("feature"), F.col("x2").alias("v")))))
    ranges = long.groupBy("label", "feature").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n_class"))
    width = (F.col("hi") - F.col("lo")) / bins
    # ranges has one row per (label, feature): at most 2 x 2 rows, so it is
    # broadcast; a shuffle join on four keys would funnel the table into four tasks.
    binned = long.join(F.broadcast(ranges), ["label", "feature"]).select(
        "label", "feature",
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins)))
        .cast("int").alias("bin"))
    counts = binned.groupBy("label", "feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = ranges.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return all_bins.join(counts, ["label", "feature", "bin"], "left").select(
        "label", "feature", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("n_class").cast("bigint").alias("n_class"))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """A 25 percent holdout per class, ordered by the MD5 of the spell id."""
    return _split(spark, folder).select("id", "label", "split")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of both features with train mean and population deviation."""
    return classify.standardize(_split(spark, folder)).select("id", "split", "label", "z1", "z2")


def _holdout_probs(scored: DataFrame) -> DataFrame:
    return classify.with_prediction(scored.where(F.col("split") == "holdout")).select(
        "id", "label", "prob", "prediction")


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout probabilities of L2 logistic regression (C = 1) on z-scores."""
    z = classify.standardize(_split(spark, folder))
    model = classify.fit_logistic(z)
    return _holdout_probs(classify.score_model(model, z, ("z1", "z2")))


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout probabilities of a depth-4 Gini tree."""
    split = _split(spark, folder)
    return _holdout_probs(classify.score_model(classify.fit_tree(split), split))


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout probabilities of a 50-tree forest grown to full depth."""
    split = _split(spark, folder)
    return _holdout_probs(classify.score_model(classify.fit_forest(split), split))


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Five-nearest-neighbour vote of train spells for each holdout spell."""
    z = classify.standardize(_split(spark, folder))
    return classify.knn_scores(z).select("id", "label", "score", "prediction")


def rbf_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout probabilities of a Gaussian-kernel SVM approximation."""
    z = classify.standardize(_split(spark, folder))
    return _holdout_probs(classify.score_rbf_svm(classify.fit_rbf_svm(z), z))


def linear_discriminant(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout probabilities of linear discriminant analysis with class-share priors."""
    split = _split(spark, folder)
    return _holdout_probs(classify.score_lda(classify.fit_lda(split), split))


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Forest scores for every labelled spell and for the integer feature grid."""
    split = _split(spark, folder)
    model = classify.fit_forest(split)
    n2 = len(GRID_X2)
    grid = spark.range(len(GRID_X1) * n2).select(
        F.lit("grid").alias("source"),
        ((F.col("id") / n2).cast("long") * 1000 + F.col("id") % n2).alias("id"),
        (F.col("id") / n2).cast("long").cast("double").alias("x1"),
        (F.col("id") % n2).cast("double").alias("x2"))
    spells = split.select(F.lit("spell").alias("source"), "id", "x1", "x2")
    scored = classify.score_model(model, spells.unionByName(grid))
    return scored.select(
        "source", "id", "x1", "x2", F.col("prob").alias("score"),
        (F.col("prob") > 0.5).cast("int").alias("prediction"),
    ).withColumn("class_name", F.when(F.col("prediction") == 1, F.lit(classify.POSITIVE_CLASS))
                 .otherwise(F.lit(classify.NEGATIVE_CLASS)))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Report for the rule 'cheap spells are lightning' (mana cost at most 3)."""
    sl = classify.labelled_spells(load_spells(spark, folder))
    pred = sl.withColumn("prediction", (F.col("x1") <= 3).cast("int"))
    return classify.classification_report(pred)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC of the score 'negative mana cost' (cheaper spells score higher)."""
    sl = classify.labelled_spells(load_spells(spark, folder))
    return classify.roc_points(sl.withColumn("score", -F.col("x1")))


EXPERIMENT = "spells_classifiers"
REPORTED = ("test_accuracy", "test_precision", "test_recall", "test_f1", "test_roc_auc", "accuracy_real")


def _quality(scored: DataFrame) -> dict[str, float | None]:
    """Holdout and full-table metrics of rows with ``label``, ``split`` and ``prob``."""
    scored = persist_for_reuse(classify.with_prediction(scored.select("label", "split", "prob")))
    holdout = scored.where(F.col("split") == "holdout")

    def rates(rows: DataFrame) -> tuple[float, float, float, float]:
        c = rows.agg(classify.confusion(rows).alias("c")).first()["c"]
        ratio = lambda a, b: a / b if b else 0.0
        precision, recall = ratio(c.tp, c.tp + c.fp), ratio(c.tp, c.tp + c.fn)
        return ratio(c.tp + c.tn, c.tp + c.tn + c.fp + c.fn), precision, recall, ratio(2 * precision * recall, precision + recall)

    accuracy, precision, recall, f1 = rates(holdout)
    accuracy_all, _, _, f1_all = rates(scored)
    auc = classify.roc_points(holdout, "prob").agg(F.max("auc")).first()[0]
    scored.unpersist()
    return dict(zip(REPORTED, (accuracy, precision, recall, f1, auc, accuracy_all))) | {"holdout_f1": f1_all}


def _fit_and_log(spark: SparkSession, split: DataFrame, root: str) -> None:
    """Fit every classifier, save it under its run's id, and log its quality as a run."""
    for name, kind in KINDS.items():
        with logged_run(spark, root, EXPERIMENT, name, name) as run:
            run.parameters.update(kind.parameters)
            fitted = fit_classifier(name, split)
            fitted.save(posixpath.join(root, "models", run.run_id), spark)
            run.metrics.update(_quality(fitted.score(split)))


def spell_classifier_comparison(spark: SparkSession, folder: str, output: str | None = None
                                ) -> DataFrame:
    """Fit every classifier, log one run per fit, and report holdout and full-table quality."""
    root = output or new_work_folder(spark, "spell-classifiers")
    split = persist_for_reuse(_split(spark, folder))
    _fit_and_log(spark, split, root)
    split.unpersist()
    runs, metrics = logged_runs(spark, root)
    return runs.join(selection.metric_columns(metrics, REPORTED), "run_id").select("classifier", *REPORTED)


def classifier_lifecycle(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fit and log the classifiers, choose the best logged run, and check its saved model on all labelled spells.

    The champion is loaded, not fitted again, and reads the raw features.
    """
    root = output or new_work_folder(spark, "classifier-lifecycle")
    split = persist_for_reuse(_split(spark, folder))
    _fit_and_log(spark, split, root)
    board = selection.run_leaderboard(*logged_runs(spark, root))
    champion = selection.best_runs(board).first()["run_id"]
    reloaded = load_classifier(spark, posixpath.join(root, "models", champion))
    checked = classify.with_prediction(reloaded.score(split.select("id", "label", "x1", "x2")))
    accuracy = checked.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    split.unpersist()
    chosen = F.col("run_id") == champion
    return board.select("classifier", "run_id", "position", *selection.COMPARED_METRICS, chosen.alias("champion"),
                        F.when(chosen, F.lit(accuracy)).alias("reloaded_accuracy"))


def saved_classifier_scoring(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Score every spell with a logistic regression that was saved with its scaling and loaded again.

    Spells without a mana cost or damage stay, without a score.
    """
    root = output or posixpath.join(new_work_folder(spark, "saved-classifier"), "logistic_regression")
    fit_classifier("logistic_regression", _split(spark, folder)).save(root, spark)
    spells = classify.binary_labels(load_spells(spark, folder)).select("id", "x1", "x2")
    scored = classify.with_prediction(load_classifier(spark, root).score(spells))
    return scored.withColumn("class_name", F.when(F.col("prediction") == 1, F.lit(classify.POSITIVE_CLASS))
                             .when(F.col("prediction") == 0, F.lit(classify.NEGATIVE_CLASS)))


# --- Equivalent SQL (DuckDB dialect) ----------------------------------------------------

_LABELS_SQL = f"""
labels AS (
  SELECT id,
         CAST(COALESCE({strip_sql('name')} = '{classify.POSITIVE_CLASS}', false) AS INTEGER) AS label,
         CAST(mana_cost AS DOUBLE) AS x1, CAST(damage AS DOUBLE) AS x2
  FROM (SELECT DISTINCT id, name, mana_cost, damage FROM spells)
),
sl AS (SELECT * FROM labels WHERE x1 IS NOT NULL AND x2 IS NOT NULL)"""

_SPLIT_SQL = _LABELS_SQL + """,
split AS (
  SELECT id, label, x1, x2,
         CASE WHEN row_number() OVER (PARTITION BY label ORDER BY md5(CAST(id AS VARCHAR)), id)
                   <= CEIL(0.25 * COUNT(*) OVER (PARTITION BY label))
              THEN 'holdout' ELSE 'train' END AS split
  FROM sl
)"""

_Z_SQL = _SPLIT_SQL + """,
m AS (
  SELECT AVG(x1) AS m1, AVG(x2) AS m2,
         CASE WHEN COALESCE(STDDEV_POP(x1), 0) = 0 THEN 1 ELSE STDDEV_POP(x1) END AS s1,
         CASE WHEN COALESCE(STDDEV_POP(x2), 0) = 0 THEN 1 ELSE STDDEV_POP(x2) END AS s2
  FROM split WHERE split = 'train'
),
z AS (SELECT id, split, label, (x1 - m1) / s1 AS z1, (x2 - m2) / s2 AS z2 FROM split, m)"""

BINARY_LABEL_SQL = "WITH " + _LABELS_SQL + "\nSELECT id, label, x1, x2 FROM labels"

STRATIFIED_SPLIT_SQL = "WITH " + _SPLIT_SQL + "\nSELECT id, label, split FROM split"

STANDARDIZE_SQL = "WITH " + _Z_SQL + "\nSELECT id, split, label, z1, z2 FROM z"

CLASS_PROFILE_SQL = "WITH " + _LABELS_SQL + """,
long AS (
  SELECT label, 'mana_cost' AS feature, x1 AS v FROM sl UNION ALL
  SELECT label, 'damage', x2 FROM sl
),
r AS (SELECT label, feature, MIN(v) AS lo, MAX(v) AS hi, COUNT(*) AS n_class FROM long GROUP BY 1, 2),
b AS (
  SELECT l.label, l.feature,
         CASE WHEN r.hi = r.lo THEN 1
              ELSE LEAST(FLOOR((l.v - r.lo) / ((r.hi - r.lo) / 15)) + 1, 15) END AS bin
  FROM long l JOIN r USING (label, feature)
),
c AS (SELECT label, feature, bin, COUNT(*) AS n FROM b GROUP BY 1, 2, 3)
SELECT r.label, r.feature, CAST(g.bin AS INTEGER) AS bin,
       r.lo + (g.bin - 1) * ((r.hi - r.lo) / 15) AS lower,
       r.lo + g.bin * ((r.hi - r.lo) / 15) AS upper,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n, CAST(r.n_class AS BIGINT) AS n_class
FROM r CROSS JOIN range(1, 16) g(bin)
LEFT JOIN c ON c.label = r.label AND c.feature = r.feature AND c.bin = g.bin"""

CLASSIFICATION_METRICS_SQL = "WITH " + _LABELS_SQL + """,
p AS (SELECT label, CASE WHEN x1 <= 3 THEN 1 ELSE 0 END AS prediction FROM sl),
c AS (
  SELECT COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM p
),
k AS (
  SELECT *, COALESCE(tp / NULLIF(tp + fp, 0), 0) AS p1, COALESCE(tp / NULLIF(tp + fn, 0), 0) AS r1,
         COALESCE(tn / NULLIF(tn + fn, 0), 0) AS p0, COALESCE(tn / NULLIF(tn + fp, 0), 0) AS r0,
         tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS total FROM c
),
f AS (
  SELECT *, COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1,
         COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f0,
         COALESCE((tp + tn) / NULLIF(total, 0), 0) AS acc FROM k
)
SELECT '1' AS scope, p1 AS precision, r1 AS recall, f1, CAST(s1 AS BIGINT) AS support, acc AS accuracy FROM f
UNION ALL SELECT '0', p0, r0, f0, CAST(s0 AS BIGINT), acc FROM f
UNION ALL SELECT 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(total AS BIGINT), acc FROM f
UNION ALL SELECT 'weighted', COALESCE((p0 * s0 + p1 * s1) / NULLIF(total, 0), 0),
       COALESCE((r0 * s0 + r1 * s1) / NULLIF(total, 0), 0),
       COALESCE((f0 * s0 + f1 * s1) / NULLIF(total, 0), 0), CAST(total AS BIGINT), acc FROM f"""

ROC_AUC_SQL = "WITH " + _LABELS_SQL + """,
s AS (SELECT -x1 AS threshold, COUNT(*) FILTER (WHERE label = 1) AS pos,
             COUNT(*) FILTER (WHERE label = 0) AS neg FROM sl GROUP BY 1),
t AS (SELECT SUM(pos) AS p, SUM(neg) AS n FROM s),
c AS (
  SELECT threshold, pos, neg,
         SUM(pos) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp,
         SUM(neg) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn
  FROM s
),
a AS (SELECT SUM(neg * (2 * cp - pos) / 2.0) / ((SELECT p FROM t) * (SELECT n FROM t)) AS auc FROM c)
SELECT threshold, cn / NULLIF((SELECT n FROM t), 0) AS fpr, cp / NULLIF((SELECT p FROM t), 0) AS tpr,
       CASE WHEN (SELECT p FROM t) > 0 AND (SELECT n FROM t) > 0 THEN (SELECT auc FROM a) END AS auc
FROM c"""

KNN_CLASSIFY_SQL = "WITH " + _Z_SQL + f""",
pairs AS (
  SELECT q.id, q.label, t.label AS tlabel,
         row_number() OVER (PARTITION BY q.id ORDER BY
           round(sqrt((q.z1 - t.z1) ^ 2 + (q.z2 - t.z2) ^ 2), {classify.DISTANCE_DECIMALS}), t.id) AS rk
  FROM z q CROSS JOIN z t WHERE q.split = 'holdout' AND t.split = 'train'
)
SELECT id, label, AVG(tlabel) AS score, CAST(AVG(tlabel) > 0.5 AS INTEGER) AS prediction
FROM pairs WHERE rk <= 5 GROUP BY id, label"""

LINEAR_DISCRIMINANT_SQL = "WITH " + _SPLIT_SQL + """,
tr AS (SELECT * FROM split WHERE split = 'train'),
cm AS (SELECT label, COUNT(*) AS n, AVG(x1) AS a, AVG(x2) AS b FROM tr GROUP BY label),
sc AS (
  SELECT SUM((x1 - a) * (x1 - a)) AS s11, SUM((x1 - a) * (x2 - b)) AS s12,
         SUM((x2 - b) * (x2 - b)) AS s22
  FROM tr JOIN cm USING (label)
),
cov AS (
  SELECT s11 / (tot - 2) AS c11, s12 / (tot - 2) AS c12, s22 / (tot - 2) AS c22
  FROM sc, (SELECT SUM(n) AS tot FROM cm)
),
inv AS (
  SELECT c22 / (c11 * c22 - c12 * c12) AS i11, -c12 / (c11 * c22 - c12 * c12) AS i12,
         c11 / (c11 * c22 - c12 * c12) AS i22 FROM cov
),
w AS (
  SELECT label, i11 * a + i12 * b AS w1, i12 * a + i22 * b AS w2,
         -0.5 * (a * (i11 * a + i12 * b) + b * (i12 * a + i22 * b))
           + ln(n / (SELECT SUM(n) FROM cm)) AS c0
  FROM cm, inv
),
d AS (
  SELECT s.id, s.label,
         (SELECT w1 * s.x1 + w2 * s.x2 + c0 FROM w WHERE w.label = 0) AS d0,
         (SELECT w1 * s.x1 + w2 * s.x2 + c0 FROM w WHERE w.label = 1) AS d1
  FROM split s WHERE s.split = 'holdout'
)
SELECT id, label, 1 / (1 + exp(d0 - d1)) AS prob, CAST(1 / (1 + exp(d0 - d1)) > 0.5 AS INTEGER) AS prediction
FROM d"""
