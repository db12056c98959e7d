"""Spell classification: labels, stratified holdout, standardization, six
classifiers, and the quality metrics used to compare them.

Everything trains and scores as Spark jobs: MLlib estimators where MLlib has
the model, moment aggregates plus a tiny driver-side solve for the linear
discriminant, random Fourier features for the kernel machine, and a grid-ring
search for exact nearest neighbours.  Only model-sized data (moments, weights)
ever reaches the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier, LinearSVC, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip
from tessera.operators.sequence import positions_within, running_totals
from tessera.session import cut_lineage, persist_for_reuse, spread_for_fit

# The positive class name and the negative class name shown in predictions.
POSITIVE_CLASS = "Молния"
NEGATIVE_CLASS = "Огненный шар"
FEATURES = ("x1", "x2")
HOLDOUT_SHARE = 0.25
SEED = 42


def spell_label(name: str | Column = "name") -> Column:
    n = F.col(name) if isinstance(name, str) else name
    return F.coalesce((strip(n) == F.lit(POSITIVE_CLASS)).cast("int"), F.lit(0))


def binary_labels(spells: DataFrame) -> DataFrame:
    """One row per spell id: label and the two features as doubles (NULL kept)."""
    distinct = spells.select("id", "name", "mana_cost", "damage").dropDuplicates(["id"])
    return distinct.select(
        "id", spell_label("name").alias("label"),
        F.col("mana_cost").cast("double").alias("x1"), F.col("damage").cast("double").alias("x2"),
    )


def labelled_spells(spells: DataFrame) -> DataFrame:
    """Labelled spells with both features present."""
    return binary_labels(spells).where(F.col("x1").isNotNull() & F.col("x2").isNotNull())


def stratified_split(sl: DataFrame, share: float = HOLDOUT_SHARE) -> DataFrame:
    """Per label, the first ceil(share * n) rows by MD5 of the id are holdout.

    Numbering uses balanced range slices, so the two label groups do not
    funnel the table into two tasks.
    """
    keyed = sl.withColumn("_h", F.md5(F.col("id").cast("string")))
    pos = positions_within(keyed, ["label"], ["_h", "id"], "_pos", "_n")
    return pos.withColumn(
        "split",
        F.when(F.col("_pos") <= F.ceil(F.col("_n") * share), F.lit("holdout")).otherwise(F.lit("train")),
    ).drop("_h", "_pos", "_n")


def fit_scaling(split: DataFrame, features=FEATURES) -> dict[str, list[float]]:
    """Mean and population deviation of each feature over the train rows; a deviation of 0 counts as 1.

    One aggregate; only the numbers reach the driver.
    """
    moments = split.where(F.col("split") == "train").agg(
        *[F.avg(f).alias(f"m_{f}") for f in features],
        *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    return {f: [moments[f"m_{f}"] or 0.0, moments[f"s_{f}"] or 1.0] for f in features}


def scale(df: DataFrame, scaling: dict[str, list[float]], out=("z1", "z2")) -> DataFrame:
    """Add z-scores by a fitted scaling, applied as literals."""
    return df.select("*", *(((F.col(f) - F.lit(mean)) / F.lit(deviation)).alias(o)
                            for o, (f, (mean, deviation)) in zip(out, scaling.items())))


def standardize(split: DataFrame, features=FEATURES, out=("z1", "z2")) -> DataFrame:
    """Z-scores with train mean and population deviation."""
    return scale(split, fit_scaling(split, features), out)


def _assembled(df: DataFrame, inputs) -> DataFrame:
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(df)


def prob_of_one(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prob", vector_to_array("probability")[1])


def with_prediction(df: DataFrame, score: str = "prob") -> DataFrame:
    return df.withColumn("prediction", (F.col(score) > 0.5).cast("int"))


def fit_logistic(z: DataFrame, inputs=("z1", "z2")):
    """L2 logistic regression with C = 1: 0.5 |w|^2 + sum of log-losses."""
    train = spread_for_fit(_assembled(z.where(F.col("split") == "train"), inputs))
    n = train.count()
    lr = LogisticRegression(regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=300, tol=1e-9)
    model = lr.fit(train)
    train.unpersist()
    return model


def fit_tree(split: DataFrame, depth: int = 4):
    train = spread_for_fit(_assembled(split.where(F.col("split") == "train"), FEATURES))
    model = DecisionTreeClassifier(maxDepth=depth, impurity="gini", seed=SEED, maxBins=256).fit(train)
    train.unpersist()
    return model


def fit_forest(split: DataFrame, trees: int = 50):
    train = spread_for_fit(_assembled(split.where(F.col("split") == "train"), FEATURES))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=30, impurity="gini", seed=SEED,
                                    bootstrap=True, featureSubsetStrategy="sqrt", maxBins=256,
                                    minInstancesPerNode=1, checkpointInterval=10)
    model = forest.fit(train)
    train.unpersist()
    return model


def score_model(model, df: DataFrame, inputs=FEATURES) -> DataFrame:
    scored = model.transform(_assembled(df, inputs))
    return prob_of_one(scored).drop("features", "rawPrediction", "probability", "prediction")


# --- Linear discriminant ---------------------------------------------------------------

def fit_lda(split: DataFrame, features=FEATURES) -> dict:
    """Class means, shares and pooled covariance from Spark moment aggregates."""
    train = split.where(F.col("split") == "train")
    d = len(features)
    sums = [F.count(F.lit(1)).alias("n")] + [F.sum(f).alias(f"s{i}") for i, f in enumerate(features)]
    sums += [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}")
             for i, a in enumerate(features) for j, b in enumerate(features) if j >= i]
    rows = {r["label"]: r for r in train.groupBy("label").agg(*sums).collect()}
    n_total = sum(r["n"] for r in rows.values())
    scatter = np.zeros((d, d))
    means, priors = {}, {}
    for label, r in rows.items():
        n = r["n"]
        mean = np.array([r[f"s{i}"] / n for i in range(d)])
        second = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                second[i, j] = second[j, i] = r[f"p{i}_{j}"]
        scatter += second - n * np.outer(mean, mean)
        means[label], priors[label] = mean, n / n_total
    cov = scatter / max(n_total - len(rows), 1)
    inv = np.linalg.pinv(cov)
    coef = {k: inv @ m for k, m in means.items()}
    const = {k: float(-0.5 * means[k] @ inv @ means[k] + math.log(priors[k])) for k in means}
    # Text keys, so that the model reads the same after a round trip through JSON.
    return {"features": list(features), "coef": {str(k): v.tolist() for k, v in coef.items()},
            "const": {str(k): v for k, v in const.items()}}


def score_lda(model: dict, df: DataFrame) -> DataFrame:
    def disc(k):
        if k not in model["coef"]:
            return F.lit(float("-inf"))
        expr = F.lit(model["const"][k])
        for f, w in zip(model["features"], model["coef"][k]):
            expr = expr + F.col(f) * F.lit(float(w))
        return expr
    # exp(d1) / (exp(d0) + exp(d1)) written as a logistic of the difference
    return df.withColumn("prob", 1.0 / (1.0 + F.exp(disc("0") - disc("1"))))


# --- Kernel machine via random Fourier features ------------------------------------------

def fit_rbf_svm(z: DataFrame, inputs=("z1", "z2"), n_features: int = 64) -> dict:
    """Approximate a Gaussian-kernel SVM: random Fourier features (Rahimi and Recht
    2007) with gamma = 1 / (d * Var(X)), a linear SVM, then Platt calibration."""
    train = spread_for_fit(z.where(F.col("split") == "train"))
    d = len(inputs)
    var = train.select(F.explode(F.array(*inputs)).alias("v")).agg(F.var_pop("v")).first()[0] or 1.0
    gamma = 1.0 / (d * var) if var > 0 else 1.0
    rng = np.random.default_rng(SEED)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_features, d))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n_features)
    model = {"inputs": list(inputs), "w": w.tolist(), "b": b.tolist()}
    feats = persist_for_reuse(_rff(model, train))
    svm = LinearSVC(regParam=1.0 / max(train.count(), 1), maxIter=100, tol=1e-6, featuresCol="rff").fit(feats)
    margins = svm.transform(feats).withColumn("_m", vector_to_array("rawPrediction")[1]).drop(
        "rawPrediction", "prediction")
    calib_in = VectorAssembler(inputCols=["_m"], outputCol="mf").transform(margins)
    platt = LogisticRegression(featuresCol="mf", regParam=0.0).fit(calib_in)
    feats.unpersist()
    train.unpersist()
    model.update(svm_coef=svm.coefficients.toArray().tolist(), svm_intercept=svm.intercept,
                 platt_coef=float(platt.coefficients[0]), platt_intercept=float(platt.intercept))
    return model


def _features(model: dict) -> list[Column]:
    """The random Fourier features sqrt(2/D) cos(w . x + b) as column expressions."""
    scale = math.sqrt(2.0 / len(model["b"]))
    cols = []
    for wi, bi in zip(model["w"], model["b"]):
        proj = F.lit(float(bi))
        for f, wv in zip(model["inputs"], wi):
            proj = proj + F.col(f) * F.lit(float(wv))
        cols.append(F.cos(proj) * scale)
    return cols


def _rff(model: dict, df: DataFrame) -> DataFrame:
    names = [f"_rff{i}" for i in range(len(model["b"]))]
    projected = df.select("*", *(c.alias(n) for c, n in zip(_features(model), names)))
    return VectorAssembler(inputCols=names, outputCol="rff").transform(projected).drop(*names)


def score_rbf_svm(model: dict, df: DataFrame) -> DataFrame:
    margin = F.lit(float(model["svm_intercept"]))
    for feature, c in zip(_features(model), model["svm_coef"]):
        margin = margin + feature * F.lit(float(c))
    logit = F.lit(model["platt_intercept"]) + margin * F.lit(model["platt_coef"])
    return df.withColumn("prob", 1.0 / (1.0 + F.exp(-logit)))


# --- Exact k nearest neighbours ------------------------------------------------------------

# Distances are compared after rounding to this many decimals, so distances that
# are equal in exact arithmetic tie (then the smaller id wins) despite rounding noise.
DISTANCE_DECIMALS = 9


def knn_scores(z: DataFrame, k: int = 5, inputs=("z1", "z2"), cell: float = 0.25) -> DataFrame:
    """Score and prediction of each holdout row by its k nearest train rows; NULL as in ``score_places``."""
    queries = z.where(F.col("split") == "holdout").select("id", "label", *inputs)
    found = score_places(z.where(F.col("split") == "train"), queries, k, inputs, cell)
    return queries.join(found, list(inputs), "left").select(
        "id", "label", "score", (F.col("score") > 0.5).cast("int").alias("prediction"))


def score_places(train: DataFrame, queries: DataFrame, k: int = 5, inputs=("z1", "z2"), cell: float = 0.25) -> DataFrame:
    """For each distinct point of ``queries`` the share of label 1 among the k nearest train rows (all, if fewer).

    Equal distances (compared at ``DISTANCE_DECIMALS``) go to the smaller id.  Every distinct
    point is searched once, and train rows at one point are first collapsed to their k smallest ids.
    Round r buckets points on a grid of side ``cell * 2^r``; each unresolved point probes its own and
    the eight neighbouring cells (an equi-join on cell keys) and is resolved once it has k candidates
    no farther than the side, the radius those nine cells are guaranteed to cover.  The search ends
    when the side covers all data.  Without train rows, and at NULL or NaN coordinates, the score is NULL.
    """
    a, b = inputs
    train = train.select("id", "label", a, b).where(~(F.isnan(a) | F.isnan(b)))
    places = queries.select(a, b).distinct().where(~(F.isnan(a) | F.isnan(b)))
    extent = [F.max(c) - F.min(c) for c in inputs]
    span = max((v or 0.0 for v in train.select(a, b).union(places).agg(*extent).first()), default=0.0)
    k = min(k, train.count())
    per_point = Window.partitionBy(a, b).orderBy("id")
    points = (
        train.withColumn("_r", F.row_number().over(per_point)).where(F.col("_r") <= k)
        .select(F.col("id").alias("tid"), F.col("label").alias("tlabel"),
                F.col(a).alias("ta"), F.col(b).alias("tb"))
    )
    near = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    found = places.select(a, b, F.lit(None).cast("double").alias("score")).limit(0)
    pending, side = places, cell
    while k:
        grid = points.select("*", F.floor(F.col("ta") / side).alias("cx"),
                             F.floor(F.col("tb") / side).alias("cy"))
        probes = pending.select(a, b, near.alias("_dx")).select("*", near.alias("_dy")).select(
            a, b, (F.floor(F.col(a) / side) + F.col("_dx")).alias("cx"),
            (F.floor(F.col(b) / side) + F.col("_dy")).alias("cy"))
        cand = probes.join(grid, ["cx", "cy"], "inner").withColumn(
            "_d", F.sqrt((F.col(a) - F.col("ta")) ** 2 + (F.col(b) - F.col("tb")) ** 2))
        top = cand.withColumn(
            "_rk", F.row_number().over(Window.partitionBy(a, b).orderBy(
                F.round("_d", DISTANCE_DECIMALS), "tid"))
        ).where(F.col("_rk") <= k)
        summary = top.groupBy(a, b).agg(
            F.count(F.lit(1)).alias("_c"), F.max("_d").alias("_dmax"),
            F.avg(F.col("tlabel").cast("double")).alias("score"))
        done = cut_lineage(summary.where((F.col("_c") >= k) & (F.col("_dmax") <= side)).select(a, b, "score"))
        found = found.unionByName(done)
        pending = cut_lineage(pending.join(done, [a, b], "left_anti"))
        if side > 2 * span or pending.isEmpty():
            break
        side *= 2
    return found


# --- Metrics ---------------------------------------------------------------------------

def confusion(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> Column:
    return F.struct(
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 0)).alias("fn"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 0)).alias("tn"),
    )


def safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction"
                          ) -> DataFrame:
    """Per class '1' and '0', 'macro' and 'weighted': precision, recall, F1, support, accuracy."""
    c = pred.agg(confusion(pred, label, prediction).alias("c")).select("c.*")
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    acc = safe_div(F.col("tp") + F.col("tn"), total)

    def cls(tp, fp, fn, support):
        p, r = safe_div(tp, tp + fp), safe_div(tp, tp + fn)
        return p, r, safe_div(2 * p * r, p + r), support

    p1, r1, f1, s1 = cls(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tp") + F.col("fn"))
    p0, r0, f0, s0 = cls(F.col("tn"), F.col("fn"), F.col("fp"), F.col("tn") + F.col("fp"))
    def row(scope, p, r, f, support):
        return F.struct(F.lit(scope).alias("scope"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), support.cast("bigint").alias("support"))

    rows = F.array(
        row("1", p1, r1, f1, s1),
        row("0", p0, r0, f0, s0),
        row("macro", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted", safe_div(p0 * s0 + p1 * s1, total), safe_div(r0 * s0 + r1 * s1, total),
            safe_div(f0 * s0 + f1 * s1, total), total),
    )
    return c.select(F.inline(rows), acc.alias("accuracy")).select(
        "scope", "precision", "recall", "f1", F.col("support").cast("bigint"), "accuracy")


def roc_points(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC points per distinct score (descending) and the tie-aware area under them."""
    per_score = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    totals = per_score.agg(F.struct(F.sum("pos").alias("p"), F.sum("neg").alias("n"))).scalar()
    cum = running_totals(per_score, [], [F.col("threshold").desc()], ["pos", "neg"])
    tpr = F.try_divide(F.col("cum_pos").cast("double"), totals["p"])
    fpr = F.try_divide(F.col("cum_neg").cast("double"), totals["n"])
    area = F.try_divide(F.col("neg") * (2 * F.col("cum_pos") - F.col("pos")) / 2.0,
                        totals["p"] * totals["n"])
    pts = cum.select("threshold", fpr.alias("fpr"), tpr.alias("tpr"), area.alias("_area"))
    auc = pts.agg(F.sum("_area")).scalar()
    has_both = (totals["p"] > 0) & (totals["n"] > 0)
    return pts.select("threshold", "fpr", "tpr", F.when(has_both, auc).alias("auc"))


def auc_of(scored: DataFrame, score: str = "prob", label: str = "label") -> Column:
    """Scalar AUC (ties count half) of a scored table, as a scalar subquery."""
    return roc_points(scored, score, label).agg(F.max("auc")).scalar()
