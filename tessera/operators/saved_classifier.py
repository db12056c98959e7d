"""Classifiers that are saved with all they need to score raw feature values."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel, LogisticRegressionModel, RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import classify

Z = ("z1", "z2")


@dataclass(frozen=True)
class _Kind:
    """How one kind of classifier is fitted and scored; ``inputs`` are raw or scaled features."""

    fit: Callable[[DataFrame], object]
    score: Callable[[object, DataFrame], DataFrame]
    inputs: tuple[str, str]
    #: The class that loads the model; None for models kept in the settings or as a table.
    stored_as: type | None
    parameters: dict


def _neighbour_scores(train: DataFrame, df: DataFrame) -> DataFrame:
    found = classify.score_places(train, df).withColumnRenamed("score", "prob")
    return df.join(found, list(Z), "left")


KINDS = {
    "logistic_regression": _Kind(classify.fit_logistic, lambda m, df: classify.score_model(m, df, Z), Z, LogisticRegressionModel,
                                 {"C": 1.0, "penalty": "l2"}),
    "decision_tree": _Kind(classify.fit_tree, classify.score_model, classify.FEATURES, DecisionTreeClassificationModel,
                           {"max_depth": 4, "seed": classify.SEED}),
    "random_forest": _Kind(classify.fit_forest, classify.score_model, classify.FEATURES, RandomForestClassificationModel,
                           {"n_trees": 50, "seed": classify.SEED}),
    "knn_classify": _Kind(lambda z: z.where(F.col("split") == "train").select("id", "label", *Z), _neighbour_scores, Z, None,
                          {"n_neighbors": 5}),
    "rbf_svm": _Kind(classify.fit_rbf_svm, classify.score_rbf_svm, Z, None, {"kernel": "rbf", "features": 64}),
    "linear_discriminant": _Kind(classify.fit_lda, classify.score_lda, classify.FEATURES, None, {"priors": "class shares"}),
}


@dataclass
class Classifier:
    """A fitted classifier: its kind, the scaling of its features, and the model itself."""

    name: str
    scaling: dict[str, list[float]]
    model: object

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prob`` of label 1 for rows with raw ``x1`` and ``x2``; NULL where one of them is."""
        kind = KINDS[self.name]
        whole = F.col("x1").isNotNull() & F.col("x2").isNotNull()
        # Models reject NULL, so such rows are scored as 0 and their result is dropped.
        filled = df.select("*", F.struct("x1", "x2").alias("_raw"), whole.alias("_whole")).withColumns(
            {f: F.coalesce(f, F.lit(0.0)) for f in classify.FEATURES})
        scored = kind.score(self.model, classify.scale(filled, self.scaling))
        return scored.select(*(F.col(f"_raw.{c}").alias(c) if c in classify.FEATURES else F.col(c) for c in df.columns),
                             F.when(F.col("_whole"), F.col("prob")).alias("prob"))

    def save(self, root: str, spark: SparkSession) -> None:
        """Write the classifier to the new folder ``root``."""
        settings = {"name": self.name, "scaling": self.scaling}
        if KINDS[self.name].stored_as:
            self.model.write().save(posixpath.join(root, "model"))
        elif isinstance(self.model, DataFrame):
            self.model.write.parquet(posixpath.join(root, "model"))
        else:
            settings["model"] = self.model
        spark.createDataFrame([(json.dumps(settings),)], "settings string").coalesce(1).write.text(posixpath.join(root, "settings"))


def fit_classifier(name: str, split: DataFrame) -> Classifier:
    """Fit one of ``KINDS`` on the train rows of ``split`` (``id, label, x1, x2, split``)."""
    scaling = classify.fit_scaling(split)
    return Classifier(name, scaling, KINDS[name].fit(classify.scale(split, scaling)))


def load_classifier(spark: SparkSession, root: str) -> Classifier:
    settings = json.loads(spark.read.text(posixpath.join(root, "settings")).first()[0])
    name, path = settings["name"], posixpath.join(root, "model")
    if KINDS[name].stored_as:
        model = KINDS[name].stored_as.load(path)
    else:
        model = settings.get("model") or spark.read.parquet(path)
    return Classifier(name, settings["scaling"], model)
