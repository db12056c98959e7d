"""Experiment-run leaderboards and best-run selection.

A metric's value for a run is its line with the greatest step, then the latest
logging time, then the greatest value.  Positions within an experiment are
numbered with the balanced ``positions_within`` because one experiment usually
holds most runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sequence import positions_within

COMPARED_METRICS = ("test_f1", "test_roc_auc", "accuracy_real", "holdout_f1")
SELECTION_ORDER = ("test_f1", "test_roc_auc", "accuracy_real")


def latest_metric_values(run_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(run_id, key, value): the value at the greatest step, then latest time, then greatest."""
    best = F.max(F.struct("step", "logged_at", "value")).alias("_b")
    return (
        run_metrics.where(F.col("key").isin(*keys))
        .groupBy("run_id", "key").agg(best)
        .select("run_id", "key", F.col("_b.value").alias("value"))
    )


def metric_columns(run_metrics: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """``run_id`` and a column with the latest value of each metric."""
    return latest_metric_values(run_metrics, metrics).groupBy("run_id").agg(*(
        F.first(F.when(F.col("key") == m, F.col("value")), ignorenulls=True).alias(m) for m in metrics))


def run_leaderboard(runs: DataFrame, run_metrics: DataFrame,
                    metrics: Sequence[str] = COMPARED_METRICS) -> DataFrame:
    finished = runs.where(F.col("status") == "FINISHED").select(
        "run_id", "experiment", "run_name", "start_time", "classifier")
    positioned = positions_within(finished, ["experiment"],
                                  [F.col("start_time").desc(), F.col("run_id").asc()], "position")
    return positioned.join(metric_columns(run_metrics, metrics), "run_id", "left").select(
        "experiment", F.col("position").cast("int").alias("position"), "run_id", "run_name",
        F.coalesce(F.col("classifier"), F.col("run_name")).alias("classifier"),
        "start_time", *metrics)


def _usable(c):
    return c.isNotNull() & ~F.isnan(c)


def best_runs(board: DataFrame, order: Sequence[str] = SELECTION_ORDER) -> DataFrame:
    """Per experiment, the best run by the first metric that any of its runs has.

    Later metrics never break ties; ties go to the newest run, then the smaller id.
    """
    long = board.select(
        "experiment", "run_id", "classifier", "start_time",
        F.inline(F.array(*(F.struct(F.lit(i).alias("priority"), F.lit(m).alias("metric"),
                                    F.col(m).alias("value")) for i, m in enumerate(order)))),
    ).where(_usable(F.col("value")))
    first = long.groupBy("experiment").agg(F.min("priority").alias("priority"))
    chosen = long.join(first, ["experiment", "priority"], "left_semi")
    w = Window.partitionBy("experiment").orderBy(
        F.col("value").desc(), F.col("start_time").desc(), F.col("run_id").asc())
    return chosen.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "experiment", "run_id", "classifier", "metric", "value")


def experiments_without_choice(board: DataFrame, runs: DataFrame,
                               order: Sequence[str] = SELECTION_ORDER) -> DataFrame:
    """Experiments with no finished run or no usable metric, with the reason."""
    usable = board.where(F.greatest(*(_usable(F.col(m)).cast("int") for m in order)) == 1)
    finished = board.select("experiment").distinct()
    all_exp = runs.select("experiment").distinct()
    no_finished = all_exp.join(finished, "experiment", "left_anti").select(
        "experiment", F.lit("no finished run").alias("error"))
    no_metric = finished.join(usable.select("experiment"), "experiment", "left_anti").select(
        "experiment", F.lit("no usable metric").alias("error"))
    return no_finished.unionByName(no_metric)
