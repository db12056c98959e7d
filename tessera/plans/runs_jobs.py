"""Jobs over logged classifier runs: leaderboard and best-run choice."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import selection
from tessera.session import new_work_folder
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, folder: str):
    runs = read_table(spark, folder, "runs",
                      ["run_id", "experiment", "run_name", "status", "start_time", "classifier"])
    metrics = read_table(spark, folder, "run_metrics", ["run_id", "key", "value", "step", "logged_at"])
    return runs, metrics


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Finished runs per experiment, newest first, with the latest value of each metric."""
    runs, metrics = _inputs(spark, folder)
    return selection.run_leaderboard(runs, metrics)


def best_classifier_selection(spark: SparkSession, folder: str, output: str | None = None
                              ) -> DataFrame:
    """Best finished run per experiment; experiments without a choice are written
    to an ``errors`` table under ``output`` and logged."""
    runs, metrics = _inputs(spark, folder)
    board = selection.run_leaderboard(runs, metrics)
    errors = selection.experiments_without_choice(board, runs)
    target = posixpath.join(output or new_work_folder(spark, "best-run"), "errors")
    errors.write.parquet(target)
    n_errors = spark.read.parquet(target).count()
    if n_errors:
        log.error("%d experiment(s) have no usable run; see %s", n_errors, target)
    return selection.best_runs(board)


RUN_LEADERBOARD_SQL = """
WITH m AS (
  SELECT run_id, key, arg_max(value, (step, logged_at, value)) AS value FROM run_metrics
  GROUP BY run_id, key
),
w AS (
  SELECT run_id,
         MAX(value) FILTER (WHERE key = 'test_f1') AS test_f1,
         MAX(value) FILTER (WHERE key = 'test_roc_auc') AS test_roc_auc,
         MAX(value) FILTER (WHERE key = 'accuracy_real') AS accuracy_real,
         MAX(value) FILTER (WHERE key = 'holdout_f1') AS holdout_f1
  FROM m GROUP BY run_id
)
SELECT r.experiment,
       CAST(row_number() OVER (PARTITION BY r.experiment ORDER BY r.start_time DESC, r.run_id) AS INTEGER)
         AS position,
       r.run_id, r.run_name, COALESCE(r.classifier, r.run_name) AS classifier, r.start_time,
       w.test_f1, w.test_roc_auc, w.accuracy_real, w.holdout_f1
FROM runs r LEFT JOIN w ON w.run_id = r.run_id
WHERE r.status = 'FINISHED'"""

BEST_CLASSIFIER_SELECTION_SQL = "WITH board AS (" + RUN_LEADERBOARD_SQL + """),
long AS (
  SELECT experiment, run_id, classifier, start_time, 0 AS priority, 'test_f1' AS metric, test_f1 AS value FROM board
  UNION ALL SELECT experiment, run_id, classifier, start_time, 1, 'test_roc_auc', test_roc_auc FROM board
  UNION ALL SELECT experiment, run_id, classifier, start_time, 2, 'accuracy_real', accuracy_real FROM board
),
usable AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
first AS (SELECT experiment, MIN(priority) AS priority FROM usable GROUP BY experiment)
SELECT experiment, run_id, classifier, metric, value FROM (
  SELECT u.*, row_number() OVER (PARTITION BY u.experiment
                                 ORDER BY value DESC, start_time DESC, run_id) AS rk
  FROM usable u JOIN first f ON f.experiment = u.experiment AND f.priority = u.priority)
WHERE rk = 1"""
