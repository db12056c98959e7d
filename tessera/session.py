"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write artifacts or cut lineage need a folder every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; we read it from the
session and only fall back to a private temporary folder when Spark runs in
local mode and nothing is configured.
"""

from __future__ import annotations

import math
import posixpath
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job artifacts."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` and MLlib checkpointing have a target."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return posixpath.join(shared_folder(spark), "tessera", f"{label}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably (survives executor loss) and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def persist_for_reuse(df: DataFrame) -> DataFrame:
    """Keep ``df`` for repeated passes (iterative fits); spills rather than fails."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread_for_fit(df: DataFrame, rows_per_partition: int = 50_000) -> DataFrame:
    """Persist a training table in partitions sized for iterative fits.

    Each pass of an iterative fit launches one task per partition, so a small
    table fits fastest in few partitions and a large one needs many.  The
    table is counted and round-robin repartitioned to about
    ``rows_per_partition`` rows per partition (one shuffle of the training
    rows), then persisted for the passes.
    """
    rows = df.count()
    return persist_for_reuse(df.repartition(max(1, math.ceil(rows / rows_per_partition))))
