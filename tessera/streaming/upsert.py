"""Keep a deduplicated ratings table current from a stream of arriving rows.

The stream is the ratings dump folder read file by file.  Rows are validated
(rating present and in range, film in the static catalog); invalid rows go to
a quarantine folder.  Each micro-batch writes the best (timestamp, rating) of
its keys to a folder named by the batch id, overwriting on replay, so a restart
from the checkpoint neither loses nor repeats a change.  The current table is the
best change per key, so arrival order never matters and the stream itself needs
no memory of earlier keys.

``compact`` folds the change sets into a new base version named by the last
batch it covers; readers take the newest base plus the later change sets, so
the table reads the same before and after a compaction.  Run it between
triggers (for example after an ``availableNow`` run), not while a batch is
being written.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ratings import ITEM, RATING, TS, USER, latest_per_pair, quarantine_reason
from tessera.session import new_work_folder
from tessera.sources.tables import read_table, simple_schema, table_path

RATINGS_STREAM_SCHEMA = simple_schema(
    "userId bigint, movieId bigint, rating decimal(2,1), timestamp bigint")


def start_upsert(spark: SparkSession, source: str, movies: DataFrame, target: str,
                 checkpoint: str, files_per_batch: int = 100, available_now: bool = True):
    """Start the streaming upsert of ``source`` into ``target``; returns the query."""
    reader = spark.readStream.schema(RATINGS_STREAM_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch)
    files = spark.read.parquet(source).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(posixpath.basename(source.rstrip("/"))):
        # A single-file dump: stream its folder, restricted to that file name.
        reader = reader.option("pathGlobFilter", posixpath.basename(source.rstrip("/")))
        source = posixpath.dirname(source.rstrip("/"))
    stream = reader.parquet(source)
    known = movies.select(ITEM).distinct().withColumn("_known", F.lit(True))
    tagged = stream.join(known, ITEM, "left").withColumn(
        "reason", quarantine_reason(F.col("_known").isNotNull())).drop("_known")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_per_pair(batch).write.mode("overwrite").parquet(posixpath.join(target, "changes", f"batch={batch_id}"))

    valid = tagged.where(F.col("reason").isNull()).select(USER, ITEM, F.col(RATING).cast("double").alias(RATING), TS)
    writer = valid.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", posixpath.join(checkpoint, "upsert"))
    quarantine = tagged.where(F.col("reason").isNotNull()).writeStream.format("parquet").option(
        "path", posixpath.join(target, "quarantine")).option(
        "checkpointLocation", posixpath.join(checkpoint, "quarantine"))
    if available_now:
        writer, quarantine = writer.trigger(availableNow=True), quarantine.trigger(availableNow=True)
    return writer.start(), quarantine.start()


_ROW_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _newest_base(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    base = _read_or_none(spark, posixpath.join(target, "base"), _ROW_SCHEMA + ", through int")
    through = base.agg(F.max("through")).first()[0] if base is not None else None
    if through is None:
        return None, -1
    return base.where(F.col("through") == through).select(USER, ITEM, RATING, TS), through


def _changes_after(spark: SparkSession, target: str, through: int) -> DataFrame | None:
    changes = _read_or_none(spark, posixpath.join(target, "changes"), _ROW_SCHEMA + ", batch int")
    if changes is None:
        return None
    return changes.where(F.col("batch") > through).select(USER, ITEM, RATING, TS)


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The upserted table: the latest (timestamp, rating) of every key, base plus changes."""
    base, through = _newest_base(spark, target)
    changes = _changes_after(spark, target, through)
    parts = [p for p in (base, changes) if p is not None]
    if not parts:
        return spark.createDataFrame([], _ROW_SCHEMA)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_per_pair(rows)


def compact(spark: SparkSession, target: str) -> int | None:
    """Write the current table as a new base version; returns the last batch it covers."""
    _, through = _newest_base(spark, target)
    changes = _read_or_none(spark, posixpath.join(target, "changes"), _ROW_SCHEMA + ", batch int")
    last = changes.agg(F.max("batch")).first()[0] if changes is not None else None
    if last is None or last <= through:
        return None
    base, _ = _newest_base(spark, target)
    newer = changes.where((F.col("batch") > through) & (F.col("batch") <= last)).select(
        USER, ITEM, RATING, TS)
    rows = newer if base is None else base.unionByName(newer)
    latest_per_pair(rows).write.mode("overwrite").parquet(
        posixpath.join(target, "base", f"through={last}"))
    return last


def ratings_incremental_upsert(spark: SparkSession, folder: str, output: str | None = None
                               ) -> DataFrame:
    """Consume the whole ratings dump as a stream and return the upserted table."""
    root = output or new_work_folder(spark, "ratings-upsert")
    movies = read_table(spark, folder, "movies", [ITEM])
    queries = start_upsert(spark, table_path(folder, "ratings"), movies,
                           posixpath.join(root, "table"), posixpath.join(root, "checkpoints"))
    for q in queries:
        q.awaitTermination()
    compact(spark, posixpath.join(root, "table"))
    return current_table(spark, posixpath.join(root, "table"))


RATINGS_INCREMENTAL_UPSERT_SQL = """
SELECT userId, movieId, rating, "timestamp" FROM (
  SELECT userId, movieId, CAST(rating AS DOUBLE) AS rating, "timestamp",
         row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, rating DESC) AS rn
  FROM ratings
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0
    AND movieId IN (SELECT movieId FROM movies)
) WHERE rn = 1"""
