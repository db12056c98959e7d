"""Keep daily reply and refusal counts per model current while replies arrive.

The counts live in the stream's checkpointed state, one row per model and day, so a reply counts on its
own day however late it comes.  Every batch writes the whole small table under its own number: a batch
that is repeated after a restart writes the same table again, and readers take the newest one.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import generation
from tessera.session import new_work_folder
from tessera.sources.tables import simple_schema, table_path

REPLY_SCHEMA = simple_schema("model string, prompt string, raw_response string, created_at timestamp")


def daily_refusals(replies: DataFrame) -> DataFrame:
    """``model, day, n_replies, n_refusals, refusal_rate`` of a table or stream of replies; days are in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    flagged = generation.with_completions(replies).select("model", day.alias("day"), generation.is_refusal("completion").alias("refusal"))
    counts = flagged.groupBy("model", "day").agg(F.count("*").alias("n_replies"), F.count_if("refusal").alias("n_refusals"))
    return counts.withColumn("refusal_rate", F.col("n_refusals") / F.col("n_replies"))


def start_monitor(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 100,
                  available_now: bool = True):
    """Start to follow the Parquet file or folder ``source``; returns the running query."""
    # As a pattern the path may be a single file, which a stream does not accept otherwise.
    stream = spark.readStream.schema(REPLY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(f"{source[:-1]}[{source[-1]}]")

    def write_table(table: DataFrame, batch: int) -> None:
        # A shuffle, as coalesce would read the state of all partitions in one task.
        table.repartition(1).write.mode("overwrite").parquet(posixpath.join(target, f"batch={batch}"))

    writer = daily_refusals(stream).writeStream.outputMode("complete").foreachBatch(write_table).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_refusals(spark: SparkSession, target: str) -> DataFrame:
    """The newest counts written under ``target``."""
    tables = spark.read.parquet(target)
    newest = tables.agg(F.max("batch")).first()[0]
    return tables.where(F.col("batch") == newest).drop("batch")


def refusal_monitor(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Consume the logged replies as a stream and return their daily counts per model."""
    root = output or new_work_folder(spark, "refusal-monitor")
    target = posixpath.join(root, "table")
    start_monitor(spark, table_path(folder, "replies"), target, posixpath.join(root, "checkpoint")).awaitTermination()
    return current_refusals(spark, target)
