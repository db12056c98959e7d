"""Parallel JDBC snapshots.

A JDBC read names no partition column by default and then runs as a single
task.  ``read_partitioned`` looks up the bounds of a numeric column first (one
small aggregate pushed to the database) and splits the scan into
``partitions`` range queries that run in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.snapshots import write_parquet


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                     properties: dict[str, str] | None = None, fetch_size: int = 10_000
                     ) -> DataFrame:
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
              .load().first())
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, fetchsize=str(fetch_size),
                                               **props)
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", column).option("lowerBound", str(lo))
            .option("upperBound", str(int(hi) + 1)).option("numPartitions", str(partitions)).load())


def ratings_snapshot(spark: SparkSession, url: str, table: str, target: str, partitions: int = 4,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Copy a ratings table to Parquet with the DECIMAL(2,1) rating cast to double.

    Returns the snapshot read back, one row per source row.
    """
    src = read_partitioned(spark, url, table, "userId", partitions, properties)
    cols = {c.lower(): c for c in src.columns}
    typed = src.select(
        F.col(cols["userid"]).cast("bigint").alias("userId"),
        F.col(cols["movieid"]).cast("bigint").alias("movieId"),
        F.col(cols["rating"]).cast("double").alias("rating"),
        F.col(cols["timestamp"]).cast("bigint").alias("timestamp"))
    write_parquet(typed, target)
    return spark.read.parquet(target)
