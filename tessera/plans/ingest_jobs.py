"""Ingest jobs: raw dumps -> checked, deduplicated Parquet snapshots -> catalog
tables, plus constraint reports, column conformance and CSV round trips."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import quality
from tessera.operators.ratings import ITEM, RATING, TS, USER, latest_per_pair, quarantine_reason
from tessera.session import new_work_folder
from tessera.sources import catalog, csvio
from tessera.sources.snapshots import write_snapshot
from tessera.sources.tables import read_table, simple_schema, table_path

MOVIES_SCHEMA = simple_schema("movieId bigint, title string, genres string")
RATINGS_SOURCE_SCHEMA = simple_schema(
    "userId bigint, movieId bigint, rating decimal(2,1), timestamp bigint")
RATINGS_SNAPSHOT_SCHEMA = simple_schema(
    "userId bigint, movieId bigint, rating double, timestamp bigint")
INSTRUCTIONS_SCHEMA = simple_schema(
    "instruction string, input string, output string, text string")
SPELLS_SCHEMA = simple_schema(
    "id bigint, description string, image_url string, mana_cost int, name string, "
    "sound_url string, animation_url string, play_effect_url string, damage int")

COUNT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"


def read_declared(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """Read a dump with its declared columns: exact names, else names ignoring case."""
    raw = read_table(spark, folder, name)
    spec = [(f.name, (f.name,), f.dataType.simpleString()) for f in schema.fields]
    return quality.conform_columns(raw, spec)


def _counts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def publish(spark: SparkSession, df: DataFrame, root: str, database: str, table: str,
            declared: StructType) -> str:
    """Write a new snapshot of ``table`` and let its catalog table show that one; returns the snapshot's folder."""
    version = write_snapshot(df, posixpath.join(root, table))
    catalog.register_table(spark, database, table, version,
                           database_location=posixpath.join(root, f"{database}.db"),
                           declared=declared)
    return version


def film_ratings_ingest(spark: SparkSession, folder: str, output: str | None = None,
                        database: str = "films") -> DataFrame:
    """Snapshot the film catalog and the valid, deduplicated ratings; quarantine the rest."""
    root = output or new_work_folder(spark, "film-ratings-ingest")
    movies = read_declared(spark, folder, "movies", MOVIES_SCHEMA)
    ratings = read_declared(spark, folder, "ratings", RATINGS_SOURCE_SCHEMA)
    known = movies.select(ITEM).distinct().withColumn("_known", F.lit(True))
    tagged = ratings.join(known, ITEM, "left").withColumn(
        "reason", quarantine_reason(F.col("_known").isNotNull())).drop("_known")
    quarantine = tagged.where(F.col("reason").isNotNull()).select(USER, ITEM, RATING, TS, "reason")
    valid = tagged.where(F.col("reason").isNull()).select(
        USER, ITEM, F.col(RATING).cast("double").alias(RATING), TS)
    snapshot = latest_per_pair(valid).select(USER, ITEM, RATING, TS)
    q_version = write_snapshot(quarantine, posixpath.join(root, "quarantine", "ratings"))
    m_version = publish(spark, movies, root, database, "movies", MOVIES_SCHEMA)
    r_version = publish(spark, snapshot, root, database, "ratings", RATINGS_SNAPSHOT_SCHEMA)
    n_movies = spark.read.parquet(m_version).count()
    rows = [
        ("movies", movies.count(), n_movies, 0),
        ("ratings", ratings.count(), spark.read.parquet(r_version).count(),
         spark.read.parquet(q_version).count()),
    ]
    return _counts(spark, rows)


def instruction_corpus_ingest(spark: SparkSession, folder: str, output: str | None = None,
                              database: str = "corpus") -> DataFrame:
    """Snapshot the corpus: NULL input becomes '', rows with other NULLs are quarantined."""
    root = output or new_work_folder(spark, "instruction-ingest")
    raw = read_declared(spark, folder, "instructions", INSTRUCTIONS_SCHEMA)
    filled = raw.withColumn("input", F.coalesce(F.col("input"), F.lit("")))
    broken = F.col("instruction").isNull() | F.col("output").isNull() | F.col("text").isNull()
    quarantine = filled.where(broken)
    good = filled.where(~broken)
    q_version = write_snapshot(quarantine, posixpath.join(root, "quarantine", "instructions"))
    version = publish(spark, good, root, database, "instructions", INSTRUCTIONS_SCHEMA)
    return _counts(spark, [("instructions", raw.count(), spark.read.parquet(version).count(),
                            spark.read.parquet(q_version).count())])


def spell_table_ingest(spark: SparkSession, folder: str, output: str | None = None,
                       database: str = "spells") -> DataFrame:
    """Snapshot the spell cards with re-delivered identical copies written once."""
    root = output or new_work_folder(spark, "spell-ingest")
    raw = read_declared(spark, folder, "spells", SPELLS_SCHEMA)
    version = publish(spark, raw.distinct(), root, database, "spells", SPELLS_SCHEMA)
    return _counts(spark, [("spells", raw.count(), spark.read.parquet(version).count(), 0)])


def register_catalog_table(spark: SparkSession, folder: str, database: str = "raw",
                           table: str = "ratings", output: str | None = None) -> DataFrame:
    """Register the ratings file as an external table and describe its columns."""
    root = output or new_work_folder(spark, "catalog")
    return catalog.register_table(spark, database, table, table_path(folder, "ratings"),
                                  database_location=posixpath.join(root, f"{database}.db"))


def csv_export(spark: SparkSession, folder: str, output: str | None = None, sep: str = ",",
               encoding: str = "UTF-8", tables=("instructions", "movies")) -> DataFrame:
    """Export tables to CSV folders and read them back as JSON rows of strings."""
    root = output or new_work_folder(spark, "csv-export")
    out = None
    for name in tables:
        target = posixpath.join(root, name)
        source = csvio.export_table(spark, table_path(folder, name), target, sep, encoding)
        back = csvio.read_csv_strings(spark, target, source.columns, sep, encoding)
        rows = back.select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*source.columns), {"ignoreNullFields": "false"}).alias("row_json"))
        out = rows if out is None else out.unionByName(rows)
    return out


def rating_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations and share of each ratings source rule."""
    ratings = read_table(spark, folder, "ratings", [USER, ITEM, RATING, TS])
    movies = read_table(spark, folder, "movies", [ITEM])
    return quality.rating_constraint_report(ratings, movies)


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings table conformed to (user_id, item_id, rating, ts)."""
    return quality.conform_columns(read_table(spark, folder, "ratings"), quality.RATINGS_SPEC)


def row_json_of(df: DataFrame) -> DataFrame:
    """Source rows as the same JSON-of-strings form ``csv_export`` reads back."""
    return df.select(F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in df.columns)),
                               {"ignoreNullFields": "false"}).alias("row_json"))


RATING_CONSTRAINT_REPORT_SQL = """
WITH t AS (SELECT COUNT(*) AS n FROM ratings),
v AS (
  SELECT 'rating_not_null' AS rule, COUNT(*) FILTER (WHERE rating IS NULL) AS violations FROM ratings
  UNION ALL SELECT 'rating_range', COUNT(*) FILTER (WHERE rating IS NOT NULL AND (rating < 0.5 OR rating > 5.0)) FROM ratings
  UNION ALL SELECT 'movie_exists', COUNT(*) FILTER (WHERE movieId NOT IN (SELECT movieId FROM movies)) FROM ratings
  UNION ALL SELECT 'key_unique', (SELECT n FROM t) - (SELECT COUNT(*) FROM (SELECT DISTINCT userId, movieId FROM ratings))
  UNION ALL SELECT 'exact_repeat', (SELECT n FROM t) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ratings))
)
SELECT rule, CAST(violations AS BIGINT) AS violations,
       COALESCE(violations / NULLIF((SELECT n FROM t), 0), 0) AS share FROM v"""

CONFORM_COLUMNS_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id, CAST(movieId AS BIGINT) AS item_id,
       CAST(rating AS DOUBLE) AS rating, CAST("timestamp" AS BIGINT) AS ts FROM ratings"""

REGISTER_CATALOG_TABLE_SQL = """
SELECT * FROM (VALUES (1, 'userId', 'bigint'), (2, 'movieId', 'bigint'),
                      (3, 'rating', 'decimal(2,1)'), (4, 'timestamp', 'bigint'))
  t(position, col_name, data_type)"""


FILM_RATINGS_INGEST_SQL = """
WITH known AS (SELECT DISTINCT movieId FROM movies),
valid AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0
    AND movieId IN (SELECT movieId FROM known)
)
SELECT 'movies' AS table_name, (SELECT COUNT(*) FROM movies) AS rows_read,
       (SELECT COUNT(*) FROM movies) AS rows_written, CAST(0 AS BIGINT) AS rows_quarantined
UNION ALL
SELECT 'ratings', (SELECT COUNT(*) FROM ratings),
       (SELECT COUNT(*) FROM (SELECT DISTINCT userId, movieId FROM valid)),
       (SELECT COUNT(*) FROM ratings) - (SELECT COUNT(*) FROM valid)"""

INSTRUCTION_CORPUS_INGEST_SQL = """
SELECT 'instructions' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE instruction IS NOT NULL AND output IS NOT NULL AND text IS NOT NULL)
         AS rows_written,
       COUNT(*) FILTER (WHERE instruction IS NULL OR output IS NULL OR text IS NULL) AS rows_quarantined
FROM instructions"""

SPELL_TABLE_INGEST_SQL = """
SELECT 'spells' AS table_name, (SELECT COUNT(*) FROM spells) AS rows_read,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM spells)) AS rows_written,
       CAST(0 AS BIGINT) AS rows_quarantined"""
