"""External catalog tables over Parquet locations.

Tables are created with ``USING PARQUET LOCATION`` so dropping one keeps its
files, and their columns come from the files rather than hand-written DDL.
A declared schema is checked against the files before registration, because
reading a DECIMAL column through a DOUBLE schema silently rescales values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """The files at a location do not hold the declared columns and types."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def check_schema(spark: SparkSession, location: str, declared: StructType) -> None:
    actual = spark.read.parquet(location).schema
    want = [(f.name.lower(), f.dataType.simpleString()) for f in declared.fields]
    got = [(f.name.lower(), f.dataType.simpleString()) for f in actual.fields]
    if want != got:
        raise SchemaMismatch(f"declared {want} but files at {location} hold {got}")


def register_table(spark: SparkSession, database: str, table: str, location: str,
                   database_location: str | None = None,
                   declared: StructType | None = None) -> DataFrame:
    """(Re)create ``database.table`` over ``location``; return its description.

    The database is created when missing (at ``database_location`` if given).
    An existing table of that name is dropped first; its files stay.
    """
    if declared is not None:
        check_schema(spark, location, declared)
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")
    name = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING PARQUET LOCATION '{location}'")
    return describe_table(spark, database, table)


def describe_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """position (1-based), col_name and data_type of each column, in table order."""
    fields = spark.table(f"{_quote(database)}.{_quote(table)}").schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")
