"""Locate and read the Parquet tables of a data set folder.

A data set folder holds one ``<name>.parquet`` file or folder per table.
Readers only name the columns they need so the scan prunes the rest.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` of ``folder``; with ``columns`` only those are scanned."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def simple_schema(ddl: str):
    """A flat StructType from 'name type, ...' without needing a running session.

    Supports the scalar types the tables use: bigint, int, double, string,
    boolean, timestamp and decimal(p,s).
    """
    simple = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
              "string": T.StringType(), "boolean": T.BooleanType(),
              "timestamp": T.TimestampType()}
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, dtype = part.strip().split(None, 1)
        dtype = dtype.strip().lower()
        dec = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", dtype)
        fields.append(T.StructField(name, T.DecimalType(int(dec[1]), int(dec[2])) if dec
                                    else simple[dtype]))
    return T.StructType(fields)
