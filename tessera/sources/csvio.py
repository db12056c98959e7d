"""CSV export and typed CSV loading that round-trip prose exactly.

Export writes a header, quotes with '"' doubled inside values, keeps edge
white space, writes NULL as an empty field and '' as a quoted empty field.
The matching reader uses the same settings plus multi-line records, so
newlines, CR, tabs, quotes, separators and non-ASCII text survive.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType


_EMPTY_MARK = "\u0000empty\u0000"


def _options(sep: str, encoding: str) -> dict[str, str]:
    return {
        "header": "true", "sep": sep, "encoding": encoding, "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "nullValue": "", "emptyValue": '""', "multiLine": "true", "lineSep": "\n",
    }


def export_csv(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8") -> str:
    """Write ``df`` as a new CSV folder (one part per partition, header in each)."""
    df.write.options(**_options(sep, encoding)).csv(path)
    return path


def read_csv_strings(spark: SparkSession, path: str, columns: list[str], sep: str = ",",
                     encoding: str = "UTF-8") -> DataFrame:
    """Read an exported CSV folder back with every column as a string."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    opts = _options(sep, encoding)
    # A quoted empty field ("") is an empty string and an unquoted one is NULL;
    # the parser reports the first as this marker so the two stay apart.
    opts["emptyValue"] = _EMPTY_MARK
    raw = spark.read.schema(schema).options(**opts).csv(path)
    return raw.select(*(F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                        for c in columns))


def export_table(spark: SparkSession, source: str, target: str, sep: str = ",",
                 encoding: str = "UTF-8", recursive: bool = False) -> DataFrame:
    """Export the Parquet file or folder at ``source``; an empty or missing input is an error.

    With ``recursive`` every Parquet file below ``source`` is included.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    df = reader.parquet(source)
    if df.isEmpty():
        raise ValueError(f"input table {source} is empty")
    export_csv(df, target, sep, encoding)
    return df


def _exact(name: str, kind: DataType) -> tuple[Column, Column]:
    """The text column ``name`` as ``kind``, and whether the value survives that unchanged."""
    value = F.col(name).try_cast(kind)
    kept = F.col(name).isNull() | value.isNotNull()
    if isinstance(kind, DecimalType):  # a cast rounds what does not fit the scale
        whole = kind.precision - kind.scale
        kept &= value.eqNullSafe(F.col(name).try_cast(DecimalType(38, 38 - whole)))
    return value, kept


def load_typed_csv(spark: SparkSession, path: str, schema: StructType, staging: str,
                   sep: str = ",", encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): lines that parse to ``schema`` in file order, and the lines that do not.

    A header that names other columns, or in another order, is an error.  A line goes to ``rejects`` if
    it has too few or too many fields or a value that its column's type cannot hold exactly; no
    value is rounded or becomes NULL.  Files are ordered by name.  The parse is written once to
    ``staging`` (a new Parquet folder) and both outputs read that copy.
    """
    corrupt, order = "_malformed", ["_file", "_block", "_line"]
    names = [f.name for f in schema.fields]
    text = StructType([StructField(n, StringType()) for n in [*names, corrupt]])
    raw = (spark.read.schema(text)
           .options(header="true", sep=sep, encoding=encoding, mode="PERMISSIVE", enforceSchema="false",
                    columnNameOfCorruptRecord=corrupt, nullValue="")
           .csv(path))
    # Ids ascend within a block of a file, and blocks are ordered by their start.
    raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
               F.monotonically_increasing_id().alias("_line")).write.parquet(staging)
    parsed = spark.read.parquet(staging)
    typed = {f.name: _exact(f.name, f.dataType) for f in schema.fields}
    good = reduce(and_, (kept for _, kept in typed.values()), F.col(corrupt).isNull())
    values = [value.alias(n) for n, (value, _) in typed.items()]
    line = F.coalesce(corrupt, F.to_csv(F.struct(*names), {"sep": sep, "nullValue": ""}))
    return (parsed.where(good).orderBy(*order).select(*values),
            parsed.where(~good).orderBy(*order).select(line.alias("line"), *values))
