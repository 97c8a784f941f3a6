"""Headered CSV files of raw or prepared transactions.

Prepared files written by spreadsheet-style tools hold every number as a
float, so labels and ids appear as ``1.0``; reading them straight into an
integer schema would silently give NULL.  The reader therefore declares
label and id as doubles, casts them to integers afterwards, fails on any
malformed line, and addresses columns by name, whatever their order in the
file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebird.sources.tables import CARD_TXN_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
INTEGER_AS_DOUBLE = {"label", "id"}


def _file_types(schema: T.StructType) -> dict[str, T.DataType]:
    out = {}
    for f in schema.fields:
        out[f.name] = T.DoubleType() if f.name in INTEGER_AS_DOUBLE else f.dataType
    out["id"] = T.DoubleType()
    return out


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line (reads only the first line of the files)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def read_transactions(spark: SparkSession, path: str, schema: T.StructType = CARD_TXN_SCHEMA) -> DataFrame:
    """Read a headered transaction CSV with a declared schema, by column name.

    Every column of ``schema`` must be present; an ``id`` column, as in
    prepared files, is kept and cast to bigint.  Malformed lines fail the read.
    """
    names = header_columns(spark, path)
    types = _file_types(schema)
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    unknown = [n for n in names if n not in types]
    if unknown:
        raise ValueError(f"CSV at {path} has undeclared columns {unknown}")
    # Read as text: the CSV reader does not parse columns that a query leaves out, and so
    # would not notice their malformed values.
    raw = (
        spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names]))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )

    def parsed(name: str, text: Column) -> Column:
        if isinstance(types[name], T.TimestampType):
            return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
        return text.try_cast(types[name])

    # Trimmed here only: were these the very expressions selected below, the optimizer would
    # derive a constraint for every combination of them and run out of memory.
    malformed = F.array_contains(F.array(*[F.col(n).isNotNull() & parsed(n, F.trim(n)).isNull() for n in names]), True)
    error = F.raise_error(F.concat(F.lit(f"malformed line in {path}: "), F.to_json(F.struct(*names)))).cast("boolean")
    raw = raw.where(F.when(malformed, error).otherwise(F.lit(True))).select(*[parsed(n, F.col(n)).alias(n) for n in names])
    out = []
    if "id" in names:
        out.append(F.col("id").cast("bigint").alias("id"))
    for f in schema.fields:
        out.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*out)


def write_transactions(df: DataFrame, path: str, float_labels: bool = True) -> None:
    """Write transactions as headered CSV; labels and ids as ``1.0``-style floats when asked."""
    cols = []
    for c in df.columns:
        if float_labels and c in INTEGER_AS_DOUBLE:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    (
        df.select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
