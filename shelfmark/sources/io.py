"""Writing and reading the document table as Parquet and as CSV.

CSV cannot hold arrays, so array columns are stored as JSON array text and parsed back.
Quotes are doubled (RFC 4180), every value is quoted, and white space is never trimmed,
so text with quotes, commas, carriage returns and line breaks survives a round trip.  A
null is written as the single character U+0000, so that an empty string and a null stay
apart (Spark's reader would otherwise read both as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How a null is spelled in the CSV files.
NULL_MARK = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
    "lineSep": "\n",
}


def _array_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header; nested columns become JSON text."""
    nested = set(_array_columns(df.schema))
    out = df.select(*[F.to_json(c).alias(c) if c in nested else F.col(c) for c in df.columns])
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back into ``schema``, parsing JSON columns."""
    nested = _array_columns(schema)
    text_schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in nested else f.dataType)
                                for f in schema.fields])
    raw = spark.read.options(**CSV_OPTIONS).schema(text_schema).csv(path)
    return raw.select(*[F.from_json(F.col(f.name), f.dataType).alias(f.name) if f.name in nested else F.col(f.name)
                        for f in schema.fields])


def write_dataset(df: DataFrame, parquet_path: str, csv_path: str) -> DataFrame:
    """Overwrite a Parquet folder and a CSV folder with ``df``; return the rows read back from CSV.

    Overwriting replaces earlier output, so running twice leaves one copy of the data.
    """
    df.write.mode("overwrite").parquet(parquet_path)
    stored = df.sparkSession.read.parquet(parquet_path)
    write_csv(stored, csv_path)
    return read_csv(df.sparkSession, csv_path, stored.schema)
