"""Declared schemas of the archive's source tables and their readers.

Reading with a declared schema skips inference, fixes column types across files, and
lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOLDER_LISTING = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("crawl_id", T.IntegerType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("is_folder", T.BooleanType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("listed_at", T.TimestampType()),
])

EXTRACTIONS = T.StructType([
    T.StructField("extraction_id", T.LongType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("page_count", T.IntegerType()),
    T.StructField("extracted_at", T.TimestampType()),
])

TRANSLATIONS = T.StructType([
    T.StructField("translation_id", T.LongType()),
    T.StructField("source_sha256", T.StringType()),
    T.StructField("source_lang", T.StringType()),
    T.StructField("translated_text", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("translated_at", T.TimestampType()),
])

RECORD_LABELS = T.StructType([
    T.StructField("sheet_row", T.LongType()),
    T.StructField("document_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("category1", T.StringType()),
    T.StructField("category2", T.StringType()),
    T.StructField("category3", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("entered_by", T.StringType()),
])

PREDICT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("submitted_by", T.StringType()),
    T.StructField("file_list", T.StringType()),
])

DOCUMENT_FILES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

CATEGORY_CODES = T.StructType([
    T.StructField("code_id", T.IntegerType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("retired", T.BooleanType()),
])

TERM_VECTORS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

LEMMA_LEXICON = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("pos", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "folder_listing": FOLDER_LISTING,
    "extractions": EXTRACTIONS,
    "translations": TRANSLATIONS,
    "record_labels": RECORD_LABELS,
    "predict_requests": PREDICT_REQUESTS,
    "document_files": DOCUMENT_FILES,
    "category_codes": CATEGORY_CODES,
    "term_vectors": TERM_VECTORS,
    "lemma_lexicon": LEMMA_LEXICON,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table of ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Archive:
    """The source tables of one archive folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def folder_listing(self) -> DataFrame:
        return self.table("folder_listing")

    @property
    def extractions(self) -> DataFrame:
        return self.table("extractions")

    @property
    def translations(self) -> DataFrame:
        return self.table("translations")

    @property
    def record_labels(self) -> DataFrame:
        return self.table("record_labels")

    @property
    def predict_requests(self) -> DataFrame:
        return self.table("predict_requests")

    @property
    def category_codes(self) -> DataFrame:
        return self.table("category_codes")

    @property
    def term_vectors(self) -> DataFrame:
        return self.table("term_vectors")

    @property
    def lemma_lexicon(self) -> DataFrame:
        return self.table("lemma_lexicon")
