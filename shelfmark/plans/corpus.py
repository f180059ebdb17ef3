"""Derived tables of one archive, built once and stored in the shared workspace.

The current-files table, the document table, the routed text and the token tables feed
many jobs.  Each is written once per application and state of the source files under the
session's checkpoint folder and read back from there, which cuts lineage and lets a lost executor's
work be recomputed from stored tables rather than from the raw crawls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import clean_tokens, normalize_tokens, remove_stop_words, stem_tokens, tokenize
from shelfmark.operators import documents as doc_ops
from shelfmark.operators import listing as listing_ops
from shelfmark.operators.labels import MISSING
from shelfmark.session import cached_table, source_state, workspace, write_table
from shelfmark.sources.tables import Archive

_CORPORA: dict[tuple[str, str, str], "Corpus"] = {}


class Corpus:
    """Lazily built, stored derived tables of the archive in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, replacement: str = ""):
        self.spark = spark
        self.source_dir = source_dir
        self.replacement = replacement
        self.archive = Archive(spark, source_dir)
        self.root = f"{workspace(spark, source_dir)}/{source_state(spark, source_dir)}"

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> "Corpus":
        key = (spark.sparkContext.applicationId, source_dir, source_state(spark, source_dir))
        if key not in _CORPORA:
            _CORPORA[key] = cls(spark, source_dir)
        return _CORPORA[key]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stored(self, name: str, build) -> DataFrame:
        return cached_table(self.spark, self.path(name), build)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, self.path(name))

    # Listing -----------------------------------------------------------------------------
    def current_files(self) -> DataFrame:
        return self.stored("current_files", lambda: listing_ops.latest_listing_snapshot(self.archive.folder_listing))

    def documents(self) -> DataFrame:
        """Current documents: entry_id, path, size_bytes, parent_id."""
        return doc_ops.current_documents(self.current_files())

    def folder_siblings(self) -> DataFrame:
        return self.stored("folder_siblings", lambda: doc_ops.folder_siblings(self.current_files()))

    def hierarchy_nodes(self) -> DataFrame:
        return self.stored("hierarchy_nodes", lambda: doc_ops.hierarchy_nodes(self.current_files()))

    # Text --------------------------------------------------------------------------------
    def routed_text(self) -> DataFrame:
        return self.stored("routed_text",
                           lambda: doc_ops.routed_text(self.current_files(), self.archive.extractions))

    def document_table(self) -> DataFrame:
        return self.stored("document_table", lambda: doc_ops.build_document_table(
            self.current_files(), self.archive.extractions, self.archive.translations, self.replacement))

    def tokens(self) -> DataFrame:
        """Token stages of every document's English text: tokens, normalized, cleaned, stems."""
        def build():
            d = self.document_table().select("entry_id", tokenize("translatedtext").alias("tokens"))
            d = d.withColumn("normalized", normalize_tokens("tokens"))
            d = d.withColumn("cleaned", remove_stop_words("normalized"))
            return d.withColumn("stems", stem_tokens("cleaned"))
        return self.stored("document_tokens", build)

    def text_view_tokens(self) -> DataFrame:
        """(entry_id, text_tokens): the text view's stemmed tokens of every document.

        They are read from the stored token table rather than stemmed again; a document
        without text carries the tokens of the fill value, as the text view gives it.
        """
        fill = self.spark.range(0, 1, 1, 1).select(clean_tokens(F.lit(MISSING))).first()[0]
        docs = self.document_table().select("entry_id", F.col("translatedtext").isNull().alias("_no_text"))
        stems = self.tokens().select("entry_id", "stems")
        tokens = (F.when(F.col("_no_text"), F.array(*[F.lit(t) for t in fill]))
                  .otherwise(F.coalesce(F.col("stems"), F.array().cast("array<string>"))))
        return docs.join(stems, "entry_id", "left").select("entry_id", tokens.alias("text_tokens"))

    def stems(self) -> DataFrame:
        return self.tokens().select("entry_id", F.col("stems").alias("tokens"))


def text_tokens(df: DataFrame, text_col: str = "translatedtext", out: str = "tokens") -> DataFrame:
    """The text view's tokens (tokenize, normalize, stop words, stems) of any text column."""
    return df.withColumn(out, clean_tokens(text_col))
