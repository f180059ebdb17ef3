"""Files that arrived after the last crawl: their text, document rows and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import decoding
from shelfmark.operators import documents as doc_ops
from shelfmark.operators.listing import document_flag
from shelfmark.plans.classify import decode, score_documents, voted
from shelfmark.plans.corpus import Corpus
from shelfmark.plans.incremental import in_folders
from shelfmark.plans.labels import TARGETS
from shelfmark.plans.training import ensemble_models


def listing_rows(files: DataFrame) -> DataFrame:
    """New files as a crawl would list them."""
    return files.select("entry_id", "parent_id", "path", F.lit(False).alias("is_folder"),
                        F.length("content").cast("long").alias("size_bytes"))


def extraction_attempts(files: DataFrame) -> DataFrame:
    """One extraction attempt for each new document file, in the columns of ``extractions``.

    Ids are negative, so they never meet those of attempts that the archive already holds.
    """
    documents = files.withColumn("is_folder", F.lit(False)).where(document_flag())
    decoded = decoding.extract_text(documents, keep=["entry_id", "path", "arrived_at"])
    return decoded.select((-F.col("entry_id")).alias("extraction_id"), "entry_id", "method", "text", "error",
                          F.lit(None).cast("int").alias("page_count"), F.col("arrived_at").alias("extracted_at"))


def _attempts(corpus: Corpus) -> DataFrame:
    return corpus.stored("new_file_extractions", lambda: extraction_attempts(corpus.archive.table("document_files")))


def extract_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text or error of every new document file, decoded from its bytes."""
    return _attempts(Corpus.of(spark, source_dir)).select("entry_id", "method", "text", "error")


def label_new_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both labels of every new document file, by the saved models.

    A file's neighbours are the current entries and all new files of its folder.  Files without
    readable text are labelled by their place and name, and listed in a table of their own.
    """
    corpus = Corpus.of(spark, source_dir)
    models = ensemble_models(corpus)
    attempts = _attempts(corpus)
    corpus.materialize(attempts.where("error is not null").drop("text"), "new_files_without_text")
    arrived = listing_rows(corpus.archive.table("document_files"))
    table = corpus.materialize(doc_ops.build_document_table(arrived, attempts, corpus.archive.translations), "new_document_rows")
    neighbours = in_folders(corpus.current_files(), arrived.select("parent_id").distinct())
    folders = doc_ops.folder_names(neighbours.select("parent_id", "path").unionByName(arrived.select("parent_id", "path")))
    scored = voted(score_documents(table, folders, models))
    labels = [decode(F.col(f"i_{t}"), models[("text", t)].labels).alias(t) for t in TARGETS]
    has_text = attempts.select("entry_id", F.col("text").isNotNull().alias("has_text"))
    return scored.select("entry_id", "filename", *labels).join(has_text, "entry_id").select(
        "entry_id", "filename", "has_text", *TARGETS)
