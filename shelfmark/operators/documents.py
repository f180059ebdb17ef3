"""The document table: current pdf, docx and doc files with properties, text and folder link.

Sibling name lists are built once per folder (never copied to each document), because
one folder can hold a large share of all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.paths import base_name, extension, file_type_code, folder_parts
from shelfmark.operators.extraction import choose_attempts, fetch_by_id, flatten, latest_versions, route_scanned
from shelfmark.operators.listing import document_flag

DOCUMENT_TABLE_COLUMNS = ["entry_id", "filename", "filepath", "filetype", "filesize", "filetext",
                          "translatedtext", "translated", "parent_id"]


def scan_documents(snapshot: DataFrame) -> DataFrame:
    """Current document files: non-folders whose base name ends with .pdf, .docx or .doc
    (case-sensitive) and does not start with '.'."""
    return snapshot.where(document_flag()).select("entry_id", "path", "size_bytes")


def current_documents(snapshot: DataFrame) -> DataFrame:
    """Current documents with the listing columns the document table needs."""
    return snapshot.where(document_flag()).select("entry_id", "path", "size_bytes", "parent_id")


def file_properties(documents: DataFrame) -> DataFrame:
    """Base name, folder names without empty parts, and byte size of each document."""
    return documents.select("entry_id", base_name("path").alias("filename"),
                            folder_parts("path").alias("filepath"),
                            F.col("size_bytes").alias("filesize"))


def file_type_codes(documents: DataFrame) -> DataFrame:
    """Extension and numeric file type (pdf 0.0, docx 1.0, other 2.0) of each document."""
    return documents.select("entry_id", extension("path").alias("ext"), file_type_code("path").alias("filetype"))


def folder_siblings(snapshot: DataFrame, documents_only: bool = True) -> DataFrame:
    """Per folder: the sorted distinct base names of everything in it, with entry counts.

    Names are first reduced to distinct (folder, name) pairs, partially aggregated before
    the shuffle, and only then gathered into one sorted list per folder.  With
    ``documents_only`` the folders are those holding at least one current document.
    """
    entries = snapshot.select("parent_id", base_name("path").alias("name"),
                              document_flag().cast("long").alias("is_doc"))
    pairs = entries.groupBy("parent_id", "name").agg(F.count(F.lit(1)).alias("n"), F.sum("is_doc").alias("d"))
    folders = pairs.groupBy("parent_id").agg(
        F.sort_array(F.collect_list("name")).alias("adj_nodes"),
        F.sum("n").cast("long").alias("n_entries"),
        F.sum("d").cast("long").alias("n_documents"))
    if documents_only:
        folders = folders.where(F.col("n_documents") > 0)
    return folders


def folder_names(snapshot: DataFrame) -> DataFrame:
    """Distinct (parent_id, name) pairs: the base names of everything in each folder.

    This is the hierarchy view's evidence about a folder, kept as rows rather than one
    list per folder, so no folder's names are ever gathered in one place.
    """
    return snapshot.select("parent_id", base_name("path").alias("name")).distinct()


def hierarchy_nodes(snapshot: DataFrame) -> DataFrame:
    """Node table of the folder graph: every current entry with its kind, folder and neighbour count.

    Neighbours are the entries sharing the parent_id, the node included; entries with a
    null parent_id are neighbours of each other.  Counts are aggregated per folder and
    joined back null-safely.
    """
    counts = snapshot.groupBy("parent_id").agg(F.count(F.lit(1)).alias("n_neighbours"))
    nodes = snapshot.select("entry_id", base_name("path").alias("node_name"),
                            F.when(F.col("is_folder"), "Folder").otherwise("File").alias("node_kind"),
                            "parent_id")
    j = nodes.join(counts.withColumnRenamed("parent_id", "pid"),
                   nodes.parent_id.eqNullSafe(F.col("pid")), "left")
    return j.select("entry_id", "node_name", "node_kind", "parent_id",
                    F.col("n_neighbours").cast("long").alias("n_neighbours"))


def routed_text(snapshot: DataFrame, extractions: DataFrame) -> DataFrame:
    """route_scanned over the current documents: (entry_id, source, flagged, text)."""
    docs = file_type_codes(current_documents(snapshot))
    return route_scanned(docs, extractions)


def build_document_table(snapshot: DataFrame, extractions: DataFrame, translations: DataFrame,
                         replacement: str = "") -> DataFrame:
    """One row per current document with properties, flattened and English text, and folder link.

    Documents whose extraction failed or is missing stay, with null text.  The ids of each document's
    text and translation are found first, on narrow columns; the texts are fetched by these ids last.
    """
    docs = current_documents(snapshot)
    props = docs.select("entry_id", base_name("path").alias("filename"), folder_parts("path").alias("filepath"),
                        file_type_code("path").alias("filetype"), F.col("size_bytes").alias("filesize"),
                        "parent_id")
    chosen = choose_attempts(props, extractions).drop("flagged")
    current = latest_versions(translations).select(F.col("source_sha256").alias("text_sha256"), "translation_id")
    plan = props.join(chosen, "entry_id").join(current, "text_sha256", "left").drop("text_sha256")
    texts = (fetch_by_id(plan.hint("shuffle_hash"), extractions, "extraction_id", "text")
             .withColumn("filetext", flatten(F.col("text"), F.col("source"), replacement)).drop("text"))
    translated = F.col("translation_id").isNotNull()
    english = F.when(translated, flatten(F.col("translated_text"), None, replacement)).otherwise(F.col("filetext"))
    return (fetch_by_id(texts, translations, "translation_id", "translated_text")
            .withColumn("translatedtext", english).withColumn("translated", translated).select(*DOCUMENT_TABLE_COLUMNS))
