"""Operators over the label sheet kept by records staff.

The sheet is keyed by base name, which is not unique across folders; joins by name
multiply rows by design, and the by-location join and the duplicate-name report exist to
show and avoid that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.functions.paths import base_name, parent_path
from shelfmark.functions.text import nfc

MISSING = "NotSpecified"


def _strip_trailing_backslashes(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"\\+$", "")


def prepare_label_table(labels: DataFrame) -> DataFrame:
    """The sheet as a typed table: split locations, no retention class, missing categories filled."""
    return labels.select(
        "sheet_row", "document_name", "location",
        F.split(F.col("location"), r"\\", -1).alias("location_parts"),
        F.coalesce("category1", F.lit(MISSING)).alias("category1"),
        F.coalesce("category2", F.lit(MISSING)).alias("category2"),
        "entered_at")


def validate_label_sheet(labels: DataFrame, codes: DataFrame) -> DataFrame:
    """Each sheet row with the first rule it breaks against the controlled class list, or null.

    The class list is a small fixed reference table; it is joined as a lookup, exactly
    (a trailing space, other case or U+FFFD makes a value unknown; retired names too).
    """
    active = codes.where(~F.col("retired"))
    level1 = active.where(F.col("level") == 1).select(F.col("name").alias("c1_name")).distinct()
    level2 = active.where(F.col("level") == 2).select(F.col("name").alias("c2_name")).distinct()
    j = (labels.join(level1, F.col("category1") == F.col("c1_name"), "left")
         .join(level2, F.col("category2") == F.col("c2_name"), "left"))
    c1 = F.col("category1")
    reason = (F.when(c1.isNull() | (F.trim(c1) == ""), "missing_category1")
              .when(F.col("c1_name").isNull(), "unknown_category1")
              .when(F.col("category2").isNotNull() & F.col("c2_name").isNull(), "unknown_category2"))
    return j.select("sheet_row", "document_name", "category1", "category2", reason.alias("reason"))


LABEL_KEY = ["document_name", "location"]


def merge_label_revisions(labels: DataFrame) -> DataFrame:
    """One current label per (document_name, location without trailing backslashes).

    The latest entry wins (greatest entered_at, then sheet_row); the aggregation keeps one
    candidate per key on each map task before the shuffle.
    """
    keyed = labels.withColumn("location", _strip_trailing_backslashes(F.col("location")))
    latest = F.max_by(F.struct("sheet_row", "category1", "category2", "category3", "entered_at"),
                      F.struct("entered_at", "sheet_row"))
    return (keyed.groupBy(*LABEL_KEY).agg(latest.alias("r"), F.count(F.lit(1)).alias("n_rows"))
            .select("document_name", "location", "r.sheet_row", "r.category1", "r.category2", "r.category3",
                    "r.entered_at", "n_rows"))


def upsert_current_labels(current: DataFrame | None, merged: DataFrame) -> DataFrame:
    """Merge newly merged revisions into an existing current-labels table; the latest entry wins.

    Rerunning with the same input leaves the table unchanged.
    """
    if current is None:
        return merged
    both = current.withColumn("_new", F.lit(0)).unionByName(merged.withColumn("_new", F.lit(1)))
    # Of the same sheet row the newly merged one counts, as its n_rows covers rows that came late.
    latest = F.max_by(F.struct("sheet_row", "category1", "category2", "category3", "entered_at", "n_rows"),
                      F.struct("entered_at", "sheet_row", "_new"))
    return (both.groupBy(*LABEL_KEY).agg(latest.alias("r"))
            .select("document_name", "location", "r.sheet_row", "r.category1", "r.category2", "r.category3",
                    "r.entered_at", "r.n_rows"))


def join_labels(document_table: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows: documents joined to label rows by exact file name.

    A name shared by k documents and m sheet rows gives k*m rows.  Null strings then
    become 'NotSpecified'.
    """
    docs = document_table.select("entry_id", "filename", "filetype", "filesize", "translatedtext", "parent_id")
    lab = labels.select("sheet_row", "document_name", "location", "category1", "category2")
    j = docs.join(lab, docs.filename == lab.document_name, "inner")
    return j.select(
        "entry_id", "sheet_row", "document_name",
        F.coalesce("location", F.lit(MISSING)).alias("location"),
        "filetype", "filesize",
        F.coalesce("translatedtext", F.lit(MISSING)).alias("translatedtext"),
        "parent_id",
        F.coalesce("category1", F.lit(MISSING)).alias("category1"),
        F.coalesce("category2", F.lit(MISSING)).alias("category2"))


def class_counts(rows: DataFrame, keys: list[str], targets: tuple[str, ...]) -> DataFrame:
    """(keys..., <target>...): for each target, the classes that a key's label rows name, as (label, n_rows) structs.

    A name shared by many documents and many sheet rows then needs one entry per document and class, not one per pair.
    """
    stacked = rows.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.coalesce(t, F.lit(MISSING)).alias("label")) for t in targets])).alias("s"))
    counts = stacked.groupBy(*keys, "s.target", "s.label").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.groupBy(*keys).agg(*[
        F.sort_array(F.collect_list(F.when(F.col("target") == t, F.struct("label", "n_rows")))).alias(t) for t in targets])


def class_totals(documents: DataFrame, targets: tuple[str, ...], keys: list[str] | None = None) -> DataFrame:
    """(keys..., target, label, n_rows): label rows per class, from documents with ``class_counts`` columns."""
    keys = keys or []
    stacked = documents.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("classes")) for t in targets])).alias("s"))
    return (stacked.select(*keys, "s.target", F.explode("s.classes").alias("c"))
            .groupBy(*keys, "target", "c.label").agg(F.sum("c.n_rows").alias("n_rows")))


def label_folder(location: F.Column) -> F.Column:
    """A label row's folder as an archive path: '/' + location, trailing '\\' removed, '\\' to '/'."""
    return F.concat(F.lit("/"), F.replace(_strip_trailing_backslashes(location), F.lit("\\"), F.lit("/")))


def join_labels_by_location(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Label rows matched to documents by base name and folder together.

    The join key is (name, folder), so files sharing a name in different folders do not
    multiply.  matched_rows counts the sheet rows matching the same document.
    """
    docs = documents.select("entry_id", base_name("path").alias("name"), parent_path("path").alias("folder"))
    lab = labels.select("sheet_row", F.col("document_name").alias("name"),
                        label_folder(F.col("location")).alias("folder"), "category1", "category2")
    j = docs.join(lab, ["name", "folder"], "inner")
    per_doc = j.groupBy("entry_id").agg(F.count(F.lit(1)).alias("matched_rows"))
    return j.join(per_doc, "entry_id").select("entry_id", "sheet_row", "category1", "category2",
                                              F.col("matched_rows").cast("long"))


def join_node_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Hierarchy training rows: graph nodes joined to label rows by exact node name."""
    lab = labels.select("sheet_row", "document_name", "location", "category1", "category2")
    j = nodes.join(lab, nodes.node_name == lab.document_name, "inner")
    return j.select(
        "entry_id", "sheet_row", "node_name",
        F.coalesce("node_kind", F.lit(MISSING)).alias("node_kind"),
        "parent_id",
        F.coalesce("location", F.lit(MISSING)).alias("location"),
        F.coalesce("category1", F.lit(MISSING)).alias("category1"),
        F.coalesce("category2", F.lit(MISSING)).alias("category2"))


def loose_name(c: F.Column) -> F.Column:
    """A name compared loosely: white space trimmed at both ends, NFC-normalised, lower-cased."""
    return F.lower(nfc(F.regexp_replace(c, r"^\s+|\s+$", "")))


def orphan_labels(labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Sheet rows naming no current document, with a hint when only case, spacing or form differ."""
    names = documents.select(base_name("path").alias("name")).distinct()
    orphans = labels.join(names, labels.document_name == names.name, "left_anti")
    loose = names.select(loose_name(F.col("name")).alias("loose")).distinct()
    keyed = orphans.withColumn("loose", loose_name(F.col("document_name")))
    hit = keyed.join(loose.withColumn("hit", F.lit(True)), "loose", "left")
    return hit.select("sheet_row", "document_name", "location",
                      F.coalesce("hit", F.lit(False)).alias("loose_match"))


def unlabelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Current documents whose base name no sheet row names: the work list for records staff."""
    docs = documents.select("entry_id", "path", base_name("path").alias("name"), parent_path("path").alias("folder"))
    names = labels.select(F.col("document_name").alias("name")).distinct()
    return docs.join(names, "name", "left_anti").select("entry_id", "path", "folder")


def category_distribution(labels: DataFrame) -> DataFrame:
    """How often each category value occurs in the sheet, per level; null counts as 'NotSpecified'."""
    stacked = labels.select(F.explode(F.array(
        F.struct(F.lit(1).alias("level"), F.coalesce("category1", F.lit(MISSING)).alias("category")),
        F.struct(F.lit(2).alias("level"), F.coalesce("category2", F.lit(MISSING)).alias("category")))).alias("s"))
    counts = stacked.groupBy("s.level", "s.category").agg(F.count(F.lit(1)).alias("n_rows"))
    # Every sheet row has one value per level, so a level's counts sum to the row count.
    total = F.sum("n_rows").over(Window.partitionBy("level"))
    return counts.select(
        F.col("level").cast(T.IntegerType()).alias("level"), "category", "n_rows",
        (F.col("n_rows") / total).alias("share"))


def duplicate_file_names(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Names held by at least two current documents, with the rows a name-keyed join gives."""
    docs = documents.select(base_name("path").alias("name"), "parent_id")
    per_name = (docs.groupBy("name")
                .agg(F.count(F.lit(1)).alias("n_documents"), F.countDistinct("parent_id").alias("n_folders"))
                .where(F.col("n_documents") >= 2))
    label_counts = labels.groupBy(F.col("document_name").alias("name")).agg(F.count(F.lit(1)).alias("n_label_rows"))
    j = per_name.join(label_counts, "name", "left")
    n_label = F.coalesce("n_label_rows", F.lit(0)).cast("long")
    return j.select("name", "n_documents", F.col("n_folders").cast("long").alias("n_folders"),
                    n_label.alias("n_label_rows"), (F.col("n_documents") * n_label).alias("join_rows"))
