"""Jobs over the label sheet: typed table, validation, revisions and the training joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.operators import labels as label_ops
from shelfmark.operators.common import md5_bucket, top_k_per_group
from shelfmark.operators.label_history import relink_moved_labels as relink
from shelfmark.plans.corpus import Corpus
from shelfmark.plans.sql_parts import CURRENT_FILES_CTE, DOCUMENT_CHAIN, DOCUMENT_TABLE_CHAIN, with_ctes
from shelfmark.session import table_exists, write_table

TARGETS = ("category1", "category2")


def prepare_label_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The label sheet as a typed table."""
    return label_ops.prepare_label_table(Corpus.of(spark, source_dir).archive.record_labels)


def validate_label_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sheet row with its rejection reason; valid and rejected rows are written apart."""
    corpus = Corpus.of(spark, source_dir)
    checked = corpus.materialize(
        label_ops.validate_label_sheet(corpus.archive.record_labels, corpus.archive.category_codes),
        "labels_checked")
    sheet = corpus.archive.record_labels
    valid = sheet.join(checked.where(F.col("reason").isNull()).select("sheet_row"), "sheet_row", "left_semi")
    write_table(valid, corpus.path("labels_valid"))
    write_table(checked.where(F.col("reason").isNotNull()), corpus.path("labels_quarantined"))
    return checked


def merge_label_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current label per document; upserted into the current-labels table."""
    corpus = Corpus.of(spark, source_dir)
    target = corpus.path("current_labels")
    merged = label_ops.merge_label_revisions(corpus.archive.record_labels)
    current = spark.read.parquet(target) if table_exists(spark, target) else None
    result = label_ops.upsert_current_labels(current, merged)
    staging = corpus.materialize(result, "current_labels_next")
    return write_table(staging, target)


def join_labels_table(corpus: Corpus) -> DataFrame:
    return corpus.stored("training_rows", lambda: label_ops.join_labels(
        corpus.document_table(), corpus.archive.record_labels))


def join_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows: documents joined to label rows by file name (written as the training table)."""
    return join_labels_table(Corpus.of(spark, source_dir))


def join_labels_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label rows matched to documents by name and folder."""
    corpus = Corpus.of(spark, source_dir)
    return label_ops.join_labels_by_location(corpus.documents(), corpus.archive.record_labels)


def relink_moved_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label rows with the document that they meant when they were entered, wherever it is now."""
    corpus = Corpus.of(spark, source_dir)
    return relink(corpus.archive.folder_listing, corpus.archive.record_labels, corpus.documents())


def join_node_labels_table(corpus: Corpus) -> DataFrame:
    return corpus.stored("node_training_rows", lambda: label_ops.join_node_labels(
        corpus.hierarchy_nodes(), corpus.archive.record_labels))


def join_node_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hierarchy training rows: graph nodes joined to label rows by node name."""
    return join_node_labels_table(Corpus.of(spark, source_dir))


def orphan_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sheet rows naming no current document, with a loose-match hint."""
    corpus = Corpus.of(spark, source_dir)
    return label_ops.orphan_labels(corpus.archive.record_labels, corpus.documents())


def unlabelled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current documents no sheet row names."""
    corpus = Corpus.of(spark, source_dir)
    return label_ops.unlabelled_documents(corpus.documents(), corpus.archive.record_labels)


def category_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each category value occurs in the sheet, per level."""
    return label_ops.category_distribution(Corpus.of(spark, source_dir).archive.record_labels)


def duplicate_file_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names shared by several current documents, with the rows a name join gives."""
    corpus = Corpus.of(spark, source_dir)
    return label_ops.duplicate_file_names(corpus.documents(), corpus.archive.record_labels)


def label_coverage_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per top-level area folder: current documents, those a sheet row names by name and
    folder, and their share; where records staff have the most labelling left to do.

    The area is the second non-empty part of the path ('/records/Finance/...' gives
    Finance), as in the other per-area reports.
    """
    from shelfmark.functions.paths import area

    corpus = Corpus.of(spark, source_dir)
    docs = corpus.documents()
    matched = (label_ops.join_labels_by_location(docs, corpus.archive.record_labels)
               .select("entry_id").distinct().withColumn("labelled", F.lit(1)))
    areas = docs.select("entry_id", area("path").alias("area"))
    counts = areas.join(matched, "entry_id", "left").groupBy("area").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.sum(F.coalesce(F.col("labelled"), F.lit(0))).cast("long").alias("n_labelled"))
    return counts.withColumn("labelled_share", F.col("n_labelled") / F.col("n_documents"))


def split_column(entry_id: F.Column, seed: int = 100, train_percent: int = 80) -> F.Column:
    """'train' or 'test' from the entry_id alone (see ``md5_bucket``)."""
    return F.when(md5_bucket(entry_id, seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each training row assigned to the training or held-out part, about 80 to 20."""
    rows = join_labels_table(Corpus.of(spark, source_dir))
    return rows.select("entry_id", "sheet_row", split_column(F.col("entry_id")).alias("split"))


def class_dictionary(training_rows: DataFrame) -> DataFrame:
    """Per target, each class's index: most frequent first, equal counts by code point."""
    stacked = training_rows.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("label")) for t in TARGETS])).alias("s"))
    return rank_classes(stacked.groupBy("s.target", "s.label").agg(F.count(F.lit(1)).alias("n_rows")))


def rank_classes(counts: DataFrame) -> DataFrame:
    """The class dictionary of (target, label, n_rows) counts.  It is as long as the number of classes, so ranking is cheap."""
    w = Window.partitionBy("target").orderBy(F.desc("n_rows"), F.asc("label"))
    return counts.select("target", "label", (F.row_number().over(w) - 1).cast("double").alias("class_index"),
                         "n_rows")


def index_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class dictionary per target over all training rows."""
    return class_dictionary(join_labels_table(Corpus.of(spark, source_dir)))


def class_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct classes per target in the training rows."""
    rows = join_labels_table(Corpus.of(spark, source_dir))
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("label")) for t in TARGETS])).alias("s"))
    return stacked.groupBy("s.target").agg(F.countDistinct("s.label").alias("n_classes"))


def top_terms_per_category(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` stemmed terms found in most documents of each category1 class."""
    corpus = Corpus.of(spark, source_dir)
    members = join_labels_table(corpus).select("entry_id", "category1").distinct()
    terms = corpus.stems().select("entry_id", F.explode(F.array_distinct("tokens")).alias("term"))
    counts = members.join(terms, "entry_id").groupBy("category1", "term").agg(
        F.count(F.lit(1)).alias("n_documents"))
    top = top_k_per_group(counts, ["category1"], [F.desc("n_documents"), F.asc("term")], k, salt_col="term")
    return top.select("category1", F.col("rank").cast("int").alias("rank"), "term", "n_documents")


# Reference statements (DuckDB) of what the jobs above return ------------------------------

PREPARE_LABEL_TABLE_SQL = """
SELECT sheet_row, document_name, location, string_split(location, '\\') AS location_parts,
       coalesce(category1, 'NotSpecified') AS category1, coalesce(category2, 'NotSpecified') AS category2,
       entered_at
FROM record_labels"""

VALIDATE_LABEL_SHEET_SQL = """
WITH c1 AS (SELECT DISTINCT name FROM category_codes WHERE level = 1 AND NOT retired),
     c2 AS (SELECT DISTINCT name FROM category_codes WHERE level = 2 AND NOT retired)
SELECT l.sheet_row, l.document_name, l.category1, l.category2,
       CASE WHEN l.category1 IS NULL OR trim(l.category1) = '' THEN 'missing_category1'
            WHEN c1.name IS NULL THEN 'unknown_category1'
            WHEN l.category2 IS NOT NULL AND c2.name IS NULL THEN 'unknown_category2' END AS reason
FROM record_labels l
LEFT JOIN c1 ON c1.name = l.category1
LEFT JOIN c2 ON c2.name = l.category2"""

MERGE_LABEL_REVISIONS_SQL = """
SELECT document_name, location, sheet_row, category1, category2, category3, entered_at, n_rows FROM (
  SELECT document_name, regexp_replace(location, '\\\\+$', '') AS location, sheet_row, category1, category2,
         category3, entered_at,
         row_number() OVER (PARTITION BY document_name, regexp_replace(location, '\\\\+$', '')
                            ORDER BY entered_at DESC, sheet_row DESC) AS rn,
         count(*) OVER (PARTITION BY document_name, regexp_replace(location, '\\\\+$', '')) AS n_rows
  FROM record_labels)
WHERE rn = 1"""

JOIN_LABELS_SQL = with_ctes(DOCUMENT_TABLE_CHAIN, """
SELECT d.entry_id, l.sheet_row, l.document_name, coalesce(l.location, 'NotSpecified') AS location,
       d.filetype, d.filesize, coalesce(d.translatedtext, 'NotSpecified') AS translatedtext, d.parent_id,
       coalesce(l.category1, 'NotSpecified') AS category1, coalesce(l.category2, 'NotSpecified') AS category2
FROM document_table d JOIN record_labels l ON d.filename = l.document_name""")

JOIN_LABELS_BY_LOCATION_SQL = with_ctes(DOCUMENT_CHAIN, """
SELECT entry_id, sheet_row, category1, category2, count(*) OVER (PARTITION BY entry_id) AS matched_rows
FROM documents d JOIN record_labels l
  ON l.document_name = d.name
 AND '/' || replace(regexp_replace(l.location, '\\\\+$', ''), '\\', '/') = regexp_extract(d.path, '^(.*)/[^/]*$', 1)""")

JOIN_NODE_LABELS_SQL = with_ctes([CURRENT_FILES_CTE], """
SELECT c.entry_id, l.sheet_row, regexp_extract(c.path, '[^/]*$') AS node_name,
       CASE WHEN c.is_folder THEN 'Folder' ELSE 'File' END AS node_kind, c.parent_id,
       coalesce(l.location, 'NotSpecified') AS location,
       coalesce(l.category1, 'NotSpecified') AS category1, coalesce(l.category2, 'NotSpecified') AS category2
FROM current_files c JOIN record_labels l ON regexp_extract(c.path, '[^/]*$') = l.document_name""")

ORPHAN_LABELS_SQL = with_ctes(DOCUMENT_CHAIN, """
SELECT l.sheet_row, l.document_name, l.location,
       lower(nfc_normalize(regexp_replace(l.document_name, '^\\s+|\\s+$', '', 'g'))) IN (
         SELECT lower(nfc_normalize(regexp_replace(name, '^\\s+|\\s+$', '', 'g'))) FROM documents) AS loose_match
FROM record_labels l
WHERE l.document_name NOT IN (SELECT name FROM documents)""")

UNLABELLED_DOCUMENTS_SQL = with_ctes(DOCUMENT_CHAIN, """
SELECT entry_id, path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder
FROM documents WHERE name NOT IN (SELECT document_name FROM record_labels)""")

CATEGORY_DISTRIBUTION_SQL = """
WITH s AS (
  SELECT 1 AS level, coalesce(category1, 'NotSpecified') AS category FROM record_labels
  UNION ALL
  SELECT 2 AS level, coalesce(category2, 'NotSpecified') AS category FROM record_labels)
SELECT CAST(level AS INTEGER) AS level, category, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM record_labels) AS share
FROM s GROUP BY level, category"""

DUPLICATE_FILE_NAMES_SQL = with_ctes(DOCUMENT_CHAIN, """
SELECT d.name, d.n_documents, d.n_folders, coalesce(l.n, 0) AS n_label_rows,
       d.n_documents * coalesce(l.n, 0) AS join_rows
FROM (SELECT name, count(*) AS n_documents, count(DISTINCT parent_id) AS n_folders
      FROM documents GROUP BY name HAVING count(*) >= 2) d
LEFT JOIN (SELECT document_name, count(*) AS n FROM record_labels GROUP BY document_name) l
  ON l.document_name = d.name""")

TRAIN_TEST_SPLIT_SQL = with_ctes(DOCUMENT_TABLE_CHAIN, """
SELECT d.entry_id, l.sheet_row,
       CASE WHEN CAST('0x' || substr(md5('100:' || CAST(d.entry_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM document_table d JOIN record_labels l ON d.filename = l.document_name""")

INDEX_STRINGS_SQL = with_ctes(DOCUMENT_TABLE_CHAIN, """
, rows AS (
  SELECT coalesce(l.category1, 'NotSpecified') AS category1, coalesce(l.category2, 'NotSpecified') AS category2
  FROM document_table d JOIN record_labels l ON d.filename = l.document_name),
counts AS (
  SELECT 'category1' AS target, category1 AS label, count(*) AS n_rows FROM rows GROUP BY category1
  UNION ALL
  SELECT 'category2' AS target, category2 AS label, count(*) AS n_rows FROM rows GROUP BY category2)
SELECT target, label,
       CAST(row_number() OVER (PARTITION BY target ORDER BY n_rows DESC, label) - 1 AS DOUBLE) AS class_index,
       n_rows
FROM counts""")

CLASS_COUNT_SQL = with_ctes(DOCUMENT_TABLE_CHAIN, """
, rows AS (
  SELECT coalesce(l.category1, 'NotSpecified') AS category1, coalesce(l.category2, 'NotSpecified') AS category2
  FROM document_table d JOIN record_labels l ON d.filename = l.document_name)
SELECT 'category1' AS target, count(DISTINCT category1) AS n_classes FROM rows
UNION ALL
SELECT 'category2' AS target, count(DISTINCT category2) AS n_classes FROM rows""")

RELINK_MOVED_LABELS_SQL = with_ctes(DOCUMENT_CHAIN, """,
crawls AS (SELECT crawl_id, min(listed_at) AS begun FROM folder_listing GROUP BY crawl_id),
named AS (
  SELECT l.sheet_row, l.category1, l.category2, f.entry_id, f.crawl_id, f.path,
         row_number() OVER (PARTITION BY l.sheet_row ORDER BY c.begun DESC, f.crawl_id DESC, f.entry_id) AS rn
  FROM record_labels l
  JOIN folder_listing f
    ON NOT f.is_folder AND regexp_extract(f.path, '[^/]*$') = l.document_name
   AND '/' || replace(regexp_replace(l.location, '\\\\+$', ''), '\\', '/') = regexp_extract(f.path, '^(.*)/[^/]*$', 1)
  JOIN crawls c ON c.crawl_id = f.crawl_id AND c.begun <= l.entered_at)
SELECT n.sheet_row, n.entry_id, n.crawl_id, n.category1, n.category2, d.path AS current_path, d.path <> n.path AS moved
FROM named n JOIN documents d USING (entry_id)
WHERE n.rn = 1""")

LABEL_COVERAGE_BY_AREA_SQL = with_ctes(DOCUMENT_CHAIN, """,
matched AS (
  SELECT DISTINCT d.entry_id FROM documents d JOIN record_labels l
    ON l.document_name = d.name
   AND '/' || replace(regexp_replace(l.location, '\\\\+$', ''), '\\', '/') = regexp_extract(d.path, '^(.*)/[^/]*$', 1)
),
areas AS (
  SELECT entry_id,
         list_filter(string_split(path, '/'), lambda x: x <> '')[2] AS area
  FROM documents
)
SELECT a.area, count(*) AS n_documents, count(m.entry_id) AS n_labelled,
       count(m.entry_id) / count(*) AS labelled_share
FROM areas a LEFT JOIN matched m USING (entry_id)
GROUP BY a.area""")
