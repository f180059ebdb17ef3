"""Training sequences from raw documents: five stages, each a function of (spark, docs, source_dir).

Each stage reads what the one before kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from shelfmark.llm.tables import read_table, store
from shelfmark.operators.common import bounded_broadcast

BROADCAST_ROWS = 2_000_000


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each, and the name of that column, which no other has.

    Numbers grow with ``doc_id`` and are the ids themselves if none repeats.  Of rows that repeat
    both id and text one stays; different texts that share an id all stay.
    """
    row = "row"
    while row in {c.lower() for c in docs.columns}:
        row += "_"
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.withColumn(row, F.col("doc_id")), row
    order = ["doc_id", F.xxhash64("text")]
    return store(docs.dropDuplicates(["doc_id", "text"]).repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn(row, F.monotonically_increasing_id())), row


def _by_row(docs: DataFrame, row: str) -> DataFrame:
    """(doc_id, text) of numbered documents, with that number as their id."""
    return docs.select(F.col(row).alias("doc_id"), "text")


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """Numbered ``docs`` without the numbers in ``dropped`` (doc_id); texts move only when there are too many to broadcast."""
    rows = store(dropped.select(F.col("doc_id").alias(row)))
    return docs.join(bounded_broadcast(rows, BROADCAST_ROWS), row, "left_anti").drop(row)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are text in one of the labelled languages.

    A null or empty text, or one without letters, goes; so does every text if none is labelled.
    """
    models = language_id.train(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    docs, row = _numbered(docs)
    return _without(docs, row, language_id.identify_language(_by_row(docs, row), models).where("rejected"))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text: the copy with the largest id.  Null and empty texts are copies of each other."""
    docs, row = _numbered(docs)
    return _without(docs, row, exact_dedup.exact_duplicates(_by_row(docs, row)).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.  Texts without words all stay."""
    docs, row = _numbered(docs)
    return _without(docs, row, jaccard_join.jaccard_groups(_by_row(docs, row)).where("component_id != doc_id"))


def mix_domains(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents that look good, and draws of the others that bring poor and toxic text close to their target shares.

    A label counts for every document with its id.  Without labels all domains are equally likely and every document stays.
    """
    docs, row = _numbered(docs)
    domains = (mixing.label_domains(read_table(spark, source_dir, "labels"))
               .join(docs.select("doc_id", F.col(row).alias("row")), "doc_id").select(F.col("row").alias("doc_id"), "domain"))
    return _without(docs, row, mixing.mix_documents(_by_row(docs, row), domains, whole="good").where("not kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences.  Repeated ids are packed each for themselves."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it.

    An empty table passes through all stages and gives no sequences.
    """
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, source_dir))
    return docs
