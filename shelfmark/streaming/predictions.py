"""Keeping the predictions table current while crawl rows stream in.

Each micro-batch merges its changed entries into the latest-row-per-entry table (as the
listing stream does), then scores only the current documents whose (entry_id, path,
parent_id, size_bytes, names in its folder) has not been scored before.  Scores are kept per such signature,
so a document that is unchanged between crawls keeps its labels and is never scored
again, also after a restart; documents deleted by a newer crawl drop out of the
predictions.  Every table is written per batch id, so replays are exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import documents as doc_ops
from shelfmark.operators import listing as listing_ops
from shelfmark.streaming.listing import LATEST_COLUMNS, current_from_latest, latest_per_entry, merge_latest, \
    read_listing_stream
from shelfmark.streaming.versions import BatchVersions

# A document is scored again when any of these change; folder_names fingerprints the set
# of names in its folder, which the hierarchy view reads.
KEY = ["entry_id", "path", "parent_id", "size_bytes", "folder_names"]


def keyed_documents(current: DataFrame) -> DataFrame:
    """Current document rows with the folder_names hash of their folder."""
    # An order-free fingerprint of each folder's distinct names, built by aggregation.
    folders = doc_ops.folder_names(current).groupBy(F.col("parent_id").alias("_folder")).agg(
        F.struct(F.bit_xor(F.xxhash64("name")), F.count(F.lit(1))).alias("folder_names"))
    docs = current.where(listing_ops.document_flag())
    return docs.join(folders, docs.parent_id.eqNullSafe(F.col("_folder")), "left").drop("_folder")


def current_predictions(current: DataFrame, scored: DataFrame) -> DataFrame:
    """(entry_id, filename, category1, category2) of the current documents, from scores by signature."""
    docs = keyed_documents(current).select(*KEY)
    same = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in KEY]
    s = scored.select(*[F.col(c).alias(f"_s_{c}") for c in KEY], "filename", "category1", "category2")
    return docs.join(s, same, "inner").select("entry_id", "filename", "category1", "category2")


def run_prediction_stream(spark: SparkSession, source_dir: str, work_dir: str, score,
                          max_files_per_trigger: int | None = None) -> tuple[BatchVersions, BatchVersions]:
    """Process every crawl row available now; ``score(listing_rows, current)`` returns
    (entry_id, filename, category1, category2) for the given current document rows."""
    latest_versions = BatchVersions(spark, f"{work_dir}/latest_entries")
    scored_versions = BatchVersions(spark, f"{work_dir}/scored")

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = merge_latest(latest_versions.latest(before=batch_id), batch.select(*LATEST_COLUMNS))
        latest_versions.write(latest, batch_id)
        latest = latest_versions.latest()
        current = current_from_latest(latest)
        scored = scored_versions.latest(before=batch_id)
        docs = keyed_documents(current)
        if scored is not None:
            seen = scored.select(*[F.col(c).alias(f"_s_{c}") for c in KEY])
            docs = docs.join(seen, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in KEY], "left_anti")
        fresh = score(docs, current).join(docs.select(*KEY), "entry_id")
        fresh = fresh.select(*KEY, "filename", "category1", "category2")
        scored_versions.write(fresh if scored is None else scored.unionByName(fresh), batch_id)

    stream = latest_per_entry(read_listing_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    query = (stream.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_versions, scored_versions


def model_scorer(spark: SparkSession, source_dir: str):
    """A scorer using the saved ensemble models and the archive's extractions and translations."""
    from shelfmark.plans.classify import decode, score_documents, voted
    from shelfmark.plans.corpus import Corpus
    from shelfmark.plans.labels import TARGETS
    from shelfmark.plans.training import ensemble_models

    corpus = Corpus.of(spark, source_dir)
    models = ensemble_models(corpus)
    labels = {t: models[("text", t)].labels for t in TARGETS}
    ext, tr = corpus.archive.extractions, corpus.archive.translations

    def score(listing_rows: DataFrame, current: DataFrame) -> DataFrame:
        folders = doc_ops.folder_names(current)
        table = doc_ops.build_document_table(listing_rows, ext, tr)
        v = voted(score_documents(table, folders, models))
        return v.select("entry_id", "filename", *[decode(F.col(f"i_{t}"), labels[t]).alias(t) for t in TARGETS])
    return score


def classify_new_files_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the listing of ``source_dir``, keeping predictions current; return the final predictions."""
    from shelfmark.session import new_folder

    work = new_folder(spark, source_dir, "prediction_stream")
    latest_versions, scored_versions = run_prediction_stream(spark, source_dir, work, model_scorer(spark, source_dir))
    latest = latest_versions.latest()
    if latest is None:
        return spark.createDataFrame([], "entry_id bigint, filename string, category1 string, category2 string")
    return current_predictions(current_from_latest(latest), scored_versions.latest())
