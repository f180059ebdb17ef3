"""The current-files table kept up to date while crawl rows stream in.

Rows arrive in any order and some days late, so there is no watermark and no row is
dropped: a stateful aggregation keeps, per entry_id, the row of the greatest crawl seen
(Spark's state store, checkpointed, survives restarts).  Each micro-batch's changed
entries are merged into a batch-versioned table; the current files are the entries whose
greatest crawl equals the greatest crawl seen overall, so entries a newer crawl no longer
lists drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.listing import SNAPSHOT_COLUMNS
from shelfmark.sources.tables import FOLDER_LISTING
from shelfmark.streaming.versions import BatchVersions

LATEST_COLUMNS = ["crawl_id"] + SNAPSHOT_COLUMNS


def read_listing_stream(spark: SparkSession, source_dir: str, table: str = "folder_listing",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The crawl rows of ``source_dir`` as a stream (files named ``<table>.parquet`` or
    ``<table>*.parquet``), read with the declared schema."""
    reader = spark.readStream.schema(FOLDER_LISTING).option("pathGlobFilter", f"{table}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def latest_per_entry(rows: DataFrame) -> DataFrame:
    """Per entry_id, the row of its greatest crawl (copies of one crawl are equal, so any one)."""
    latest = F.max_by(F.struct(*LATEST_COLUMNS), F.col("crawl_id"))
    return rows.groupBy("entry_id").agg(latest.alias("r")).select("r.*")


def merge_latest(base: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Entries of ``updates`` replace their rows in ``base`` when their crawl is not older."""
    if base is None:
        return updates
    both = base.unionByName(updates)
    return latest_per_entry(both)


def current_from_latest(latest: DataFrame) -> DataFrame:
    """Entries whose greatest crawl is the greatest crawl overall, with that crawl's values."""
    top = latest.agg(F.max("crawl_id")).first()[0]
    if top is None:
        return latest.select(*SNAPSHOT_COLUMNS).limit(0)
    return latest.where(F.col("crawl_id") == F.lit(top)).select(*SNAPSHOT_COLUMNS)


def run_listing_stream(spark: SparkSession, source_dir: str, work_dir: str, table: str = "folder_listing",
                       max_files_per_trigger: int | None = None) -> BatchVersions:
    """Process every crawl row available now (resuming from ``work_dir``'s checkpoint) and
    return the versions of the latest-row-per-entry table."""
    versions = BatchVersions(spark, f"{work_dir}/latest_entries")

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(*LATEST_COLUMNS)
        versions.write(merge_latest(versions.latest(before=batch_id), updates), batch_id)

    stream = latest_per_entry(read_listing_stream(spark, source_dir, table, max_files_per_trigger))
    query = (stream.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return versions


def listing_snapshot_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current files after streaming the whole listing; equals the batch snapshot on the same rows."""
    from shelfmark.session import new_folder

    work = new_folder(spark, source_dir, "listing_stream")
    versions = run_listing_stream(spark, source_dir, work)
    latest = versions.latest()
    if latest is None:
        return spark.createDataFrame([], FOLDER_LISTING).select(*SNAPSHOT_COLUMNS)
    return current_from_latest(latest)
