"""Labels that follow their files: each label row is read against the archive as it was when it was entered.

The sheet names a file by folder and name.  A later move leaves that place empty or to another file,
so the place alone doesn't tell which file was meant.  The crawl that was current at the time does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.paths import base_name, parent_path
from shelfmark.operators.common import bounded_broadcast
from shelfmark.operators.labels import label_folder

MAX_CRAWLS = 100_000
PLACE = ["name", "folder"]


def files_by_place(listing: DataFrame) -> DataFrame:
    """(name, folder, at, crawl_id, entry_id): which file each crawl lists at a place, and when that crawl began.

    Of several files at one place in a crawl the one with the smallest id counts.
    """
    crawls = listing.groupBy("crawl_id").agg(F.min("listed_at").alias("at"))
    files = listing.where(~F.col("is_folder")).select(
        base_name("path").alias("name"), parent_path("path").alias("folder"), "crawl_id", "entry_id")
    placed = files.groupBy(*PLACE, "crawl_id").agg(F.min("entry_id").alias("entry_id"))
    return placed.join(bounded_broadcast(crawls, MAX_CRAWLS), "crawl_id").select(*PLACE, "at", "crawl_id", "entry_id")


def relink_moved_labels(listing: DataFrame, labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Label rows with the current document that they meant when they were entered.

    A row means the file that the latest crawl begun by ``entered_at`` lists at its place, among crawls that
    list any.  Rows whose file is no current document are left out.  ``moved``: the document is no longer at that place.

    Crawls and label rows of a place are put into one order of time, and each label row takes the last crawl before
    it, so a place with many crawls and labels costs no more than its rows.  Only places that some label names
    are sorted.
    """
    named = labels.select("sheet_row", F.col("document_name").alias("name"), label_folder(F.col("location")).alias("folder"),
                          F.col("entered_at").alias("at"), "category1", "category2")
    listed = files_by_place(listing).join(named.select(*PLACE).distinct(), PLACE, "left_semi")
    seen = listed.select(*PLACE, "at", F.lit(0).alias("turn"), F.struct("crawl_id", "entry_id").alias("file"))
    asked = named.select(*PLACE, "at", F.lit(1).alias("turn"), F.struct("sheet_row", "category1", "category2").alias("label"))
    # A crawl that begins in the very moment of the entry comes first.
    in_time = Window.partitionBy(*PLACE).orderBy("at", "turn", "file.crawl_id").rowsBetween(Window.unboundedPreceding, 0)
    meant = (seen.unionByName(asked, allowMissingColumns=True)
             .withColumn("file", F.last("file", ignorenulls=True).over(in_time))
             .where(F.col("label").isNotNull() & F.col("file").isNotNull())
             .select("label.*", "file.*", F.concat("folder", F.lit("/"), "name").alias("old_path")))
    current = documents.select("entry_id", F.col("path").alias("current_path"))
    return meant.join(current, "entry_id").select(
        "sheet_row", "entry_id", "crawl_id", "category1", "category2", "current_path",
        (F.col("current_path") != F.col("old_path")).alias("moved"))
