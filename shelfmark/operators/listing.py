"""Operators over the crawl listing: current snapshot, change log, validation and folder totals.

The listing is the largest table and carries a hot folder holding a large share of all
rows.  Everything here is expressed as aggregations with map-side partial aggregation or
as joins that adaptive execution can split when one key is skewed; no operator gathers a
folder's rows into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.paths import base_name, is_document_name, lower_extension

SNAPSHOT_COLUMNS = ["entry_id", "parent_id", "path", "is_folder", "size_bytes", "modified_at", "listed_at"]


def latest_crawl_id(listing: DataFrame) -> int | None:
    """The greatest crawl_id of the listing (a single scalar; Parquet statistics answer it)."""
    return listing.agg(F.max("crawl_id")).first()[0]


def crawl_snapshot(listing: DataFrame, crawl_id: int) -> DataFrame:
    """The entries listed by one crawl, each once.

    Rows of one entry in one crawl are copies, so keeping any one per entry_id is exact.
    The crawl filter is a literal and reaches the Parquet scan as a pushed filter.
    """
    return (listing.where(F.col("crawl_id") == F.lit(crawl_id))
            .select(*SNAPSHOT_COLUMNS)
            .dropDuplicates(["entry_id"]))


def latest_listing_snapshot(listing: DataFrame) -> DataFrame:
    """Current state of every file and folder: each entry's row from the latest crawl.

    Entries missing from the latest crawl are deleted; earlier crawls never override it.
    """
    c = latest_crawl_id(listing)
    if c is None:
        return listing.select(*SNAPSHOT_COLUMNS).limit(0)
    return crawl_snapshot(listing, c)


def document_flag(path_col: str = "path", folder_col: str = "is_folder"):
    """Whether a listing row is a document: a file with a pdf, docx or doc base name."""
    return (~F.col(folder_col)) & is_document_name(base_name(path_col))


def listing_changes(listing: DataFrame) -> DataFrame:
    """Change log between consecutive crawls: added, removed, moved or modified entries.

    Each crawl's rows are aligned with the previous crawl's by a full outer join on
    (entry_id, crawl), both sides hash-partitioned by the same keys.
    """
    rows = listing.dropDuplicates(["crawl_id", "entry_id"])
    crawls = sorted(r[0] for r in rows.select("crawl_id").distinct().collect() if r[0] is not None)
    later = [c for c in crawls if c > 1]
    cols = ["parent_id", "path", "size_bytes", "modified_at"]
    new = rows.where(F.col("crawl_id").isin(later)).select(
        "entry_id", F.col("crawl_id").alias("k"), F.lit(True).alias("in_new"),
        *[F.col(c).alias(f"new_{c}") for c in cols])
    old = rows.where((F.col("crawl_id") + 1).isin(later)).select(
        "entry_id", (F.col("crawl_id") + 1).alias("k"), F.lit(True).alias("in_old"),
        *[F.col(c).alias(f"old_{c}") for c in cols])
    j = new.join(old, ["entry_id", "k"], "full")
    moved = ~F.col("new_parent_id").eqNullSafe(F.col("old_parent_id")) | (F.col("new_path") != F.col("old_path"))
    modified = (~F.col("new_size_bytes").eqNullSafe(F.col("old_size_bytes"))
                | ~F.col("new_modified_at").eqNullSafe(F.col("old_modified_at")))
    change = (F.when(F.col("in_old").isNull(), "added")
              .when(F.col("in_new").isNull(), "removed")
              .when(moved, "moved")
              .when(modified, "modified"))
    return (j.select(F.col("k").cast("int").alias("crawl_id"), "entry_id", change.alias("change"),
                     F.col("old_path"), F.col("new_path"))
            .where(F.col("change").isNotNull()))


def listing_row_reason() -> F.Column:
    """The first validation rule a (first-copy) listing row breaks, or null."""
    path = F.col("path")
    bad_path = (~path.startswith("/records")) | path.contains("//") | path.rlike(" (/|$)")
    return (F.when(F.col("is_folder") & F.col("size_bytes").isNotNull(), "folder_with_size")
            .when(~F.col("is_folder") & F.col("size_bytes").isNull(), "missing_size")
            .when(F.col("size_bytes") < 0, "negative_size")
            .when(F.col("modified_at") > F.col("listed_at"), "future_mtime")
            .when(bad_path, "bad_path")
            .when(F.col("parent_id").isNull() & (path != "/records"), "orphan"))


LISTING_COLUMNS = ["entry_id", "crawl_id", "parent_id", "path", "is_folder", "size_bytes", "modified_at",
                   "listed_at"]


def quarantine_listing_rows(listing: DataFrame) -> DataFrame:
    """Every listing row with the reason it is quarantined, or null when it is clean.

    Copies are counted by an aggregation over all columns (partially aggregated before the
    shuffle) and expanded back, so a key with many copies is never sorted in one task.
    The first copy is judged by the rules; later copies are 'duplicate'.
    """
    counted = listing.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    expanded = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_copies").cast("int"))))
    reason = F.when(F.col("copy") > 1, F.lit("duplicate")).otherwise(listing_row_reason())
    return expanded.select(*LISTING_COLUMNS, reason.alias("reason"))


def folder_statistics(snapshot: DataFrame) -> DataFrame:
    """Per current folder: its direct files by type, bytes and size spread."""
    files = snapshot.where(~F.col("is_folder")).select(
        "parent_id", "size_bytes", document_flag().cast("long").alias("is_doc"))
    per_parent = files.groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("is_doc").alias("n_documents"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("max_bytes"),
        F.sum(F.col("size_bytes").isNull().cast("long")).alias("n_unknown_size"))
    folders = snapshot.where(F.col("is_folder")).select("entry_id", "path")
    j = folders.join(per_parent, folders.entry_id == per_parent.parent_id, "left")
    return j.select(
        "entry_id", "path",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_documents", F.lit(0)).cast("long").alias("n_documents"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
        F.col("max_bytes").cast("long").alias("max_bytes"),
        F.coalesce("n_unknown_size", F.lit(0)).cast("long").alias("n_unknown_size"))


def folder_subtree_totals(snapshot: DataFrame, materialize: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Per current folder: files, folders and bytes of its whole subtree, and its depth.

    The subtree of folder A holds exactly the direct children of A and of every folder
    below A.  So each folder's direct totals are computed once (one aggregation over all
    entries) and then carried up the folder tree, one parent link per round; only folders
    move between rounds, never files.  ``materialize(df, name)`` writes each round's
    frontier to shared storage, which bounds the plan's lineage.  A chain ends at the root, or
    where it would meet a folder it has passed; so each entry counts once even if parent links
    form a cycle, whose folders get a null depth.
    """
    nodes = snapshot.select("entry_id", "parent_id", "is_folder", "size_bytes")
    direct = nodes.where(F.col("parent_id").isNotNull()).groupBy(F.col("parent_id").alias("owner")).agg(
        F.sum((~F.col("is_folder")).cast("long")).alias("d_files"),
        F.sum(F.col("is_folder").cast("long")).alias("d_folders"),
        F.sum("size_bytes").alias("d_bytes"))
    folders = snapshot.where(F.col("is_folder")).select("entry_id", F.col("parent_id").alias("folder_parent"),
                                                        "path")
    links = nodes.select(F.col("entry_id").alias("next_id"), F.col("parent_id").alias("next_parent"))

    start = (folders.join(direct, F.col("entry_id") == F.col("owner"), "left")
             .select(F.col("entry_id").alias("folder_id"),
                     F.col("entry_id").alias("anc"),
                     F.col("folder_parent").alias("anc_parent"),
                     F.lit(0).alias("dist"),
                     F.array("entry_id").alias("passed"),
                     F.coalesce("d_files", F.lit(0)).alias("d_files"),
                     F.coalesce("d_folders", F.lit(0)).alias("d_folders"),
                     F.coalesce("d_bytes", F.lit(0)).alias("d_bytes")))
    frontier = materialize(start, "subtree_round_0")
    contributions = []
    depths = []
    rounds = 0
    while True:
        contributions.append(frontier.groupBy("anc").agg(
            F.sum("d_files").alias("n_files"), F.sum("d_folders").alias("n_folders"),
            F.sum("d_bytes").alias("total_bytes")))
        depths.append(frontier.where(F.col("anc_parent").isNull())
                      .select("folder_id", F.col("dist").alias("depth")))
        step = (frontier.where(F.col("anc_parent").isNotNull())
                .join(links, F.col("anc_parent") == F.col("next_id"), "inner")
                .where(~F.array_contains("passed", F.col("next_id")))
                .select("folder_id", F.col("next_id").alias("anc"), F.col("next_parent").alias("anc_parent"),
                        (F.col("dist") + 1).alias("dist"),
                        F.array_append("passed", F.col("next_id")).alias("passed"), "d_files", "d_folders", "d_bytes"))
        rounds += 1
        frontier = materialize(step, f"subtree_round_{rounds}")
        if frontier.isEmpty():
            break

    totals = contributions[0]
    for c in contributions[1:]:
        totals = totals.unionByName(c)
    totals = totals.groupBy("anc").agg(
        F.sum("n_files").alias("n_files"), F.sum("n_folders").alias("n_folders"),
        F.sum("total_bytes").alias("total_bytes"))
    depth = depths[0]
    for d in depths[1:]:
        depth = depth.unionByName(d)

    return (folders.join(totals, F.col("entry_id") == F.col("anc"), "left")
            .join(depth, F.col("entry_id") == F.col("folder_id"), "left")
            .select("entry_id", "path",
                    F.col("depth").cast("int").alias("depth"),
                    F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
                    F.coalesce("n_folders", F.lit(0)).cast("long").alias("n_folders"),
                    F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes")))


def approx_size_quantiles(snapshot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile file size per lower-cased extension.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so a large
    extension group is summarised, never sorted in one task.  Rank error is at most
    n / accuracy.
    """
    files = snapshot.where(~F.col("is_folder") & F.col("size_bytes").isNotNull()).select(
        lower_extension("path").alias("ext"), "size_bytes")
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    return (files.groupBy("ext").agg(F.count(F.lit(1)).alias("n_files"), q.alias("q"))
            .select("ext", "n_files",
                    F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99")))
