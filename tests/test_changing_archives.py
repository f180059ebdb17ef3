"""Archives that change or are damaged: new crawls in one session, folder cycles, entries without a parent."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfmark.functions.porter import porter_stem
from shelfmark.operators.labels import upsert_current_labels
from shelfmark.operators.listing import folder_subtree_totals
from shelfmark.plans import text
from shelfmark.session import checkpoint_root
from shelfmark.sources.tables import FOLDER_LISTING


def listing(spark, rows):
    """Made-up listing rows from (entry_id, crawl_id, parent_id, path, is_folder, size_bytes)."""
    return (spark.createDataFrame(rows, "entry_id long, crawl_id int, parent_id long, path string, is_folder boolean, size_bytes long")
            .withColumn("modified_at", F.lit(None).cast("timestamp"))
            .withColumn("listed_at", F.to_timestamp(F.concat(F.lit("2026-0"), "crawl_id", F.lit("-01")))).select(FOLDER_LISTING.names))


def test_each_entry_counts_once_in_a_folder_cycle(spark):
    checkpoint_root(spark)
    rows = listing(spark, [(1, 1, 2, "/a", True, None), (2, 1, 1, "/b", True, None), (3, 1, 1, "/a/x.pdf", False, 10)])
    found = {r["entry_id"]: (r["depth"], r["n_files"], r["n_folders"], r["total_bytes"])
             for r in folder_subtree_totals(rows, lambda df, _: df.checkpoint()).collect()}
    assert found == {1: (None, 1, 2, 10), 2: (None, 1, 2, 10)}


def test_hierarchy_view_has_the_group_without_a_parent(spark, data_root):
    view = text.hierarchy_view(spark, os.path.join(data_root, "odd"))
    assert view.where("owner = 'folder' and owner_id is null").count() > 0


def test_late_rows_update_the_row_count(spark):
    schema = ("document_name string, location string, sheet_row long, category1 string, category2 string, "
              "category3 string, entered_at timestamp, n_rows long")
    old, new = (spark.createDataFrame([("a", "b", 1, "c", None, None, None, n)], schema) for n in (1, 2))
    assert upsert_current_labels(old, new).first()["n_rows"] == 2


def test_stemming_a_very_long_run_of_y():
    assert porter_stem("y" * 1200 + "ness").startswith("yyy")
    assert [porter_stem(w) for w in ("happy", "syzygy", "toy")] == ["happi", "syzygi", "toi"]
