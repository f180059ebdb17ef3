"""Label rows follow the file they meant, not the place they name, on a small made-up archive."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfmark.operators.label_history import relink_moved_labels


def test_labels_follow_their_files(spark):
    # a.pdf moves from /r/old to /r/new after crawl 1; file 2 takes its old place in crawl 3; 4 and 5 share a place.
    seen = {1: {1: "/r/old/a.pdf", 3: "/r/old/gone.pdf", 5: "/r/two.pdf", 4: "/r/two.pdf"},
            2: {1: "/r/new/a.pdf", 4: "/r/two.pdf"},
            3: {1: "/r/new/a.pdf", 2: "/r/old/a.pdf", 4: "/r/two.pdf", 5: "/r/late.pdf"}}
    rows = [(entry, crawl, path, False, f"2026-0{crawl}-05") for crawl, files in seen.items() for entry, path in files.items()]
    rows += rows[:2] + [(9, 1, "/r/old", True, "2026-01-05"), (1, 1, "/r/old/a.pdf", False, "2026-01-20")]
    listing = (spark.createDataFrame(rows, "entry_id long, crawl_id int, path string, is_folder boolean, day string")
               .withColumn("listed_at", F.to_timestamp("day")))
    entered = [(1, "a.pdf", "r\\old\\", "2026-01-05"), (2, "a.pdf", "r\\old", "2026-02-20"), (3, "a.pdf", "r\\old", "2026-03-05"),
               (4, "a.pdf", "r\\old", "2026-01-04"), (5, "a.pdf", "r\\new", "2026-01-30"), (6, "gone.pdf", "r\\old", "2026-04-01"),
               (7, "two.pdf", "r", "2026-01-06"), (8, "late.pdf", "r", "2026-05-01"), (9, "old", "r", "2026-05-01")]
    labels = (spark.createDataFrame([(*r, f"c{r[0]}", None) for r in entered], "sheet_row long, document_name string, location string, day string, "
                                                                               "category1 string, category2 string")
              .withColumn("entered_at", F.to_timestamp("day")))
    documents = listing.where("crawl_id = 3 and not is_folder").select("entry_id", "path")
    found = relink_moved_labels(listing, labels, documents).collect()
    assert {r["sheet_row"]: (r["entry_id"], r["crawl_id"], r["current_path"], r["moved"]) for r in found} == {
        1: (1, 1, "/r/new/a.pdf", True),  # entered as the crawl began
        2: (1, 1, "/r/new/a.pdf", True),  # crawl 2 lists nothing there, so crawl 1 counts
        3: (2, 3, "/r/old/a.pdf", False),  # by then another file has the place
        7: (4, 1, "/r/two.pdf", False), 8: (5, 3, "/r/late.pdf", False)}
    assert len(found) == 5 and all(r["category1"] == f"c{r['sheet_row']}" for r in found)
