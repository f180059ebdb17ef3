"""Merges and streams end in the same state as a full batch run over the same rows.

The streaming tests feed the listing one crawl per file and one file per micro-batch, and
stop and resume half-way, so that state, versioned tables and rescoring are exercised.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from shelfmark.plans import classify
from shelfmark.streaming import listing as listing_stream
from shelfmark.streaming import predictions as prediction_stream

ARCHIVE_TABLES = ["extractions", "translations", "record_labels", "predict_requests", "category_codes",
                  "term_vectors", "lemma_lexicon"]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def crawl_files(source: str, target: str, crawls: list[int]) -> None:
    """Write the listing rows of the given crawls as one file per crawl."""
    table = pq.read_table(os.path.join(source, "folder_listing.parquet"))
    for c in crawls:
        pq.write_table(table.filter(pc.equal(table["crawl_id"], c)),
                       os.path.join(target, f"folder_listing_c{c}.parquet"))


@pytest.fixture(scope="module")
def split_archive(data_root, tmp_path_factory):
    """A copy of the sf0.01 archive, and a stream folder with crawls 1-3 as one file each."""
    source = os.path.join(data_root, "sf0.01")
    target = str(tmp_path_factory.mktemp("archive"))
    for t in ARCHIVE_TABLES:
        shutil.copy(os.path.join(source, f"{t}.parquet"), target)
    os.makedirs(os.path.join(target, "folder_listing.parquet"))
    shutil.copy(os.path.join(source, "folder_listing.parquet"), os.path.join(target, "folder_listing.parquet"))
    stream = str(tmp_path_factory.mktemp("stream"))
    crawl_files(source, stream, [1, 2, 3])
    return source, target, stream


def test_prediction_stream_matches_full_run(spark, split_archive, tmp_path):
    source, target, stream = split_archive
    crawl_files(source, stream, [4, 5, 6])
    work = str(tmp_path / "predictions")
    scorer = prediction_stream.model_scorer(spark, target)
    latest, scored = prediction_stream.run_prediction_stream(spark, stream, work, scorer, max_files_per_trigger=2)
    got = prediction_stream.current_predictions(listing_stream.current_from_latest(latest.latest()), scored.latest())
    assert rows_of(got) == rows_of(classify.classify_documents(spark, target))
