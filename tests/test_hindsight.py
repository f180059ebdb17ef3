"""Labels judged by models that never saw them, and models tested month by month, on the smaller archives."""

from __future__ import annotations

import os

import pytest

from shelfmark.plans import labels, text, training


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def source_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_vote_rows_name_the_top_class(spark):
    rows = [(1, "category1", v, p) for v, p in (("text", [0.9, 0.1]), ("properties", [0.2, 0.8]), ("hierarchy", [0.4, 0.6]))]
    scores = spark.createDataFrame(rows, "entry_id long, target string, view string, probability array<double>")
    r = training.vote_rows(scores, {"category1": ["a", "b"]}, ["entry_id", "target"]).first()
    assert r["prediction"] == "b" and r["probability"] == pytest.approx([0.42, 0.58])
