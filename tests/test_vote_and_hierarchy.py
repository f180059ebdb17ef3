"""Learned vote weights, folder scores, node kinds and labels by location on the smallest archive."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from shelfmark.ml.folder_scores import hierarchy_scores
from shelfmark.operators import documents as doc_ops
from shelfmark.plans import classify, labels, training, weights
from shelfmark.plans.corpus import Corpus


@pytest.fixture(scope="module")
def source_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_hits_equal_those_of_the_vote(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["category1", "category2"]), rng.randrange(3), *([rng.choice([0.1, 0.2, 0.5]) for _ in range(3)] for _ in range(3)))
            for _ in range(700)]
    scores = spark.createDataFrame(rows, "target string, label_index long, p_text array<double>, p_properties array<double>, p_hierarchy array<double>")
    candidates = [(0.2, 0.4, 0.4), (1.0, 0.0, 0.0), (0.05, 0.9, 0.05)]
    found = {(r["target"], r["candidate"]): (r["hits"], r["n_rows"]) for r in weights.count_hits(scores, candidates).collect()}
    p = [F.col(c) for c in ("p_text", "p_properties", "p_hierarchy")]
    for i, w in enumerate(candidates):
        right = (training.vote_index(training.vote(p, w)) == F.col("label_index")).cast("long")
        for r in scores.groupBy("target").agg(F.sum(right).alias("hits"), F.count(F.lit(1)).alias("n")).collect():
            assert found[r["target"], i] == (r["hits"], r["n"])


def test_the_nearest_of_equal_weights_is_chosen():
    grid = weights.weight_grid()
    assert len(grid) == 231 and all(sum(w) == pytest.approx(1) and min(w) >= 0 for w in grid)
    assert weights.choose_weights({}, grid) == (0.2, 0.4, 0.4)
    assert weights.choose_weights({7: 3, 200: 4}, grid) == grid[200]


def test_tuned_weights_are_no_worse_where_they_were_chosen(spark, source_dir):
    rows = {(r["target"], r["scheme"]): r for r in weights.tune_vote_weights(spark, source_dir).collect()}
    n_test = {r["target"]: r["n_test"] for r in training.train_ensemble(spark, source_dir).where("view = 'vote'").collect()}
    assert len(rows) == 4
    for t in labels.TARGETS:
        tuned, reference = rows[t, "tuned"], rows[t, "reference"]
        assert tuned["choice_accuracy"] >= reference["choice_accuracy"]
        assert tuned["n_test"] == reference["n_test"] == n_test[t]
        assert (reference["w_text"], reference["w_properties"], reference["w_hierarchy"]) == (0.2, 0.4, 0.4)
        assert tuned["w_text"] + tuned["w_properties"] + tuned["w_hierarchy"] == pytest.approx(1)
    scores = Corpus.of(spark, source_dir).stored("weight_scores", None)
    assert scores.groupBy("entry_id").agg(F.countDistinct("split").alias("n")).where("n > 1").isEmpty()


def test_folder_scores_give_the_models_own_probabilities(spark, source_dir):
    corpus = Corpus.of(spark, source_dir)
    models = {t: training.ensemble_models(corpus)["hierarchy", t] for t in labels.TARGETS}
    docs = corpus.document_table().withColumn("parent_id", F.when(F.col("entry_id") % 5 > 0, F.col("parent_id")).otherwise(-1))
    for folders in (training.all_folder_names(corpus), doc_ops.folder_names(corpus.current_files())):
        found = hierarchy_scores(docs, folders, models)
        for t, model in models.items():
            whole = model.score(docs, folders).select("entry_id", "probability")
            apart = F.array_max(F.zip_with("probability", f"p_hierarchy_{t}", lambda a, b: F.abs(a - b)))
            both = found.join(whole, "entry_id").agg(F.max(apart), F.count(F.lit(1))).first()
            assert both[0] < 1e-9 and both[1] == docs.count()


def test_labels_by_location_cover_every_document(spark, source_dir):
    rows = classify.classify_documents_by_location(spark, source_dir)
    corpus = Corpus.of(spark, source_dir)
    assert sorted(r[0] for r in rows.select("entry_id").collect()) == sorted(r[0] for r in corpus.documents().select("entry_id").collect())
    assert rows.where("category1 is null or category2 is null").isEmpty()
