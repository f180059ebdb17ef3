"""Explained labels against scoring each document again with single words taken out."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from shelfmark.functions.text import normalize_tokens, tokenize
from shelfmark.ml.explain import lost_probability, word_bucket
from shelfmark.operators import documents as doc_ops
from shelfmark.plans import classify, explanations, training
from shelfmark.plans.corpus import Corpus


def test_buckets_equal_those_of_the_featuriser(spark):
    words = ["", "a", "ab", "abc", "abcd", "abcde", "straße", "日本語", "𝒳y", "x" * 99]
    hashing = HashingTF(numFeatures=10000)
    assert [word_bucket(w) for w in words] == [hashing.indexOf(w) for w in words]


def test_lost_probability_equals_scoring_again():
    rng = np.random.default_rng(5)
    for scale in (1, 50, 3000):
        scores, removed = rng.normal(size=(6, 4)) * scale, rng.normal(size=(9, 4)) * scale
        classes = rng.integers(0, 4, 6)

        def probability(s, c):
            e = np.exp(s - s.max())
            return e[c] / e.sum()

        expected = [[probability(s, c) - probability(s - r, c) for r in removed] for s, c in zip(scores, classes)]
        assert np.allclose(lost_probability(scores, classes, removed), expected, atol=1e-12)
    only_class = lost_probability(np.array([[np.inf]]), np.array([0]), np.array([[2.0]]))
    assert only_class.tolist() == [[0.0]]


def test_top_words_equal_those_found_by_taking_words_out(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.001")
    corpus = Corpus.of(spark, source_dir)
    rows = defaultdict(list)
    for r in explanations.explain_labels(spark, source_dir).orderBy("entry_id", "position").collect():
        rows[r["entry_id"]].append(r)
    labels = {r["entry_id"]: r["category1"] for r in classify.classify_documents(spark, source_dir).collect()}
    assert set(rows) <= set(labels)
    for entry_id, own in rows.items():
        assert [r["position"] for r in own] == list(range(1, len(own) + 1)) and len(own) <= 5
        assert {r["category1"] for r in own} == {labels[entry_id]}
        assert all(0 < r["effect"] <= (0.2 if r["source"] == "text" else 0.4) for r in own)

    # Some documents, each once as it is and once without each word of each source.
    chosen = sorted(labels)[::max(1, len(labels) // 6)]
    docs = (corpus.document_table().where(F.col("entry_id").isin(chosen)).join(corpus.text_view_tokens(), "entry_id")
            .withColumn("path_words", normalize_tokens(tokenize(F.array_join("filepath", " "))))
            .withColumn("name_words", normalize_tokens(tokenize("filename"))))
    names = doc_ops.folder_names(corpus.current_files()).select("parent_id", normalize_tokens(tokenize("name")).alias("words"))
    beside = defaultdict(list)
    for r in names.collect():
        beside[r["parent_id"]].append(r["words"])
    variants, folders = [], []
    for d in docs.collect():
        sources = {"text": d["text_tokens"] if d["translatedtext"] is not None else [], "folders": d["path_words"], "name": d["name_words"],
                   "neighbours": [w for name in beside[d["parent_id"]] for w in name]}
        for source, word in [(None, None)] + [(s, w) for s, words in sources.items() for w in sorted(set(words))]:
            left = {s: [w for w in words if s != source or w != word] for s, words in sources.items()}
            own_text = left["text"] if d["translatedtext"] is not None else d["text_tokens"]
            variants.append((len(variants), d["entry_id"], source, word, own_text, [" ".join(left["folders"])], " ".join(left["name"]),
                             d["filetype"], d["filesize"], len(variants)))
            folders.append((len(folders), " ".join(left["neighbours"])))
    variants = spark.createDataFrame(variants, "variant long, entry_id long, source string, word string, text_tokens array<string>, "
                                               "filepath array<string>, filename string, filetype double, filesize long, parent_id long")
    folders = spark.createDataFrame(folders, "parent_id long, name string")
    models = training.ensemble_models(corpus)
    value = defaultdict(float)
    for view, weight in zip(("text", "properties", "hierarchy"), (0.2, 0.4, 0.4)):
        model = models[view, "category1"]
        for r in model.score(variants, folders, ["variant", "entry_id"]).collect():
            value[r["variant"]] += weight * r["probability"][model.labels.index(labels[r["entry_id"]])]
    whole, found = {}, defaultdict(dict)
    for r in variants.select("variant", "entry_id", "source", "word").orderBy("variant").collect():
        if r["source"] is None:
            whole[r["entry_id"]] = value[r["variant"]]
        else:
            found[r["entry_id"]][r["source"], r["word"]] = whole[r["entry_id"]] - value[r["variant"]]
    for entry_id in chosen:
        for r in rows[entry_id]:
            assert found[entry_id][r["source"], r["word"]] == pytest.approx(r["effect"], abs=1e-9)
        best = sorted((e for e in found[entry_id].values() if e > 1e-9), reverse=True)[:5]
        assert [r["effect"] for r in rows[entry_id] if r["effect"] > 1e-9] == pytest.approx(best, abs=1e-9)
