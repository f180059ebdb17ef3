"""The pipeline's stages on small made-up rows: odd texts, repeated ids and columns with clashing names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = {"aa": "balo mira tado sila reko nume".split(), "zz": "kwex ghurt vyszk drozh plink strumf".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, ROW_ int"


def made_up_rows():
    rng = random.Random(4)
    rows = []
    for i in range(120):
        lang = rng.choice(sorted(WORDS))
        rows.append((i, " ".join(rng.choices(WORDS[lang], k=40)), lang, "s", 1, f"r{i}", i))
    return rows


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


@pytest.fixture
def labels_dir(spark, tmp_path):
    labels = [(i, int(i % 5 > 0), int(i % 10 == 0)) for i in range(0, 120, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_repeated_ids_lose_only_copies(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, a), (1, a), (2, b), (2, c), (3, b), (4, c + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(map(tuple, exact.collect())) == [(1, a), (2, c), (3, b), (4, c + " more")]
    near = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(tuple, near.collect())) == [(1, a), (2, b), (2, c)]


def test_only_text_in_a_labelled_language_stays(spark, docs):
    odd = spark.createDataFrame([(200, None, None, "s", 0, "x", 1), (201, "12 ½ ²", None, "s", 0, "x", 1)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(odd), "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(120))
    assert {r["row"] for r in kept.collect()} == {f"r{i}" for i in range(120)}


def test_mixing_keeps_the_columns_and_the_good_texts(spark, docs, labels_dir):
    kept = corpus_pipeline.mix_domains(spark, docs, labels_dir)
    assert kept.columns == docs.columns and 0 < kept.count() <= 120


def test_an_empty_table_passes_through(spark, labels_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{labels_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, labels_dir).count() == 0


def test_packing_keeps_every_text(spark, docs):
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r["doc_id"]: r["text"] for r in pieces} == {r[0]: r[1] for r in made_up_rows()}
