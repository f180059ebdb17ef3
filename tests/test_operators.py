"""Hand-computed cases for the column functions and operators, on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from shelfmark.functions.paths import base_name, file_type_code, folder_parts, is_document_name
from shelfmark.functions.porter import porter_stem
from shelfmark.functions.text import normalize_tokens, remove_stop_words, split_sentences, tokenize
from shelfmark.ml.models import Featurizer, fit_view_model
from shelfmark.operators.labels import class_counts, class_totals
from shelfmark.operators import documents as doc_ops
from shelfmark.operators import labels as label_ops
from shelfmark.operators.extraction import flatten, usable_text_layer
from shelfmark.operators.terms import idf_value
from shelfmark.plans.labels import class_dictionary
from shelfmark.plans.training import vote, vote_index
from shelfmark.sources.io import write_dataset


def one(df, col):
    return df.select(col).first()[0]


def test_path_properties(spark):
    df = spark.createDataFrame([("/a//b/x.tar.pdf",)], "path string")
    row = df.select(base_name("path"), folder_parts("path"), file_type_code("path")).first()
    assert row[0] == "x.tar.pdf"
    assert row[1] == ["a", "b"]
    assert row[2] == 0.0


def test_file_type_codes_are_case_sensitive(spark):
    df = spark.createDataFrame([("x.docx",), ("x.doc",), ("x.PDF",), ("readme",)], "path string")
    assert [r[0] for r in df.select(file_type_code("path")).collect()] == [1.0, 2.0, 2.0, 2.0]


def test_document_names(spark):
    names = ["x.pdf", "y z.docx", "w.doc", "U.PDF", ".d.pdf", "n.txt", "x.tar.pdf", "notes"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r[0]: r[1] for r in df.select("name", is_document_name("name")).collect()}
    assert got == {"x.pdf": True, "y z.docx": True, "w.doc": True, "U.PDF": False, ".d.pdf": False,
                   "n.txt": False, "x.tar.pdf": True, "notes": False}


def test_folder_siblings_hold_every_entry(spark):
    rows = [(1, None, "/r", True), (2, 1, "/r/a.pdf", False), (3, 1, "/r/n.txt", False),
            (4, 1, "/r/sub", True), (5, 4, "/r/sub/b.doc", False)]
    snap = spark.createDataFrame(rows, "entry_id bigint, parent_id bigint, path string, is_folder boolean")
    got = {r["parent_id"]: r["adj_nodes"] for r in doc_ops.folder_siblings(snap).collect()}
    assert got == {1: ["a.pdf", "n.txt", "sub"], 4: ["b.doc"]}


def test_tokenize_and_normalize(spark):
    df = spark.createDataFrame([("Annual_Report-2019.pdf (Été) 42",)], "t string")
    assert one(df, normalize_tokens(tokenize("t"))) == ["annualreportpdf", "été"]
    assert one(df, tokenize("t")) == ["Annual_Report-2019.pdf", "(", "Été", ")", "42"]


def test_null_text_tokenizes_to_nothing(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert one(df, tokenize("t")) == []


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "plan", "The", "plan"],)], "w array<string>")
    assert one(df, remove_stop_words("w")) == ["plan", "plan"]


@pytest.mark.parametrize("word,stem", [("caresses", "caress"), ("ponies", "poni"), ("motoring", "motor"),
                                       ("hopping", "hop"), ("relational", "relat"), ("generalization", "gener")])
def test_porter_stems(word, stem):
    assert porter_stem(word) == stem


def test_sentences_keep_punctuation(spark):
    df = spark.createDataFrame([("First one. Second?  Third!\nlast",)], "t string")
    assert one(df, split_sentences("t")) == ["First one.", "Second?", "Third!", "last"]


def test_flatten_replaces_line_feeds(spark):
    df = spark.createDataFrame([("a\nb", "plain"), ("x     y", "text_layer")], "t string, s string")
    rows = df.select(flatten(F.col("t"), F.col("s"), ""), flatten(F.col("t"), F.col("s"), " ")).collect()
    assert [tuple(r) for r in rows] == [("ab", "a b"), ("x  y", "x  y")]


def test_scanned_text_layer_rule(spark):
    cases = [(None, False), ("", False), ("one two three four five six seven eight nine", False),
             ("one two three four five six seven eight nine ten", True), ("1 2 3 4 5 6 7 8 9 10", False)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [bool(r[0]) for r in df.select(F.coalesce(usable_text_layer(F.col("t")), F.lit(False))).collect()]
    assert got == [u for _, u in cases]


def test_missing_categories_are_filled(spark):
    rows = [(1, "a.pdf", "records\\Audit\\", None, "", None)]
    labels = spark.createDataFrame(rows, "sheet_row bigint, document_name string, location string, "
                                         "category1 string, category2 string, entered_at timestamp")
    r = label_ops.prepare_label_table(labels).first()
    assert r["category1"] == "NotSpecified"
    assert r["category2"] == ""
    assert r["location_parts"] == ["records", "Audit", ""]


def test_name_join_multiplies(spark):
    docs = spark.createDataFrame(
        [(1, "m.docx", 1.0, 10, "t", 5), (2, "m.docx", 1.0, 20, None, 6)],
        "entry_id bigint, filename string, filetype double, filesize bigint, translatedtext string, "
        "parent_id bigint")
    labels = spark.createDataFrame([(10, "m.docx", "a", "X", None), (11, "m.docx", "b", "Y", "Z")],
                                   "sheet_row bigint, document_name string, location string, category1 string, "
                                   "category2 string")
    out = label_ops.join_labels(docs, labels)
    assert out.count() == 4
    assert {r["translatedtext"] for r in out.collect()} == {"t", "NotSpecified"}


def test_idf_values(spark):
    df = spark.createDataFrame([(10, 5), (10, 4)], "n bigint, d bigint")
    got = [r[0] for r in df.select(idf_value(F.col("n"), F.col("d"))).collect()]
    assert got[0] == pytest.approx(math.log(11 / 6))
    assert got[1] == 0.0


def test_class_dictionary_orders_by_frequency_then_name(spark):
    values = ["c", "b", "b", "a", "z", "z"]
    rows = spark.createDataFrame([(v, "x") for v in values], "category1 string, category2 string")
    d = class_dictionary(rows).where(F.col("target") == "category1").orderBy("class_index").collect()
    assert [(r["label"], r["class_index"]) for r in d] == [("b", 0.0), ("z", 1.0), ("a", 2.0), ("c", 3.0)]


def test_vote_weights_and_ties(spark):
    df = spark.createDataFrame([([.6, .3, .1], [.4, .35, .25], [.05, .9, .05])],
                               "t array<double>, p array<double>, h array<double>")
    cols = [F.col("t"), F.col("p"), F.col("h")]
    r = df.select(vote(cols).alias("v"), vote_index(vote(cols)).alias("i"),
                  vote_index(vote(cols, (1.0, 2.0, 0.0))).alias("j")).first()
    assert list(r["v"]) == pytest.approx([.30, .56, .14])
    assert r["i"] == 1.0
    assert r["j"] == 0.0
    tie = spark.createDataFrame([([.1, .45, .45],)], "v array<double>")
    assert one(tie, vote_index(F.col("v"))) == 1.0


def test_csv_round_trip_keeps_quotes_and_nulls(spark, tmp_path):
    rows = [(1, 'He said "yes", then\r\nleft', ["a", "b,c"]), (2, "", []), (3, None, None)]
    df = spark.createDataFrame(rows, "id bigint, text string, parts array<string>")
    back = write_dataset(df, str(tmp_path / "p"), str(tmp_path / "c"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        (a, b, c) for a, b, c in rows)


def test_label_sheet_export_round_trip(spark, tmp_path):
    from shelfmark.sources.label_sheet import read_label_sheet_csv

    csv = tmp_path / "sheet.csv"
    csv.write_text('Document Name,Location,Category 1 (Mandatory),Category 2 (Optional),Category 3 (Optional)\n'
                   '"Plan, ""final"".docx","records\\Audit\\",Audit,,Keep 7y\n'
                   '"Minutes.docx","records\\Board",Governance,"Two\nlines",\n', encoding="utf-8")
    rows = read_label_sheet_csv(spark, str(csv)).collect()
    assert [tuple(r) for r in rows] == [
        ('Plan, "final".docx', "records\\Audit\\", "Audit", "NotSpecified"),
        ("Minutes.docx", "records\\Board", "Governance", "Two\nlines")]
    kept = read_label_sheet_csv(spark, str(csv), keep_retention=True, fill=None).collect()
    assert kept[0]["category3"] == "Keep 7y" and kept[1]["category3"] is None


def test_a_weighted_row_counts_as_several_equal_rows(spark):
    times = {0: 1, 1: 7, 2: 1, 3: 2, 4: 30, 5: 1}
    rows = [(i, "ab"[i % 2], Vectors.dense([float(i), float(i * i % 5)]), n) for i, n in times.items()]
    once = spark.createDataFrame(rows, ["id", "target", "features", "n_rows"])
    repeated = once.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int")))).drop("_n", "n_rows")
    stand_in = Featurizer("text", None, None, "counts", True)
    found = [{r["id"]: list(r["probability"]) for r in fit_view_model(stand_in, train, "target", ["a", "b"])
              .predict_features(once, ["id"]).collect()} for train in (once, repeated)]
    assert all(found[0][i] == pytest.approx(found[1][i], abs=1e-4) for i in times)


def test_a_shared_name_gives_one_entry_per_class(spark):
    sheet = spark.createDataFrame([("Untitled.pdf", "A", None)] * 3 + [("Untitled.pdf", "B", "x"), ("Plan.pdf", None, "x")],
                                  "document_name string, category1 string, category2 string")
    counts = class_counts(sheet, ["document_name"], ("category1", "category2"))
    assert {r["document_name"]: ([tuple(c) for c in r["category1"]], [tuple(c) for c in r["category2"]]) for r in counts.collect()} == {
        "Untitled.pdf": ([("A", 3), ("B", 1)], [("NotSpecified", 3), ("x", 1)]), "Plan.pdf": ([("NotSpecified", 1)], [("x", 1)])}
    totals = {(r["target"], r["label"]): r["n_rows"] for r in class_totals(counts, ("category1", "category2")).collect()}
    assert totals == {("category1", "A"): 3, ("category1", "B"): 1, ("category1", "NotSpecified"): 1,
                      ("category2", "NotSpecified"): 3, ("category2", "x"): 2}
