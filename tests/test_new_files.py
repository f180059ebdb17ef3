"""Text layers of pdf files, and labels for newly arrived files."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

from shelfmark.functions.pdf import read_pdf_text
from shelfmark.operators.decoding import extract_text, text_layer
from shelfmark.plans import new_files, training


def make_pdf(pages: list[bytes], packed: bool) -> bytes:
    """A small pdf made up for the test, whose pages are stored last to first."""
    kids = b" ".join(b"%d 0 R" % (10 + 2 * i) for i in range(len(pages)))
    parts = [b"1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj", b"2 0 obj\n<< /Type /Pages /Kids [%s] >>\nendobj" % kids]
    for i, page in reversed(list(enumerate(pages))):
        data = zlib.compress(page) if packed else page
        kind = b"/Filter /FlateDecode " if packed else b""
        parts.append(b"%d 0 obj\n<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>\nendobj" % (10 + 2 * i, 11 + 2 * i))
        parts.append(b"%d 0 obj\n<< %s/Length %d >>\nstream\n%s\nendstream\nendobj" % (11 + 2 * i, kind, len(data), data))
    return b"%PDF-1.4\n" + b"\n".join(parts) + b"\ntrailer << /Root 1 0 R >>\n%%EOF\n"


FIRST = b"BT /F1 10 Tf 14 TL 50 790 Td\n(Caf\xe9 \\(old\\) a\\\\b (see T* ' 9)) Tj T*\n[(spl) -20 (it)] TJ T*\n<4869> Tj T*\n(\\101) ' ET"


@pytest.mark.parametrize("packed", [True, False])
def test_pages_come_in_page_order(packed):
    data = make_pdf([FIRST, b"BT 50 790 Td (second page) Tj ET", b"q /Im0 Do Q"], packed)
    assert read_pdf_text(data) == "Caf\u00e9 (old) a\\b (see T* ' 9)\nsplit\nHi\n\nA\nsecond page\n"


def test_cut_or_scanned_files_have_no_text_layer():
    long_text = b"BT (one two three four five six seven eight nine ten) Tj ET"
    whole = make_pdf([long_text], True)
    assert text_layer(whole) == "one two three four five six seven eight nine ten"
    assert text_layer(whole[:-40]) is None
    assert text_layer(make_pdf([b"BT (Page 1 of 1) Tj ET"], False)) is None
    with pytest.raises(ValueError):
        text_layer(b"<html>not found</html>")


def test_scans_go_to_the_given_ocr(spark):
    # Made-up file bytes.
    rows = [(1, "/a/x.pdf", make_pdf([b"q Q"], False)), (2, "/a/y.pdf", None), (3, "/a/z.pdf", b"no pdf")]
    files = spark.createDataFrame(rows, "entry_id long, path string, content binary")
    found = {r["entry_id"]: (r["method"], r["text"], r["error"]) for r in
             extract_text(files, {"ocr": lambda data: "read"}, keep=["entry_id"]).collect()}
    assert found == {1: ("ocr", "read", None), 2: ("ocr", None, "no content"), 3: ("ocr", None, "ValueError: not a pdf file")}


def test_new_files_get_labels_of_the_dictionary(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.001")
    texts = new_files.extract_text(spark, source_dir)
    labelled = new_files.label_new_files(spark, source_dir)
    assert texts.where("(text is null) = (error is null)").isEmpty()
    for method in ("text_layer", "docx", "plain"):
        assert not texts.where((F.col("method") == method) & F.col("text").isNotNull()).isEmpty()
    rows = labelled.collect()
    assert sorted(r["entry_id"] for r in rows) == sorted(r["entry_id"] for r in texts.select("entry_id").collect())
    assert {r["entry_id"] for r in rows if r["has_text"]} == {r["entry_id"] for r in texts.where("text is not null").collect()}
    names = {(r["target"], r["label"]) for r in training.label_dictionary(spark, source_dir).collect()}
    assert {(t, r[t]) for r in rows for t in ("category1", "category2")} <= names
