"""File listing and decoding, and the batch-encoder operators, on files and rows built here."""

from __future__ import annotations

import io
import zipfile

import numpy as np
import pytest

from shelfmark.operators import decoding, encoders

WORD_NS = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def make_docx(paragraphs: list[str]) -> bytes:
    body = "".join(f"<w:p><w:r><w:t>{p}</w:t></w:r></w:p>" for p in paragraphs)
    xml = f'<w:document xmlns:w="{WORD_NS}"><w:body>{body}</w:body></w:document>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


@pytest.fixture()
def file_tree(tmp_path):
    # Made-up files for the test; bad.docx and latin1.doc are deliberately undecodable.
    files = {
        "x.pdf": b"%PDF-1.4 scanned",
        "a b/y z.docx": make_docx(["Plan 2020", "Second paragraph"]),
        "a b/c/w.doc": "Le plan annuel".encode(),
        "U.PDF": b"%PDF upper case",
        "_h.pdf": b"%PDF hidden",
        ".d.pdf": b"%PDF dot",
        "n.txt": b"not a document",
        "a b/bad.docx": b"PK\x03\x04 corrupt on purpose",
        "a b/latin1.doc": "caf\xe9".encode("latin-1"),
    }
    for name, data in files.items():
        p = tmp_path / name
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(data)
    return tmp_path


def test_scan_lists_document_files_only(spark, file_tree):
    names = sorted(r["path"].rsplit("/", 1)[-1] for r in decoding.scan_files(spark, str(file_tree)).collect())
    assert names == ["bad.docx", "latin1.doc", "w.doc", "x.pdf", "y z.docx"]


def test_decode_gives_one_row_per_file(spark, file_tree):
    rows = {r["path"].rsplit("/", 1)[-1]: r for r in
            decoding.extract_text(decoding.scan_files(spark, str(file_tree))).collect()}
    assert rows["y z.docx"]["text"] == "Plan 2020\nSecond paragraph"
    assert rows["y z.docx"]["method"] == "docx"
    assert rows["w.doc"]["text"] == "Le plan annuel"
    assert rows["x.pdf"]["text"] is None and rows["x.pdf"]["error"] == "no decoder for ocr"
    assert rows["bad.docx"]["text"] is None and rows["bad.docx"]["error"].startswith("BadZipFile")
    assert rows["latin1.doc"]["text"] is None and "UnicodeDecodeError" in rows["latin1.doc"]["error"]


def test_caller_supplied_ocr(spark, file_tree):
    def ocr(data: bytes) -> str:
        return data.decode("ascii").upper()

    out = decoding.extract_text(decoding.scan_files(spark, str(file_tree)), {"ocr": ocr})
    got = {r["path"].rsplit("/", 1)[-1]: r["text"] for r in out.collect()}
    assert got["x.pdf"] == "%PDF-1.4 SCANNED"


# A made-up deterministic stand-in for a pretrained encoder, so that expected vectors can
# be computed by hand; it is not a language model.
def toy_text_encoder():
    def encode(texts):
        return np.array([[len(t), t.count("a"), t.count(" ")] for t in texts], dtype=np.float32)
    return encode


def toy_token_encoder():
    def encode(lists):
        return [np.array([[len(t), i] for i, t in enumerate(ts)], dtype=np.float32).reshape(len(ts), 2)
                for ts in lists]
    return encode


def test_encode_documents(spark):
    docs = spark.createDataFrame([(1, "a plan"), (2, None), (3, "banana")], "entry_id bigint, text string")
    got = {r["entry_id"]: list(r["embedding"]) for r in
           encoders.encode_documents(docs, toy_text_encoder, dim=3, batch_size=2).collect()}
    assert got == {1: [6.0, 2.0, 1.0], 2: [0.0, 0.0, 0.0], 3: [6.0, 3.0, 0.0]}


def test_encode_documents_checks_width(spark):
    docs = spark.createDataFrame([(1, "x")], "entry_id bigint, text string")
    with pytest.raises(Exception, match="expected"):
        encoders.encode_documents(docs, toy_text_encoder, dim=4).collect()


def test_encode_tokens_pools_per_document(spark):
    rows = [(1, ["ab", "abcd"]), (2, []), (3, ["x", "yy", "zzz"])]
    tokens = spark.createDataFrame(rows, "entry_id bigint, tokens array<string>")
    got = {r["entry_id"]: (r["n_tokens"], list(r["embedding"])) for r in
           encoders.encode_tokens(tokens, toy_token_encoder, dim=2).collect()}
    assert got == {1: (2, [3.0, 0.5]), 2: (0, [0.0, 0.0]), 3: (3, [2.0, 1.0])}


def test_encode_vocabulary_encodes_each_term_once(spark):
    tokens = spark.createDataFrame([(1, ["Plan", "plan", "a"]), (2, ["a"])], "entry_id bigint, tokens array<string>")
    vocab = encoders.vocabulary_vectors(tokens, toy_text_encoder, dim=3)
    assert sorted(r["term"] for r in vocab.collect()) == ["a", "plan"]
    looked, pooled = encoders.encode_vocabulary(tokens, toy_text_encoder, dim=3)
    assert looked.count() == 4
    means = {r["entry_id"]: list(r["embedding"]) for r in pooled.collect()}
    assert means[1] == pytest.approx([3.0, 1.0, 0.0])
    assert means[2] == pytest.approx([1.0, 1.0, 0.0])
