"""Listing document files and decoding their bytes to text.

Files are read with Spark's ``binaryFile`` source, which lists folders in parallel and
hands each file's bytes to one task; decoding runs in ``mapInPandas`` over Arrow batches.
The decoder is chosen by the extension after the last '.' of the file name:

* ``pdf``: its text layer.  When that is missing, unreadable or looks like a scan's, OCR, which
  the caller supplies (``decoders["ocr"]``); without one the file gives an error row.
* ``docx``: the paragraphs of ``word/document.xml`` (standard library zip and XML).
* anything else (``doc``): the bytes decoded as strict UTF-8.

Every file gives exactly one row, with text or with an error; a failing file never fails
the job.  Note that ``binaryFile`` skips files and folders whose names start with '_' or
'.', and its glob is case-sensitive.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfmark.functions.pdf import read_pdf_text

# Extensions of document files and how their text is read.
DOCUMENT_GLOB = "*.{pdf,docx,doc}"
METHODS = {"pdf": "ocr", "docx": "docx"}
PLAIN = "plain"

_WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"

Decoder = Callable[[bytes], str]

EXTRACTED = [T.StructField(name, T.StringType()) for name in ("method", "text", "error")]


def scan_files(spark: SparkSession, root: str, glob: str = DOCUMENT_GLOB) -> DataFrame:
    """(path, length, content) of every file below ``root`` whose name matches ``glob``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(root).select("path", "length", "content"))


def read_docx(data: bytes) -> str:
    """The text of a Word (docx) file: its paragraphs joined by line feeds, tabs and breaks kept."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        root = ElementTree.fromstring(z.read("word/document.xml"))
    paragraphs = []
    for p in root.iter(f"{_WORD_NS}p"):
        parts = []
        for node in p.iter():
            if node.tag == f"{_WORD_NS}t" and node.text:
                parts.append(node.text)
            elif node.tag == f"{_WORD_NS}tab":
                parts.append("\t")
            elif node.tag in (f"{_WORD_NS}br", f"{_WORD_NS}cr"):
                parts.append("\n")
        paragraphs.append("".join(parts))
    return "\n".join(paragraphs)


def read_plain(data: bytes) -> str:
    """The bytes as strict UTF-8 (a byte-order mark is dropped)."""
    return data.decode("utf-8-sig")


def file_method(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    ext = name.rsplit(".", 1)[-1] if "." in name else ""
    return METHODS.get(ext, PLAIN)


def text_layer(data: bytes) -> str | None:
    """The text layer of a pdf; None when it can't be read or looks like that of scanned pages."""
    if not data.startswith(b"%PDF"):
        raise ValueError("not a pdf file")
    try:
        text = read_pdf_text(data)
    except Exception:  # OCR may still read a damaged file
        return None
    return text if len(text.split(" ")) >= 10 and re.search("[A-Za-z]", text) else None


def extract_text(files: DataFrame, decoders: dict[str, Decoder] | None = None, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (path alone by default), method, text and error for every row with path and content.

    ``decoders`` maps a method ('ocr', 'docx', 'plain') to a function from bytes to text,
    overriding the defaults; 'ocr' has no default.
    """
    keep = keep or ["path"]
    chosen: dict[str, Decoder] = {"docx": read_docx, PLAIN: read_plain}
    chosen.update(decoders or {})

    def read(path: str, content: bytes | None) -> tuple[str, str | None, str | None]:
        method = file_method(path)
        if content is None:
            return method, None, "no content"
        try:
            if method == "ocr" and (text := text_layer(bytes(content))) is not None:
                return "text_layer", text, None
            if method not in chosen:
                return method, None, f"no decoder for {method}"
            return method, chosen[method](bytes(content)), None
        except Exception as exc:  # a corrupt file becomes an error row
            return method, None, f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [read(path, content) for path, content in zip(batch["path"], batch["content"])]
            found = pd.DataFrame(rows, columns=[f.name for f in EXTRACTED], dtype=object)
            yield pd.concat([batch[keep].reset_index(drop=True), found], axis=1)

    needed = files.select(*dict.fromkeys([*keep, "path", "content"]))
    return needed.mapInPandas(run, T.StructType([*files.select(*keep).schema.fields, *EXTRACTED]))
