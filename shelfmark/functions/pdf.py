"""The text layer of pdf files with single-byte Latin text, page by page."""

from __future__ import annotations

import re
import zlib

_OBJECT = re.compile(rb"(?<!\d)(\d+)\s+\d+\s+obj\b(.*?)\bendobj", re.S)
_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R\b")
_STREAM = re.compile(rb"\bstream\r?\n(.*)endstream", re.S)
# What a page's content shows, and the operators that begin a new line: strings may hold one level of bare parentheses.
_SHOWN = re.compile(rb"\((?P<text>(?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*)\)|(?<!<)<(?P<hex>[0-9A-Fa-f\s]*)>"
                    rb"|(?<![\w/])(?P<line>T\*|T[dDm]\b|['\"])", re.S)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.S)
_ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}


def _unescape(match: re.Match) -> bytes:
    code = match[1]
    return bytes([int(code, 8) & 255]) if code[:1].isdigit() and code[:1] < b"8" else _ESCAPED.get(code, code)


def _references(body: bytes, key: bytes) -> list[int]:
    found = re.search(key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R\b)", body)
    return [int(n) for n in _REFERENCE.findall(found[1])] if found else []


def _content(body: bytes) -> bytes:
    data = _STREAM.search(body)[1]
    filters = re.search(rb"/Filter\s*(\[[^\]]*\]|/\w+)", body[:body.index(b"stream")])
    if not filters:
        return data
    if re.findall(rb"/(\w+)", filters[1]) != [b"FlateDecode"]:
        raise ValueError(f"unknown stream filter {filters[1].decode('latin-1')}")
    return zlib.decompress(data)


def _page_text(content: bytes) -> str:
    lines = [b""]
    last = b""
    for shown in _SHOWN.finditer(content):
        if shown["text"] is not None:
            last = _ESCAPE.sub(_unescape, shown["text"])
            lines[-1] += last
        elif shown["hex"] is not None:
            digits = re.sub(rb"\s", b"", shown["hex"]).decode()
            last = bytes.fromhex(digits + "0" * (len(digits) % 2))
            lines[-1] += last
        elif shown["line"] in (b"'", b'"'):  # these move to the next line first, then show their string
            lines[-1] = lines[-1].removesuffix(last)
            lines.append(last)
        else:
            lines.append(b"")
    return b"\n".join(lines).decode("cp1252", "replace").strip("\n")


def read_pdf_text(data: bytes) -> str:
    """The text of all pages in page order, joined by line feeds; empty when pages hold images only.

    A file that is cut short or has no page tree raises an error rather than giving part of its text.
    """
    if b"%%EOF" not in data[-1024:]:
        raise ValueError("the pdf file is cut short")
    objects = {int(m[1]): m[2] for m in _OBJECT.finditer(data)}
    catalog = next((b for b in objects.values() if re.search(rb"/Type\s*/Catalog\b", b)), b"")
    waiting, seen, pages = _references(catalog, rb"/Pages"), set(), []
    if not waiting:
        raise ValueError("the pdf file has no pages")
    while waiting:
        number = waiting.pop(0)
        if number in seen:
            raise ValueError("the page tree repeats a page")
        seen.add(number)
        kids = _references(objects[number], rb"/Kids")
        waiting = kids + waiting
        if not kids:
            pages.append(_page_text(b"\n".join(_content(objects[n]) for n in _references(objects[number], rb"/Contents"))))
    return "\n".join(pages)
