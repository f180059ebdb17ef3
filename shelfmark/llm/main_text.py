"""Main text of web pages, with boilerplate found by suffix arrays over the pages of a host.

A page becomes a stream of text blocks, each with the part of the page it stands in.  The word
streams of a host's pages are joined into one array, whose suffixes are sorted by their first
words.  Neighbours in that order that agree in enough words are runs that the pages repeat.  A
repeated run is boilerplate when it mostly stands outside marked articles; it is cut from all
text that no article holds, and the page's own runs stay.  Text marked as an article stays whole:
articles quote each other, and a notice may repeat a line of one.

A host with very many pages is read in groups.  Its repeated runs are then counted by their hashes
over the whole host, so that a page loses the same text whatever the size of its host.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.tables import read_table, store
from shelfmark.llm.wordhash import hash_words, mix, text_bytes, text_slices
from shelfmark.operators.common import bounded_broadcast

RUN_WORDS = 8
GROUP_PAGES = 500
BROADCAST_HOSTS = 1_000_000

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(.*?)\]\]>|<[!?][^>]*>?"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<(?=/?[a-zA-Z])[^>]*\Z", re.S)
# Elements whose content is no text of the page.
_RAW = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title", "canvas"}
# Elements that hold other things than the main text.
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
_MAIN = {"article", "main"}
_VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr", "math", "mfrac", "mi", "mn", "mo", "mover", "mrow", "mspace", "msqrt", "msub", "msup",
           "mtext", "munder"}
# Names in class, id and role that mark menus, notices, adverts, forms and reader comments.
_NOTES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
             "disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion promoted "
             "related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
# Words that such a name may be joined with, as in site-footer; another word, as in ad-hoc, makes it another name.
_BESIDE = set("area bar block bottom box button buttons container content form global inner item items left link links list main outer "
              "page panel right section site slot top unit wrap wrapper".split())
_ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")


def _is_noted(name: str, attributes: str) -> bool:
    """Whether an element's class, id or role says that it holds no main text; headings' ids are only places to jump to."""
    for key, value in _ATTRIBUTE.findall(attributes):
        if key.lower() in ("class", "role") or key.lower() == "id" and not re.fullmatch("h[1-6]", name):
            for mark in value.strip("\"'").lower().split():
                parts = set(re.split("[-_]+", mark)) - {""}
                if parts & _NOTES and parts <= _NOTES | _BESIDE:
                    return True
    return False


def page_blocks(page: str) -> list[tuple[str, int]]:
    """(text, place) of each block in page order; place is 2 in an article, 1 in the open, 0 in a part to leave out.

    Character references are decoded and white space inside a block becomes one space.
    """
    blocks: list[tuple[str, int]] = []
    text: list[str] = []
    open_: list[tuple[str, int]] = []  # elements with the place that holds inside
    at, place, header = 0, 1, False

    def close() -> None:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                blocks.append((joined, place))
            text.clear()

    while at < len(page):
        token = _TOKEN.search(page, at)
        text.append(page[at:token.start()] if token else page[at:])
        if token is None:
            break
        at = token.end()
        if token[1] is not None:
            text.append(html.escape(token[1]))
        if token[3] is None:
            continue
        name = token[3].lower()
        if name in _RAW and not token[2]:
            if not (token[4] or "").rstrip().endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name not in _INLINE:
            close()
        elif name == "br":
            text.append(" ")
        if name in _VOID:
            continue
        if token[2]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == name:
                    if name in _INLINE and open_[i][1] != (open_[i - 1][1] if i else 1):
                        close()
                    del open_[i:]
                    break
            place = open_[-1][1] if open_ else 1
            continue
        if name == "p" and open_ and open_[-1][0] == "p":
            open_.pop()
            place = open_[-1][1] if open_ else 1
        header = name == "header" and place != 2
        if name in _ASIDE or header or (name not in ("html", "body") and _is_noted(name, token[4])):
            inside = 0
        else:
            inside = 2 if name in _MAIN and place else place
        if inside != place and name in _INLINE:
            close()
        open_.append((name, inside))
        place = inside
    close()
    return blocks


def repeated_runs(words: np.ndarray, page: np.ndarray, run: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Order number of each position's ``run``-word suffix start, and whether several pages have it.

    The suffixes are sorted by doubling: ranks by one word give ranks by two, four and so on.
    A suffix that would reach into the next page stands alone.
    """
    n = len(words)
    _, rank = np.unique(words, return_inverse=True)
    rank = rank.astype(np.int64)
    depth = 1
    while depth < run:
        step = min(depth, run - depth)
        later = np.full(n, -1, np.int64)
        later[:max(n - step, 0)] = rank[step:]
        _, rank = np.unique(rank * (n + 2) + later + 1, return_inverse=True)
        rank = rank.astype(np.int64)
        depth += step
    whole = np.zeros(n, bool)
    if n >= run:
        whole[:n - run + 1] = page[run - 1:] == page[:n - run + 1]
    low, high = np.full(n + 1, np.iinfo(np.int64).max), np.full(n + 1, -1)
    np.minimum.at(low, rank[whole], page[whole])
    np.maximum.at(high, rank[whole], page[whole])
    return rank, whole & (low < high)[rank]


def run_hashes(words: np.ndarray, page: np.ndarray, run: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a run of ``run`` words of one page starts, and the hash of each run."""
    starts = np.flatnonzero(page[run - 1:] == page[:max(len(page) - run + 1, 0)])
    h = np.zeros(len(starts), np.uint64)
    for i in range(run):
        h = mix(h) + words[starts + i]
    return starts, mix(h).view(np.int64)


def _page_words(pages: list[str]):
    """Blocks (page, text, place), the pages with an article, word hashes, each block's first word, and each word's page and whether an article holds it."""
    blocks = [(i, text, place) for i, page in enumerate(pages) for text, place in page_blocks(page)]
    marked = {i for i, _, place in blocks if place == 2}
    texts = pa.array([text for _, text, _ in blocks], pa.large_string())
    words, _, first = hash_words(*text_bytes(texts))
    counts = np.diff(first)
    page = np.repeat(np.array([i for i, _, _ in blocks], np.int64), counts)
    inside = np.repeat(np.array([place == 2 for _, _, place in blocks], bool), counts)
    return blocks, marked, words, first, page, inside


def main_texts(pages: list[str], run: int = RUN_WORDS, boilerplate: np.ndarray | None = None) -> list[str]:
    """Main text of each page of one host: its own blocks, one a line, without repeated boilerplate.

    ``boilerplate``: hashes of the runs to cut, where ``pages`` are only a part of the host's.
    """
    blocks, marked, words, first, page, inside = _page_words(pages)
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words):
        if boilerplate is None:
            rank, repeated = repeated_runs(words, page, run)
            outside = np.bincount(rank[repeated], ~inside[repeated], len(words)) > np.bincount(rank[repeated], inside[repeated], len(words))
            starts = np.flatnonzero(repeated & outside[rank])
        else:
            starts, hashes = run_hashes(words, page, run)
            starts = starts[np.isin(hashes, boilerplate)]
        np.add.at(covered, starts, 1)
        np.add.at(covered, np.minimum(starts + run, len(words)), -1)
    covered = np.cumsum(covered)[:-1] > 0
    out: list[list[str]] = [[] for _ in pages]
    for b, (i, text, place) in enumerate(blocks):
        if not place or (i in marked and place != 2):
            continue
        cut = covered[first[b]:first[b + 1]]
        if place != 2 and cut.any():
            text = " ".join(w for w, c in zip(re.split("[\x20\x09-\x0d]+", text), cut) if not c)
        if text:
            out[i].append(text)
    return ["\n".join(lines) for lines in out]


def _host_boilerplate(pages: DataFrame) -> DataFrame | None:
    """(host, part, run): hashes of the boilerplate on each part's pages without an article; None if there is none.

    ``pages`` (host, part, html) are all pages of their hosts.  As within one group, a run is boilerplate
    when several pages have it and it mostly stands outside articles.
    """
    def open_runs(batches):
        for b in text_slices(batches, "html"):
            _, marked, words, _, page, _ = _page_words([x or "" for x in b.column("html").to_pylist()])
            starts, runs = run_hashes(words, page)
            keep = ~np.isin(page[starts], list(marked))
            found = pa.table({"host": b.column("host").take(pa.array(page[starts][keep])),
                              "part": b.column("part").take(pa.array(page[starts][keep])), "run": runs[keep]})
            yield from found.group_by(["host", "part", "run"]).aggregate([]).to_batches()

    def count(batches):
        for b in text_slices(batches, "html"):
            _, _, words, _, page, inside = _page_words([x or "" for x in b.column("html").to_pylist()])
            starts, runs = run_hashes(words, page)
            inside = inside[starts].astype(np.int64)
            found = (pa.table({"page": page[starts], "run": runs, "outside": 1 - 2 * inside})
                     .group_by(["page", "run"]).aggregate([("outside", "sum")]))
            found = pa.table({"host": b.column("host").take(found["page"].combine_chunks()), "run": found["run"],
                              "pages": np.ones(len(found), np.int64), "outside": found["outside_sum"]})
            yield from (found.group_by(["host", "run"]).aggregate([("pages", "sum"), ("outside", "sum")])
                        .select(["host", "run", "pages_sum", "outside_sum"]).rename_columns(["host", "run", "pages", "outside"]).to_batches())

    wanted = store(pages.select("host", "part", "html").mapInArrow(open_runs, "host string, part long, run long"))
    if wanted.isEmpty():
        return None
    hosts = bounded_broadcast(wanted.select("host").distinct(), BROADCAST_HOSTS)
    repeated = (pages.join(hosts, "host", "left_semi").select("host", "html").mapInArrow(count, "host string, run long, pages long, outside long")
                .groupBy("host", "run").agg(F.sum("pages").alias("pages"), F.sum("outside").alias("outside"))
                .where("pages > 1 and outside > 0"))
    return wanted.join(repeated, ["host", "run"], "left_semi").select("host", "part", "run").distinct()


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      group_pages: int = GROUP_PAGES) -> DataFrame:
    """One row per page: id, url, ``text`` and ``n_chars`` (code points).

    Where a page marks an article, its text is that article; elsewhere it is all text outside
    menus, notices and the like.  A null page has an empty text; pages without a url count as one
    host.  A host with more than ``group_pages`` pages is read in groups of about that size, so no
    host's pages meet in one task; what repeats is found over all of its pages.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         host.alias("host"))
    large = (pages.groupBy("host").count().where(F.col("count") > group_pages)
             .select("host", F.ceil(F.col("count") / group_pages).alias("groups")))
    grouped = (pages.join(bounded_broadcast(large, BROADCAST_HOSTS), "host", "left")
               .withColumn("part", F.pmod(F.xxhash64("id"), F.coalesce("groups", F.lit(1)))))
    split = grouped.where("groups is not null")
    boilerplate = None if large.isEmpty() else _host_boilerplate(split)
    schema = "id long, url string, text string, n_chars long"

    def extract(table: pa.Table, runs: np.ndarray | None = None) -> pa.Table:
        texts = main_texts([x or "" for x in table.column("html").to_pylist()], boilerplate=runs)
        return pa.table({"id": table.column("id"), "url": table.column("url"), "text": pa.array(texts, pa.string()),
                         "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    def extract_part(table: pa.Table, runs: pa.Table) -> pa.Table:
        return extract(table, runs.column("run").to_numpy())

    if boilerplate is None:
        texts = grouped.drop("groups").groupBy("host", "part").applyInArrow(lambda table: extract(table), schema)
    else:
        texts = (grouped.where("groups is null").drop("groups").groupBy("host", "part").applyInArrow(lambda table: extract(table), schema)
                 .unionByName(split.drop("groups").groupBy("host", "part").cogroup(boilerplate.groupBy("host", "part"))
                              .applyInArrow(extract_part, schema)))
    return texts.withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, source_dir, "pages"))
