"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

Texts are split into words by character class, and each distinct word of a slice is encoded once.  All
these words lie in one row of byte symbols with an index from each mergeable pair to all its
positions.  The pair with the lowest rank is merged at every position where it still stands; the
pairs that this creates join the lists of their own ranks.  A position whose pair has gone is passed over.

The driver reads the vocabulary file and sends its tables along with the tasks, so executors need no file.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from shelfmark.llm.tables import read_table
from shelfmark.llm.wordhash import mix, text_bytes, text_slices

PIECE_BYTES = 1 << 20
CACHED_WORDS = 300_000  # only saves work: a full cache starts anew

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_GONE = -1


@lru_cache
def character_classes() -> np.ndarray:
    """Letter, number, white space or other for every code point, as the tokenizers library sees them.

    Characters newer than Python's Unicode tables are tried out in that library.
    """
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(i))[0], _OTHER) for i in range(0x110000)], np.uint8)
    others = "".join(map(chr, np.flatnonzero(table == _OTHER)))
    table[[ord(c) for c in regex.findall(r"\s", others)]] = _SPACE
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    for c in regex.findall(r"[\p{L}\p{N}]", others):
        table[ord(c)] = _LETTER if len(split(f"a{c}")) == 1 else _NUMBER if len(split(f"1{c}")) == 1 else _OTHER
    return table


def _byte_characters() -> dict[str, int]:
    """The visible character that stands for each byte in byte-level vocabularies, and that byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on, in order.
    """
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    """Tables of a byte-level vocabulary: what the tasks need to encode and decode."""

    single: np.ndarray  # id of each byte
    merges: list[tuple[int, int, int]]  # by rank: left, right and merged id
    pairs: np.ndarray  # left id * width + right id of all merges, ascending
    pair_ranks: np.ndarray  # their ranks
    width: int  # one more than there are ids, for a mark between words
    tokens: list[bytes]  # by id
    special: dict[bytes, int]  # texts that are one token as a whole
    classes: np.ndarray

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; -1 for pairs that never merge."""
        pair = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], -1)


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a byte-level BPE file of the tokenizers library."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec["pre_tokenizer"]
    plain = (model["type"] == "BPE" and split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
             and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
             and not spec["normalizer"] and not any(t[k] for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word")))
    if not plain:
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
    ids, characters = model["vocab"], _byte_characters()
    special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (max(*ids.values(), *special.values()) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(characters[c] for c in token)
    for token, i in special.items():
        tokens[i] = token
    single = np.zeros(256, np.int32)
    for c, b in characters.items():
        single[b] = ids[c]
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
    width = len(tokens) + 1
    pairs = np.array([a * width + b for a, b, _ in merges] or [-1], np.int64)
    order = np.argsort(pairs)
    return Vocabulary(single, merges, pairs[order], order, width, tokens, special, character_classes())


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each word, as the bytes of 32-bit integers."""
    mark = vocabulary.width - 1
    ends = np.cumsum([0] + [len(w) + 1 for w in words])  # a mark stands before, between and after the words
    symbols = np.full(ends[-1] + 1, mark, np.int32)
    letters = np.ones(len(symbols), bool)
    letters[ends] = False
    symbols[letters] = vocabulary.single[np.frombuffer(b"".join(words), np.uint8)]
    after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
    places: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def note(at: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """List positions under the ranks of their pairs."""
        ranks = vocabulary.rank(left, right)
        found = np.flatnonzero(ranks >= 0)
        if not len(found):
            return
        found = found[np.argsort(ranks[found], kind="stable")]
        at, ranks = at[found], ranks[found]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
        for a, b, rank in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist()):
            if rank not in places:
                places[rank] = []
                heapq.heappush(active, rank)
            places[rank].append(at[a:b])

    note(np.arange(len(symbols) - 1), symbols[:-1], symbols[1:])
    while active:
        rank = heapq.heappop(active)
        left, right, merged = vocabulary.merges[rank]
        i = np.sort(np.concatenate(places.pop(rank)))
        i = i[np.append(True, i[1:] != i[:-1])]
        j = after[i]
        stand = (symbols[i] == left) & (symbols[j] == right)
        i, j = i[stand], j[stand]
        if left == right and len(i) > 1:  # of equal symbols in a row, the first two make a pair, then the next two
            own = np.arange(len(i))
            chain = np.maximum.accumulate(np.where(np.append(True, j[:-1] != i[1:]), own, 0))
            i, j = i[(own - chain) % 2 == 0], j[(own - chain) % 2 == 0]
        symbols[i], symbols[j] = merged, _GONE
        k = after[j]
        after[i], before[k] = k, i
        h = before[i]
        new = symbols[i]
        note(np.concatenate([h, i]), np.concatenate([symbols[h], new]), np.concatenate([new, symbols[k]]))
    left_over = symbols[symbols != _GONE]
    bounds = (np.flatnonzero(left_over == mark) * 4).tolist()
    raw = left_over.tobytes()
    return [raw[a + 4:b] for a, b in zip(bounds, bounds[1:])]


def split_words(raw: np.ndarray, edges: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """First bytes of all words of UTF-8 text that is cut at ``edges`` (bytes where a text starts or ends).

    A word is a stretch of letters, of numbers or of other signs, with one space before it if there is one, or an
    English ending such as 's or 'll.  Of white space before a word, all but the last character is a word too.
    """
    points = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    at = np.flatnonzero((raw & 0xC0) != 0x80)
    edge = np.zeros(len(points) + 3, bool)
    edge[np.searchsorted(at, edges)] = True
    edge[len(points):] = True
    kind = classes[points]
    start = edge[:len(points)].copy()
    start[1:] |= kind[1:] != kind[:-1]
    follows = np.flatnonzero((kind[1:] != _SPACE) & (kind[:-1] == _SPACE) & ~edge[1:len(points)])  # white space before a word
    start[follows] = True
    start[follows[points[follows] == 0x20] + 1] = False
    quotes = np.flatnonzero(start & (points == 0x27))
    padded = np.concatenate([points, np.zeros(2, np.uint32)])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    for found, size in ((short, 2), (long, 3)):
        own = quotes[found & ~edge[quotes + 1] & ~(edge[quotes + 2] & (size == 3))]
        start[own + 1] = False
        own = own[own + size < len(points)]
        start[own + size] = True
    return at[start]


def _pieces(raw: np.ndarray, edges: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """(start, end) of pieces of about ``size`` bytes, cut at edges or before a space between two ASCII letters."""
    at = 0
    while at < len(raw):
        end = at + size
        if end >= len(raw):
            end = len(raw)
        else:
            letter = (raw[at:end + 1] | 0x20) - np.uint8(0x61) < 26
            cuts = np.flatnonzero(letter[:-2] & (raw[at + 1:end] == 0x20) & letter[2:])
            edge = edges[np.searchsorted(edges, end, side="right") - 1]
            end = max(int(edge), at + 1 + int(cuts[-1]) if len(cuts) else at)
            if end <= at:  # one endless word: go on to the next edge
                end = int(np.append(edges, len(raw))[np.searchsorted(edges, at, side="right")])
        yield at, end
        at = end


def _distinct(raw: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words that begin at ``begin`` and fill ``raw``: the number of each among the distinct ones, and a sample of those."""
    length = np.diff(np.append(begin, len(raw)))
    power = np.multiply.accumulate(np.full(int(length.max()), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(raw)) - np.repeat(begin, length)
    hashes = np.add.reduceat((raw.astype(np.uint64) + np.uint64(1)) * power[place], begin)
    _, sample, word = np.unique(mix(hashes), return_index=True, return_inverse=True)
    return word, sample


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
                 piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """(id, ids): the token ids of every text, read in pieces of about ``piece_bytes`` to bound working memory.

    The ids are those of the tokenizers library for the same file, without added start or end tokens.  Null counts as
    empty and has no ids.  Repeated rows each keep a row.
    """
    def run(batches):
        special = re.compile(b"|".join(re.escape(s) for s in sorted(vocabulary.special, key=len, reverse=True)) or rb"(?!)")
        own = {word: np.int32(i).tobytes() for word, i in vocabulary.special.items()}
        codes = dict(own)
        for b in text_slices(batches):
            raw, bounds = text_bytes(b.column("text"))
            data = raw.tobytes()
            spans = [m.span() for a, z in zip(bounds, bounds[1:]) for m in special.finditer(data, a, z)]
            edges = np.unique(np.concatenate([bounds, np.array(spans, np.int64).ravel()]))
            if len(codes) > CACHED_WORDS:
                codes = dict(own)
            numbers: dict[bytes, int] = {}  # of the distinct words of this slice
            words, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for at, end in _pieces(raw, edges, piece_bytes):
                begin = at + split_words(raw[at:end], edges[(edges >= at) & (edges < end)] - at, vocabulary.classes)
                for a, z in spans:  # a special text is one word
                    begin = begin[(begin <= a) | (begin >= z)]
                word, sample = _distinct(raw[at:end], begin - at)
                ends = np.append(begin[1:], end)
                found = [data[a:z] for a, z in zip(begin[sample].tolist(), ends[sample].tolist())]
                words.append(np.array([numbers.setdefault(w, len(numbers)) for w in found])[word])
                starts.append(begin)
            fresh = [w for w in numbers if w not in codes]
            codes.update(zip(fresh, merge_words(fresh, vocabulary)))
            found = [codes[w] for w in numbers]
            size = np.array([len(c) // 4 for c in found], np.int64)
            word, origin = np.concatenate(words), np.cumsum(size) - size
            ends = np.concatenate([[0], np.cumsum(size[word])])
            ids = np.frombuffer(b"".join(found), np.int32)[np.arange(ends[-1]) + np.repeat(origin[word] - ends[:-1], size[word])]
            offsets = ends[np.searchsorted(np.concatenate(starts), bounds)].astype(np.int32)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))], ["id", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, ids array<int>").withColumnRenamed("id", id_col))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, ids, text): the texts of lists of token ids, special tokens included.

    Ids need not end between characters: bytes that are no UTF-8 become U+FFFD.  Null counts as an empty list.
    """
    def run(batches):
        size = np.array([len(t) for t in vocabulary.tokens])
        table, origin = np.frombuffer(b"".join(vocabulary.tokens), np.uint8), np.cumsum(size) - size
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                b = batch.slice(at, 500)
                lists = b.column("ids")
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(size[ids])
                raw = table[np.arange(ends[-1] if len(ids) else 0) + np.repeat(origin[ids] - ends + size[ids], size[ids])].tobytes()
                counts = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                bounds = np.concatenate([[0], ends])[counts].tolist()
                texts = [raw[a:z].decode("utf-8", "replace") for a, z in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([b.column("id"), lists, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return (encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
            .mapInArrow(run, "id long, ids array<int>, text string").withColumnRenamed("id", id_col))


def encoded_documents(spark: SparkSession, source_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the texts that these decode to.

    Without ``vocabulary_file``, the 50,000-merge vocabulary in the folder that TOKENIZER_DIR names is used.
    """
    vocabulary = read_vocabulary(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = decode_ids(encode_texts(read_table(spark, source_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
