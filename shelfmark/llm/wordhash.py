"""Hashes of words and word shingles, computed over whole Arrow batches of texts.

Words are maximal runs of bytes other than space and the control characters 0x09 to 0x0D,
with A-Z lower-cased unless told otherwise.  All words of a batch are hashed at once: the hash of a word is the
polynomial of its bytes modulo 2**64, read off one running sum over the text, then mixed so
that every bit depends on every byte.  Texts are handled in pieces cut between words, so
the working memory per text stays close to eight bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
SLICE_BYTES = 4 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_STEP = _U(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_EXACT = np.arange(1, 257, dtype=np.uint64)
_LOWER = _EXACT.copy()
_LOWER[65:91] += _U(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    h = np.array(values, np.uint64)
    h ^= h >> _U(30)
    h *= _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(27)
    h *= _U(0x94D049BB133111EB)
    h ^= h >> _U(31)
    return h


def is_space(raw: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return _SPACE[raw]


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE_BYTES, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its row offsets into them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``most`` bytes of text, one row at least, to bound working memory."""
    for b in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(b.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < b.num_rows:
            before = ends[at - 1] if at else 0
            to = max(int(np.searchsorted(ends, before + most, side="right")), at + 1)
            yield b.slice(at, to - at)
            at = to


def hash_words(raw: np.ndarray, bounds: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, their byte positions, and each row's first word.

    The last array has one more entry than there are rows: the number of words.
    """
    values = _LOWER if fold_case else _EXACT
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    row_start = np.zeros(len(raw) + 1, bool)
    row_start[bounds] = True
    while at < len(raw):
        end = min(at + PIECE_BYTES, len(raw))
        space = _SPACE[raw[at:end]]
        if end < len(raw) and not (space[-1] or row_start[end]):  # end where the unfinished word begins
            tail = space[::-1] | row_start[at + 1:end + 1][::-1]
            begin = len(space) - int(np.argmax(tail)) if tail.any() else 0
            if begin:
                end, space = at + begin, space[:begin]
        first, last = ~space, ~space
        first[1:] &= space[:-1] | row_start[at + 1:end]
        last[:-1] &= space[1:] | row_start[at + 1:end]
        sums = np.cumsum(values[raw[at:end]] * _UP[:end - at])
        s, e = np.flatnonzero(first), np.flatnonzero(last)
        before = sums[s - 1]
        if len(s) and s[0] == 0:
            before[0] = 0
        h = (sums[e] - before) * _DOWN[s]
        if at and len(s) and s[0] == 0 and not row_start[at] and not _SPACE[raw[at - 1]]:
            hashes[-1][-1] = mix(hashes[-1][-1:] * _STEP + h[:1])[0]  # a word longer than a piece goes on
            s, h = s[1:], h[1:]
        if len(h):
            hashes.append(h)
            starts.append(s + at)
        at = end
    begin = np.concatenate(starts)
    return mix(np.concatenate(hashes)), begin, np.searchsorted(begin, bounds)


def hash_shingles(words: np.ndarray, first: np.ndarray, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words that stay within a row, and each row's first run.

    A row with fewer than ``k`` words, but at least one, has its whole word sequence as one run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    every = np.zeros(len(words), np.uint64)
    for i in range(k):
        every = every * _STEP + padded[i:len(words) + i]
    at = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], runs)
    out = every[at]
    for r in np.flatnonzero((counts > 0) & (counts < k)):
        h = _U(counts[r])
        for w in words[first[r]:first[r + 1]]:
            h = mix(np.array([h ^ w]))[0]
        out[out_first[r]] = h
    return mix(out), out_first


def distinct_per_row(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each row in ascending order, and each row's first value."""
    v = values.copy()
    for a, b in zip(first[:-1], first[1:]):
        v[a:b].sort()
    keep = np.ones(len(v), bool)
    keep[1:] = v[1:] != v[:-1]
    keep[first[:-1][np.diff(first) > 0]] = True
    return v[keep], np.concatenate([[0], np.cumsum(keep)])[first].astype(np.int64)


def shingle_sets(texts: pa.Array, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and each row's first hash."""
    words, _, first = hash_words(*text_bytes(texts))
    return distinct_per_row(*hash_shingles(words, first, k))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's values (modulo 2**64 for hashes)."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[first[1:]] - total[first[:-1]]
