"""Periodic runs in texts: stretches of words that repeat with a fixed period, such as stuck generators leave.

A run is a stretch of at least four periods (and six words) that cannot grow.  Inside one, the same
words come again a period later, so both places look alike to any local rule for choosing words:

- At each scale, texts are covered with windows, and each window marks the phrase with the smallest
  hash in it.  Two equal marked phrases in a row, about as far apart as the phrase is long, are
  a seed.  Phrases double in length from scale to scale, so their number falls as fast.
- Periods too short for a phrase are found by comparing words a fixed lag apart, at steps so
  wide that the shortest run still holds two of them.

Every seed grows in both directions as far as words a period apart are equal, and what is long enough is a run.
All texts of a slice are searched together; a unique mark between texts ends every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.wordhash import hash_words, is_space, mix, text_bytes, text_slices

LAGS = 32  # periods found by lag alone; a power of two
REPEATS = 4
LEAST_WORDS = 6

_U = np.uint64
_STEP = _U(0xD6E8FEB86659FD93)

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_SCHEMA = "id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values ``a`` and ``b`` share."""
    most, at, size = min(len(a), len(b)), 0, 32
    while at < most:
        end = min(at + size, most)
        other = a[at:end] != b[at:end]
        if other.any():
            return at + int(other.argmax())
        at, size = end, size * 2
    return most


def _grow(words: np.ndarray, seeds: np.ndarray, lag: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, lag) of the long enough stretches around ``seeds``, ascending places equal to those a lag later."""
    at = 0
    while at < len(seeds):
        seed = int(seeds[at])
        end = seed + _equal_ahead(words[seed:], words[seed + lag:])
        start = seed - _equal_ahead(words[:seed][::-1], words[:seed + lag][::-1])
        if end - start + lag >= max(LEAST_WORDS, REPEATS * lag):
            yield start, end - start + lag, lag
        at = max(at + 1, int(np.searchsorted(seeds, end)))


def _by_lag(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for lag in range(1, LAGS + 1):
        step = (max(LEAST_WORDS, REPEATS * lag) - lag) // 2
        equal = words[:-lag:step] == words[lag::step]
        yield from _grow(words, np.flatnonzero(equal[:-1] & equal[1:]) * step, lag)


def _window(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``size`` neighbours; ``size`` is a power of two."""
    while size > 1:
        size //= 2
        values = choose(values[:-size], values[size:]) if len(values) > size else values[:0]
    return values


def _marked(phrases: np.ndarray, size: int) -> np.ndarray:
    """Places whose phrase is the smallest of some window of ``size`` places."""
    least = _window(phrases, size, np.minimum)
    if not len(least):
        return np.zeros(0, np.int64)
    ends = np.zeros(size - 1, np.uint64)
    return np.flatnonzero(_window(np.concatenate([ends, least, ends]), size, np.maximum) == phrases)


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, ascending.

    ``words``: hashes of the words of all texts; ``first``: each text's first word, and the number of words at the end.
    """
    counts = np.diff(first)
    texts = np.arange(len(counts))
    origin = first[:-1] + texts
    joined = np.empty(len(words) + len(texts), np.uint64)
    joined[np.arange(len(words)) + np.repeat(texts, counts)] = words
    joined[origin + counts] = mix(texts.astype(np.uint64) + _STEP)
    periods: dict[tuple[int, int, int], int] = {}  # the smallest period of each stretch

    def note(found):
        for start, length, lag in found:
            text = int(np.searchsorted(origin, start, side="right")) - 1
            place = int(texts[text]), start - int(origin[text]), length
            periods[place] = min(lag, periods.get(place, lag))

    note(_by_lag(joined))
    phrases, size = joined, 1
    while True:
        longest = 2 * max(size, LAGS)  # the next scale's longest period; the shortest is half of it and one more
        stay = counts >= REPEATS * (longest // 2 + 1)
        if not stay.any():
            break
        if not stay.all():
            here = np.repeat(stay, counts + 1)
            joined, phrases = joined[here], phrases[here[:len(phrases)]]
            texts, counts = texts[stay], counts[stay]
            origin = np.cumsum(counts + 1) - counts - 1
        while size < longest:
            phrases = mix(phrases[:-size] * _STEP + phrases[size:])
            size *= 2
        places = _marked(phrases, longest // 2)
        places = places[np.lexsort((places, phrases[places]))]
        apart = np.diff(places)
        again = (phrases[places[1:]] == phrases[places[:-1]]) & (apart > longest // 2) & (apart <= longest)
        seeds, lags = places[:-1][again], apart[again]
        for lag in np.unique(lags):
            note(_grow(joined, np.sort(seeds[lags == lag]), int(lag)))
    rows = sorted(((text, start, length, lag) for (text, start, length), lag in periods.items()), key=lambda r: (r[0], r[1], r[3]))
    return np.array(rows, np.int64).reshape(-1, 4)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's runs, and its words without what the runs repeat.

    Columns: id, ``runs`` (start and length in words, and period, by start and period) and ``collapsed``: the words
    that no run holds after its first period, joined by single spaces.  Words are separated by spaces
    and the control characters 0x09 to 0x0D, and count as equal only in the same case.  A text that is null, empty or
    without words has no runs and collapses to nothing.  Repeated rows each keep a row.
    """
    def run(batches):
        for b in text_slices(batches):
            raw, bounds = text_bytes(b.column("text"))
            words, begin, first = hash_words(raw, bounds, fold_case=False)
            runs = find_runs(words, first)
            held = np.zeros(len(words) + 1, np.int64)
            start = first[runs[:, 0]] + runs[:, 1]
            np.add.at(held, start + runs[:, 3], 1)
            np.add.at(held, start + runs[:, 2], -1)
            kept = np.cumsum(held[:-1]) == 0
            # Keep the letters of kept words, and before each but a text's first one space.
            letters = np.zeros(len(raw), bool)
            if len(begin):
                letters[begin[0]:] = np.repeat(kept, np.diff(np.append(begin, len(raw))))
            letters &= ~is_space(raw)
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))[kept]
            later = np.flatnonzero(row[1:] == row[:-1]) + 1
            space = begin[kept][later] - 1
            letters[space] = True
            out = raw.copy()
            out[space] = 0x20
            ends = np.concatenate([[0], np.cumsum(letters)])[bounds]
            texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out[letters].tobytes()))
            parts = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(RUNS.value_type))
            offsets = np.searchsorted(runs[:, 0], np.arange(len(bounds))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.ListArray.from_arrays(pa.array(offsets), parts, type=RUNS), texts.cast(pa.string())],
                                             ["id", "runs", "collapsed"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, _SCHEMA).withColumnRenamed("id", id_col))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: how many runs it has, its strongest run, and digests of all runs and of the collapsed text.

    The strongest run has the most periods; of equals the one that starts first, then the one with the shorter period.
    """
    best = F.expr("aggregate(runs, cast(null as struct<start:long,length:long,period:long>), "
                  "(a, b) -> if(a is null or b.length * a.period > a.length * b.period, b, a))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return (collapse_runs(docs, id_col, text_col).withColumn("best", best)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
