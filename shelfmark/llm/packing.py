"""Packing documents into training sequences of several permitted lengths.

Pieces are placed longest first, each into the open sequence that it fills best.  When none has
room, a new sequence is opened with the permitted length that costs least per token it can be
expected to hold.  At the end each sequence shrinks to the shortest permitted length that holds
its contents.

Every few megabytes of documents is packed together where they are read, so texts are never
shuffled and memory stays bounded; only the last few sequences of each such slice have
gaps worth mentioning.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.tables import read_table
from shelfmark.llm.wordhash import hash_words, text_bytes, text_slices

LENGTHS = (512, 1024, 2048, 4096, 8192)


def attention_cost(length: int) -> float:
    """Work for one sequence: a fixed part, a linear part and attention's quadratic part."""
    return 32 + length * (1 + length / 32768)


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS,
         cost: Callable[[int], float] = attention_cost) -> tuple[list[int], list[int], list[int]]:
    """(sequence of each piece, its position there, length of each sequence) for pieces of ``sizes`` tokens.

    No piece may be longer than the longest permitted length.
    """
    lengths = sorted(lengths)
    left = sum(sizes)
    room: list[tuple[int, int]] = []  # (free places, sequence), ascending
    used: list[int] = []
    bins, places = [0] * len(sizes), [0] * len(sizes)
    opened: list[int] = []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect.bisect_left(room, (sizes[i], -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free = min((n for n in lengths if n >= sizes[i]), key=lambda n: (cost(n) / min(n, max(left, 1)), n))
            b = len(used)
            used.append(0)
            opened.append(free)
        bins[i], places[i] = b, used[b]
        used[b] += sizes[i]
        left -= sizes[i]
        if free > sizes[i]:
            bisect.insort(room, (free - sizes[i], b))
    return bins, places, [lengths[bisect.bisect_left(lengths, n)] for n in used]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, id_col: str = "doc_id", text_col: str = "text",
                   cost: Callable[[int], float] = attention_cost) -> DataFrame:
    """One row per piece of text: where it goes in which training sequence.

    Columns: id, ``piece`` (from 0), ``n_tokens``, ``sequence_id``, ``sequence_length``, ``position``
    and ``text``.  A token is a word with the white space after it; each piece takes one more place
    for its end mark.  Texts longer than the longest sequence are cut between words, and a
    document's pieces joined in order give its text again.  A text that is null or empty is one
    empty piece.  Repeated rows are packed each for themselves.
    """
    lengths = sorted(lengths)
    most = lengths[-1] - 1
    schema = ("id long, piece long, n_tokens long, sequence_id long, sequence_length long, position long, text string")

    def run(batches):
        sequences = TaskContext.get().partitionId() << 33
        for b in text_slices(batches):
            raw, bounds = text_bytes(b.column("text"))
            _, begin, first = hash_words(raw, bounds)
            words = np.diff(first)
            pieces = np.maximum(-(-words // most), 1)
            row = np.repeat(np.arange(len(words)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            size = np.minimum(words[row] - number * most, most)
            start = np.where(number > 0, np.append(begin, len(raw))[first[row] + number * most], bounds[row])
            offsets = np.append(start, len(raw)).astype(np.int64)  # pieces follow each other without a gap
            texts = pa.LargeStringArray.from_buffers(len(row), pa.py_buffer(offsets), pa.py_buffer(raw))
            bins, places, final = pack((size + 1).tolist(), lengths, cost)
            bins = np.array(bins, np.int64)
            out = pa.RecordBatch.from_arrays([
                b.column("id").take(pa.array(row)), pa.array(number), pa.array(size), pa.array(bins + sequences),
                pa.array(np.array(final, np.int64)[bins]), pa.array(places, pa.int64()), texts.cast(pa.string())],
                ["id", "piece", "n_tokens", "sequence_id", "sequence_length", "position", "text"])
            sequences += len(final)
            yield out

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_col))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of all documents."""
    return pack_documents(read_table(spark, source_dir, "documents"))
