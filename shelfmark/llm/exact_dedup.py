"""Exact duplicates found by an index of live text digests behind cuckoo filters.

Each part of the digest space has its own index: a cuckoo filter of short fingerprints in
front of the full digests, which are kept in the filter's own buckets.  A digest the filter
has not seen is new without a look at the content; a hit is verified against the digests of
that bucket.  Digests can be withdrawn again, and an overflowing filter is rebuilt at twice
its size from the stored digests.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.tables import read_table, store
from shelfmark.llm.wordhash import text_slices
from shelfmark.operators.common import bounded_broadcast

PART_DIGESTS = 250_000
BROADCAST_ROWS = 1_000_000
_SLOTS = 4
_MOVES = 200


class CuckooIndex:
    """Live digests with the kept id and group size of each, found through a cuckoo filter."""

    def __init__(self, buckets: int = 1 << 10):
        self.size = 0
        self._reset(buckets)

    def _reset(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.filter = array("H", bytes(2 * _SLOTS * buckets))
        self.content: dict[int, list[list]] = {}

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[2:10], "big") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _seen(self, mark: int, first: int, second: int) -> bool:
        return any(mark in self.filter[b * _SLOTS:(b + 1) * _SLOTS] for b in (first, second))

    def find(self, digest: bytes) -> list | None:
        """The live entry [digest, kept id, group size], or None."""
        mark, first, second = self._places(digest)
        if not self._seen(mark, first, second):
            return None
        return next((e for e in self.content.get(first, ()) if e[0] == digest), None)

    def _place(self, mark: int, first: int, second: int) -> bool:
        for b in (first, second):
            for slot in range(b * _SLOTS, (b + 1) * _SLOTS):
                if not self.filter[slot]:
                    self.filter[slot] = mark
                    return True
        b = second
        for move in range(_MOVES):  # the moved-out mark goes to its other bucket
            slot = b * _SLOTS + move % _SLOTS
            mark, self.filter[slot] = self.filter[slot], mark
            b = self._other(b, mark)
            for slot in range(b * _SLOTS, (b + 1) * _SLOTS):
                if not self.filter[slot]:
                    self.filter[slot] = mark
                    return True
        return False

    def add(self, digest: bytes, id_: int, times: int = 1) -> None:
        """Insert a live digest, or let the larger id stay when the digest is live already."""
        if entry := self.find(digest):
            entry[1] = max(entry[1], id_)
            entry[2] += times
            return
        mark, first, second = self._places(digest)
        self.content.setdefault(first, []).append([digest, id_, times])
        self.size += 1
        if not self._place(mark, first, second):
            self._grow()

    def _grow(self) -> None:
        entries, buckets = list(self), 2 * (self.mask + 1)
        while True:
            self._reset(buckets)
            placed = True
            for entry in entries:
                mark, first, second = self._places(entry[0])
                self.content.setdefault(first, []).append(entry)
                placed = placed and self._place(mark, first, second)
            if placed:
                return
            buckets *= 2

    def remove(self, digest: bytes) -> bool:
        """Withdraw a live digest; a digest that is not live changes nothing."""
        entry = self.find(digest)
        if entry is None:
            return False
        mark, first, second = self._places(digest)
        self.content[first].remove(entry)
        self.size -= 1
        for b in (first, second):
            own = self.filter[b * _SLOTS:(b + 1) * _SLOTS]
            if mark in own:
                self.filter[b * _SLOTS + own.index(mark)] = 0
                return True
        return True

    def __iter__(self) -> Iterator[list]:
        return (entry for bucket in self.content.values() for entry in bucket)


def text_digests(docs: DataFrame) -> DataFrame:
    """(id, text_sha256) of texts with A-Z lower-cased; null counts as empty."""
    def digest(batches):
        for b in text_slices(batches):
            texts = b.column("text").fill_null("").cast(pa.binary())
            found = [hashlib.sha256(t.as_py().lower()).hexdigest() for t in texts]  # bytes.lower changes A-Z only
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(found, pa.string())], ["id", "text_sha256"])

    return docs.mapInArrow(digest, "id long, text_sha256 string")


def index_digests(digests: DataFrame, index: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The live digests (text_sha256, keep_id, group_size) after these documents have arrived.

    ``index``: the result of an earlier call, which goes on from there.  ``withdrawn``: digests
    (text_sha256) taken out before the new documents come, so that these texts count as new.
    Copies within one batch travel as a single entry, so a text that fills a large share of the
    corpus loads no task more than others.
    """
    def combine(batches):
        for b in batches:
            yield from (pa.table(b).group_by("text_sha256").aggregate([("id", "max"), ("id", "count")])
                        .rename_columns(["text_sha256", "keep_id", "group_size"])
                        .append_column("step", pa.array([2] * len(set(b.column("text_sha256").to_pylist())), pa.int64()))
                        .to_batches())

    steps = "text_sha256 string, keep_id long, group_size long, step long"
    changes = digests.select("id", "text_sha256").mapInArrow(combine, steps)
    if withdrawn is not None:
        changes = changes.unionByName(withdrawn.select("text_sha256", F.lit(0).cast("long").alias("keep_id"),
                                                       F.lit(0).cast("long").alias("group_size"),
                                                       F.lit(1).cast("long").alias("step")))
    if index is not None:
        changes = changes.unionByName(index.select("text_sha256", "keep_id", "group_size",
                                                   F.lit(0).cast("long").alias("step")))

    def apply(batches):
        live = CuckooIndex()
        for b in batches:
            for digest, id_, times, step in zip(*(c.to_pylist() for c in b.columns)):
                if step == 1:
                    live.remove(bytes.fromhex(digest))
                else:
                    live.add(bytes.fromhex(digest), id_, times)
        rows = list(live)
        for i in range(0, len(rows), 50_000):
            part = rows[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array([r[0].hex() for r in part], pa.string()),
                                              pa.array([r[1] for r in part], pa.int64()),
                                              pa.array([r[2] for r in part], pa.int64())],
                                             ["text_sha256", "keep_id", "group_size"])

    rows = digests.count() + (index.count() if index is not None else 0)
    parts = max(8, math.ceil(rows / PART_DIGESTS))
    return (changes.repartition(parts, "text_sha256").sortWithinPartitions("step")
            .mapInArrow(apply, "text_sha256 string, keep_id long, group_size long"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  Of equal texts
    the largest id stays.  Rows that repeat an id each keep a row and count in the group.
    """
    digests = store(text_digests(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))))
    groups = store(index_digests(digests).where("group_size > 1"))
    keep_id = F.coalesce("keep_id", "id")
    return (digests.join(bounded_broadcast(groups, BROADCAST_ROWS), "text_sha256", "left")
            .select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (keep_id == F.col("id")).alias("kept"), "text_sha256"))


def copies_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))
