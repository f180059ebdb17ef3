"""Document fingerprints: all shingle hashes below a fixed share of the hash range.

As the share is the same for every text, the fingerprint of a long document keeps many hashes
and that of a short one few, and both keep the same hashes of what they have in common.  That
makes fingerprints mergeable, and gives estimates of likeness (Jaccard index) and of
containment even between very unequal documents.  The smallest hash is always kept, so that a
text of a few words has a fingerprint too.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.tables import read_table
from shelfmark.llm.wordhash import shingle_sets, text_slices

DIGITS = 9
PART_ROWS = 5_000
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def sketches(texts: pa.Array, share: float = 0.25, words: int = 5) -> list[np.ndarray]:
    """The kept hashes of each text, ascending, cut to their leading 36 bits; none for a text without words."""
    values, first = shingle_sets(texts, words)
    limit = np.uint64(min(int(share * 2.0**64), 2**64 - 1))
    below = np.concatenate([[0], np.cumsum(values < limit)])
    kept = np.minimum(np.maximum(below[first[1:]] - below[first[:-1]], 1), np.diff(first))
    values = values >> np.uint64(64 - 4 * DIGITS)
    return [values[a:a + n] for a, n in zip(first, kept)]


def as_text(found: list[np.ndarray]) -> pa.Array:
    """Fingerprints as strings of nine hex digits a hash."""
    every = np.concatenate([np.zeros(0, np.uint64), *found])
    shifts = np.arange(4 * (DIGITS - 1), -1, -4, dtype=np.uint64)
    digits = _HEX[(every[:, None] >> shifts & np.uint64(15)).astype(np.int64)]
    ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64) * DIGITS
    return pa.LargeStringArray.from_buffers(len(found), pa.py_buffer(ends), pa.py_buffer(digits.tobytes())).cast(pa.string())


def from_text(fingerprint: str) -> np.ndarray:
    """The hashes of a fingerprint string."""
    return np.array([int(fingerprint[i:i + DIGITS], 16) for i in range(0, len(fingerprint), DIGITS)], np.uint64)


def merge(a: np.ndarray, b: np.ndarray, share: float = 1.0) -> np.ndarray:
    """The fingerprint of two texts taken together; ``share`` is that of both fingerprints.

    A hash above ``share`` of the range, kept because its text had no lower one, stays only if neither text has one.
    """
    both = np.union1d(a, b)
    below = both[both < share * 2.0**(4 * DIGITS)]
    return below if len(below) else both[:1]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard index of two texts' shingles; two texts without words are alike."""
    both = len(np.intersect1d(a, b))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; 1 for a text without words."""
    return len(np.intersect1d(a, b)) / len(a) if len(a) else 1.0


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = 0.25) -> DataFrame:
    """(id, fingerprint) of every text; null counts as empty and has an empty fingerprint."""
    def run(batches):
        for b in text_slices(batches):
            yield pa.RecordBatch.from_arrays([b.column("id"), as_text(sketches(b.column("text"), share))],
                                             ["id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, fingerprint string").withColumnRenamed("id", id_col))


def _with_next(docs: DataFrame, part_rows: int) -> DataFrame:
    """(part, guest, id, text): documents in ranges of descending id, for reading each beside its successor.

    The first document of a range also goes to the range before, as its guest, so that every
    document finds its successor in its own range; the very first one follows the last.
    """
    rows = docs.count()
    if not rows:
        return docs.select(F.lit(0).cast("long").alias("part"), F.lit(0).alias("guest"), "id", "text")
    parts = max(1, math.ceil(rows / part_rows))
    cuts = docs.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5])).first()[0] or []
    splits = [-math.inf, *sorted({float(c) for c in cuts}), math.inf]
    ranged = (Bucketizer(splits=splits, inputCol="at", outputCol="part")
              .transform(docs.withColumn("at", F.col("id").cast("double")))
              .select((-F.col("part")).cast("long").alias("part"), "id", "text"))
    heads = sorted((r["part"], r["id"]) for r in ranged.groupBy("part").agg(F.max("id").alias("id")).collect())
    before = [(i, heads[k - 1][0]) for k, (_, i) in enumerate(heads)]
    before = F.broadcast(docs.sparkSession.createDataFrame(before, "id long, before long"))
    own, guest = (F.struct(F.col(c).alias("part"), F.lit(g).alias("guest")) for c, g in (("part", 0), ("before", 1)))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, guest))
    return (ranged.join(before, "id", "left").select(F.explode(places).alias("place"), "id", "text")
            .select("place.part", "place.guest", "id", "text")
            .repartition(max(len(heads), 1), "part").sortWithinPartitions("part", "guest", F.desc("id"), "text"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = 0.25,
                        part_rows: int = PART_ROWS) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they look.

    In the edited copy the text's last third (rounded down, in code points) gives way to as many
    code points from the start of the next document by descending id; the first follows the last.
    Null counts as empty.  Repeated rows follow each other in the order of their texts.
    """
    schema = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double, contained_in_edited double")

    def rows(batches):
        for b in text_slices(batches):
            yield list(zip(*(b.column(c).to_pylist() for c in ("part", "guest", "id", "text"))))

    def run(batches):
        last: list[tuple] = []
        for block in rows(batches):
            block = last + block
            last = block[-1:]
            texts = [t or "" for _, _, _, t in block]
            own = sketches(pa.array(texts, pa.large_string()), share)
            at = [i for i in range(len(block) - 1) if not block[i][1]]  # a range ends with its guest
            edited = []
            for i in at:
                n = len(texts[i])
                edited.append(texts[i][:n - n // 3] + texts[i + 1][:n // 3])
            changed = sketches(pa.array(edited, pa.large_string()), share)
            yield pa.RecordBatch.from_arrays([
                pa.array([block[i][2] for i in at], pa.int64()), pa.array([len(texts[i]) for i in at], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                as_text([own[i] for i in at]), as_text(changed),
                pa.array([likeness(own[i], c) for i, c in zip(at, changed)], pa.float64()),
                pa.array([likeness(own[i], own[i + 1]) for i in at], pa.float64()),
                pa.array([containment(own[i], c) for i, c in zip(at, changed)], pa.float64())],
                ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
                 "contained_in_edited"])

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return _with_next(docs, part_rows).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, tried against edited copies and unrelated neighbours."""
    return edited_fingerprints(read_table(spark, source_dir, "documents"))
