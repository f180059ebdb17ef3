"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words.  Words are ordered by rarity, with counts from a table of fixed
size that every task holds, and two similar lines share a word among their rarest few (prefix
filter).  Lines that meet there are compared further only if their sizes allow the similarity
(length filter), if enough words can follow the shared one (positional filter), and if a bitmap
of their words does not rule it out.  What remains is verified on the whole word sets.

Words that few lines have are joined in packed blocks.  Lines made of frequent words only meet
in rounds: the earliest lines under a word are compared with all later ones, then the next,
four times as many in each round, until no line is left that an earlier one could match.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.tables import read_table, store
from shelfmark.llm.wordhash import distinct_per_row, hash_words, mix, row_sums, text_bytes, text_slices
from shelfmark.operators.common import bounded_broadcast, top_k_per_group

COUNTERS = 1 << 22
CHUNK = 1 << 16
SLICE_BYTES = 1 << 20  # of text at once: its lines and their words take about fifteen times as much
FEW_LINES = 2000
FIRST_HEADS = 64
_ENTRY = np.dtype([("word", "u4"), ("n", "u4"), ("place", "u4"), ("node", "u8"), ("bits", "u8"), ("more_bits", "u8")])
BUCKET_ENTRIES = 250_000
BROADCAST_ROWS = 2_000_000
_U = np.uint64


def _line_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row of each line, its number in the row, distinct word hashes, first hash of each line)."""
    raw, bounds = text_bytes(texts)
    feeds = np.flatnonzero(raw == 10)
    lines = np.bincount(np.searchsorted(bounds, feeds, side="right") - 1, minlength=len(bounds) - 1) + 1
    row = np.repeat(np.arange(len(lines)), lines)
    opening = np.zeros(len(row), bool)
    opening[np.cumsum(lines) - lines] = True
    starts = np.empty(len(row), np.int64)
    starts[opening], starts[~opening] = bounds[:-1], feeds + 1
    number = np.arange(len(row)) - np.searchsorted(row, row)
    words, begin, _ = hash_words(raw, bounds)
    values, first = distinct_per_row(words, np.searchsorted(begin, np.append(starts, len(raw))))
    return row, number, values, first


def _line_table(docs: DataFrame) -> DataFrame:
    """Rows (id, line, n, node) of all lines with words, and rows (chunk, slots, codes) with word counts.

    Counts are kept as twelfths of their binary logarithm, rounded up; a single one is exact.
    """
    def scan(batches):
        total = np.zeros(COUNTERS, np.uint32)
        for b in text_slices(batches, most=SLICE_BYTES):
            row, number, values, first = _line_sets(b.column("text"))
            n = np.diff(first)
            node = row_sums(mix(values), first)
            new = np.zeros(len(n), bool)
            new[np.unique(node, return_index=True)[1]] = True
            slots, found = np.unique((values[np.repeat(new, n)] % _U(COUNTERS)).astype(np.uint32), return_counts=True)
            total[slots] += found.astype(np.uint32)
            some = np.flatnonzero(n > 0)
            none = pa.nulls(len(some), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [b.column("id").take(pa.array(row[some])), pa.array(number[some]), pa.array(n[some]),
                 pa.array(node[some].view(np.int64)), pa.nulls(len(some), pa.int64()), none, none],
                ["id", "line", "n", "node", "chunk", "slots", "codes"])
        for c in range(COUNTERS // CHUNK):
            own = total[c * CHUNK:(c + 1) * CHUNK]
            slots = np.flatnonzero(own)
            if len(slots):
                codes = np.ceil(12 * np.log2(own[slots])).clip(0, 255).astype(np.uint8)
                no = pa.nulls(1, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [no, no, no, no, pa.array([c]), pa.array([slots.astype(np.uint16).tobytes()], pa.binary()),
                     pa.array([codes.tobytes()], pa.binary())], ["id", "line", "n", "node", "chunk", "slots", "codes"])

    return docs.mapInArrow(scan, "id long, line long, n long, node long, chunk long, slots binary, codes binary")


def _word_counts(table: DataFrame) -> np.ndarray:
    """Upper bound of the number of lines for each counter; its size does not depend on the corpus."""
    def add(chunk: pa.Table) -> pa.Table:
        total = np.zeros(CHUNK)
        for slots, codes in zip(chunk.column("slots").to_pylist(), chunk.column("codes").to_pylist()):
            total[np.frombuffer(slots, np.uint16)] += np.exp2(np.frombuffer(codes, np.uint8) / 12)
        return pa.table({"chunk": chunk.column("chunk")[:1], "total": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    out = np.zeros((COUNTERS // CHUNK, CHUNK), np.float32)
    counted = table.where("chunk is not null").select("chunk", "slots", "codes")
    for r in counted.groupBy("chunk").applyInArrow(add, "chunk long, total binary").toLocalIterator():
        out[r["chunk"]] = np.frombuffer(r["total"], np.float32)
    return out.ravel()


def _bitmaps(values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """128 bits per line in two halves, each bit the parity of the number of words that fall on it."""
    halves = []
    for half in (_U(0), _U(1)):
        bit = np.where((values >> _U(57)) & _U(1) == half, _U(1) << (values >> _U(58)), _U(0))
        total = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bit)])
        halves.append(total[first[1:]] ^ total[first[:-1]])
    return halves


def _packed(entries: np.ndarray) -> bytes:
    """Entries as bytes, one field after the other, which compresses better than whole entries."""
    return b"".join(entries[field].tobytes() for field in _ENTRY.names)


def _unpacked(blocks: list[bytes]) -> np.ndarray:
    out = np.zeros(sum(map(len, blocks)) // _ENTRY.itemsize, _ENTRY)
    begin = 0
    for block in blocks:
        n, at = len(block) // _ENTRY.itemsize, 0
        for field in _ENTRY.names:
            out[field][begin:begin + n] = np.frombuffer(block, _ENTRY[field], n, at)
            at += n * _ENTRY[field].itemsize
        begin += n
    return out


def _entries(docs: DataFrame, counts, percent: int, buckets: int) -> DataFrame:
    """(bucket, rare, frequent): packed entries of each batch's distinct lines under their rarest words.

    Rare words have a bucket each; entries of frequent ones are spread by line.
    """
    def post(batches):
        common = counts.value
        for b in text_slices(batches, most=SLICE_BYTES):
            _, _, values, first = _line_sets(b.column("text"))
            node = row_sums(mix(values), first)
            one = np.unique(node, return_index=True)[1]
            n = np.diff(first)[one]
            line = np.repeat(np.arange(len(one)), n)
            place = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)
            word = values[first[one][line] + place]
            df = common[(word % _U(COUNTERS)).astype(np.int64)]
            # Lines stay together and their words come rarest first; equal counts keep the order of the hashes.
            rarity = np.log2(df).astype(np.float32).view(np.uint32).astype(np.uint64)
            order = np.argsort(line.astype(np.uint64) << _U(32) | rarity, kind="stable")
            word, df = word[order], df[order]
            use = (place <= (n - -(-n * percent // 100))[line]) & (df > 1)
            word, df, line, place = word[use], df[use], line[use], place[use]
            entries = np.zeros(len(word), _ENTRY)
            bits, more_bits = _bitmaps(values, first)
            for name, column in (("word", word >> _U(32)), ("n", n[line]), ("place", place), ("node", node[one][line]),
                                 ("bits", bits[one][line]), ("more_bits", more_bits[one][line])):
                entries[name] = column
            rare = df <= FEW_LINES
            bucket = (np.where(rare, word & _U(0xFFFFFFFF), entries["node"]) % _U(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, at = np.unique(bucket[order], return_index=True)
            parts = np.split(order, at[1:]) if len(found) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), *(pa.array([_packed(entries[part[kind[part]]]) for part in parts], pa.binary()) for kind in (rare, ~rare))],
                ["bucket", "rare", "frequent"])

    return docs.mapInArrow(post, "bucket long, rare binary, frequent binary")


def _candidates(entries: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) of lines under one rare word, and the entries (word, node, n, bits, more_bits) of frequent words."""
    frequent = ["word", "node", "n", "bits", "more_bits"]

    def match(table: pa.Table) -> pa.Table:
        e = _unpacked(table.column("rare").to_pylist())
        e = e[np.lexsort((e["node"], e["n"], e["word"]))]
        word, node, bits, more_bits = (np.ascontiguousarray(e[c]) for c in ("word", "node", "bits", "more_bits"))
        n, place = e["n"].astype(np.int64), e["place"].astype(np.int64)
        new = np.ones(len(e), bool)
        new[1:] = (word[1:] != word[:-1]) | (node[1:] != node[:-1])  # the same line from another batch
        word, node, bits, more_bits, n, place = (x[new] for x in (word, node, bits, more_bits, n, place))
        found, at, step = [np.zeros((0, 2), np.uint64)], np.arange(len(word)), 1
        while len(at):
            at = at[at + step < len(word)]
            at = at[(word[at] == word[at + step]) & (n[at + step] * percent <= n[at] * 100)]  # sizes ascend under a word
            to = at + step
            size = n[at] + n[to]
            least = -(-size * percent // (100 + percent))  # words that similar lines share
            apart = np.bitwise_count(bits[at] ^ bits[to]).astype(np.int64) + np.bitwise_count(more_bits[at] ^ more_bits[to])
            fits = apart <= size - 2 * least
            a, b, least = at[fits], to[fits], least[fits]
            fits = np.minimum(n[a] - place[a], n[b] - place[b]) + np.minimum(place[a], place[b]) >= least
            found.append(np.stack([node[a[fits]], node[b[fits]]], axis=1))
            step += 1
        pairs = np.unique(np.sort(np.concatenate(found).view(np.int64), axis=1), axis=0)
        others = _unpacked(table.column("frequent").to_pylist())
        no_pair, no_entry = pa.nulls(len(others), pa.int64()), pa.nulls(len(pairs), pa.int64())
        columns = [pa.chunked_array([pa.array(pairs[:, k]), no_pair]) for k in (0, 1)]
        columns += [pa.chunked_array([no_entry, pa.array(others[c].astype(np.uint64).view(np.int64))]) for c in frequent]
        return pa.table(columns, names=["a", "b", *frequent])

    return entries.groupBy("bucket").applyInArrow(match, "a long, b long, word long, node long, n long, bits long, more_bits long")


class _WordSets:
    """Verification of candidate pairs on the whole word sets of their lines."""

    def __init__(self, docs: DataFrame, lines: DataFrame, percent: int):
        self.docs, self.lines, self.percent = docs, lines, percent

    def _sets(self, nodes: DataFrame) -> DataFrame:
        def pick(batches):
            for b in text_slices(batches, most=SLICE_BYTES):
                _, number, values, first = _line_sets(b.column("text"))
                begin = np.append(np.flatnonzero(number == 0), len(number))
                wanted = b.column("wanted").to_pylist()
                at = np.array([begin[i] + w for i, want in enumerate(wanted) for w in want], np.int64)
                sets = [values[first[k]:first[k + 1]].view(np.int64) for k in at]
                node = row_sums(mix(values), first)[at] if len(at) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(sets, pa.list_(pa.int64()))],
                                                 ["node", "words"])

        places = (self.lines.join(nodes, "node").groupBy(F.col("first.id").alias("id"))
                  .agg(F.collect_set("first.line").alias("wanted")))
        found = self.docs.join(bounded_broadcast(places, BROADCAST_ROWS), "id").select("text", "wanted")
        return found.mapInArrow(pick, "node long, words array<long>").dropDuplicates(["node"])

    def matches(self, pairs: DataFrame) -> DataFrame:
        """(node): lines of ``pairs`` that an earlier line of the pair matches."""
        sets = store(self._sets(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
                     .join(self.lines.select("node", "first"), "node"))
        left, right = (sets.select(F.col("node").alias(x), F.col("words").alias(f"w{x}"), F.col("first").alias(f"f{x}"))
                       for x in ("a", "b"))
        both = F.size(F.array_intersect("wa", "wb"))
        return (pairs.join(left, "a").join(right, "b")
                .where(both * 100 >= (F.size("wa") + F.size("wb") - both) * self.percent)
                .select(F.when(F.col("fa") > F.col("fb"), F.col("a")).otherwise(F.col("b")).alias("node")).distinct())


def _matches_of_frequent_words(entries: DataFrame, sets: _WordSets, percent: int) -> DataFrame | None:
    """(node): lines matched by an earlier line that shares one of their frequent prefix words."""
    rows = entries.where("word is not null").dropDuplicates(["word", "node"])
    several = rows.groupBy("word").count().where("count > 1").select("word")
    left = store(rows.join(several, "word").join(sets.lines.select("node", "first"), "node")
                 .select("word", "node", "n", "bits", "more_bits", "first").withColumn("done", F.lit(False)))
    matched, at_once = None, FIRST_HEADS
    while not left.isEmpty():
        heads = store(top_k_per_group(left, ["word"], ["first"], at_once, salt_col="node")
                      .select("word", *[F.col(c).alias(f"h_{c}") for c in ("node", "n", "bits", "more_bits", "first")]))
        size = F.col("n") + F.col("h_n")
        least = F.ceil(size * percent / (100 + percent))
        apart = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"h_{c}"))) for c in ("bits", "more_bits"))
        pairs = store(left.where("not done").join(heads, "word")
                      .where((F.col("h_first") < F.col("first"))
                             & (F.least("n", "h_n") * 100 >= F.greatest("n", "h_n") * percent)
                             & (apart <= size - 2 * least))
                      .select(F.least("node", "h_node").alias("a"), F.greatest("node", "h_node").alias("b")).distinct())
        found = sets.matches(pairs)
        matched = store(found if matched is None else matched.union(found).distinct())
        left = (left.join(heads.select("word", F.col("h_node").alias("node")), ["word", "node"], "left_anti")
                .join(matched.withColumn("hit", F.lit(True)), "node", "left")
                .withColumn("done", F.col("done") | F.coalesce("hit", F.lit(False))).drop("hit"))
        # A word stays open while a line without a match has earlier lines that were no heads yet.
        last = left.groupBy("word").agg(F.max(F.when(~F.col("done"), F.col("first"))).alias("last"), F.min("first").alias("begin"))
        left = store(left.join(last.where("last > begin"), "word").where("first <= last").drop("last", "begin"))
        at_once *= 4
    return matched


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: id, ``text`` without repeated lines, ``n_lines`` and ``removed_lines`` (numbers from 0).

    A line goes when some earlier line, in this document or in one with a smaller id, has a word
    set whose Jaccard index with its own is at least ``percent`` / 100; A-Z are lower-cased.
    Whether that earlier line goes too makes no difference.  Lines without words stay, and a null
    text stays null with no lines.  Ids are expected to be unique: rows that repeat one count as
    the same place, so equal lines in them do not remove each other.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    table = store(_line_table(docs))
    counts = docs.sparkSession.sparkContext.broadcast(_word_counts(table))
    occurrences = table.where("node is not null").select("id", "line", "n", "node")
    lines = store(occurrences.groupBy("node").agg(F.min(F.struct("id", "line")).alias("first"), F.count(F.lit(1)).alias("times"),
                                                  F.first("n").alias("n")))
    expected = lines.agg(F.sum(F.col("n") * (100 - percent) / 100 + 1)).first()[0] or 0
    entries = _entries(docs, counts, percent, max(8, math.ceil(expected / BUCKET_ENTRIES)))
    candidates = store(_candidates(entries, percent))
    sets = _WordSets(docs, lines, percent)
    matched = sets.matches(store(candidates.where("a is not null").select("a", "b").distinct()))
    frequent = _matches_of_frequent_words(candidates, sets, percent)
    matched = store(matched if frequent is None else matched.union(frequent).distinct())
    repeated = (lines.join(matched.withColumn("hit", F.lit(True)), "node", "left").where("hit or times > 1")
                .select("node", "first", F.coalesce("hit", F.lit(False)).alias("hit")))
    removed = (occurrences.join(bounded_broadcast(repeated, BROADCAST_ROWS), "node")
               .where(F.col("hit") | (F.struct("id", "line") != F.col("first")))
               .groupBy("id").agg(F.sort_array(F.collect_set("line")).alias("removed")))
    split = F.split("text", "\n")
    places = F.sequence(F.lit(1), F.size("split"))
    removed_lines = F.coalesce("removed", F.array().cast("array<long>"))
    left = F.array_except(places, F.transform("removed_lines", lambda i: (i + 1).cast("int")))  # linear in a text's lines
    kept = F.transform(left, lambda i: F.element_at("split", i))
    return (docs.join(bounded_broadcast(store(removed), BROADCAST_ROWS), "id", "left").withColumn("split", split).withColumn("removed_lines", removed_lines)
            .select(F.col("id").alias(id_col),
                    F.when(F.size("removed_lines") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.greatest(F.size("split"), F.lit(0)).cast("long").alias("n_lines"), "removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return remove_repeated_lines(read_table(spark, source_dir, "documents"))
