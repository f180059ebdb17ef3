"""Groups of documents whose word-shingle sets have a Jaccard index of at least a threshold.

The join is exact and size-aware.  Texts with equal sets are one node from the start.  A
node can only have a partner if enough of its smallest shingle hashes also occur in other
nodes; a first pass over hashes alone keeps the nodes for which that holds.  Their shingles
are then ordered by rarity.  Two linked sets share at least one shingle among their rarest
few, and at least two among one more:

* small sets enumerate the two-shingle subsets of those few, which are very selective keys;
* large sets, for which that would be too many subsets, scan the inverted lists of single
  shingles.

The size that divides them is where the estimated subsets and list entries cost least.

Most copies in a large group are found at once: each node is compared with the most typical
node under its three rarest shingles.  Only keys whose members these links leave apart go on.

Sets that meet under a key are compared in rounds: the most typical member of each key, and
one that belongs to the smallest group so far, are checked against all others.  Linked members
merge, and only keys whose members are still apart go on, with sixteen times as many members
checked in each round.  As two sets meet under many keys, one member each at first saves most comparisons
of sets that it links anyway.  Groups that were found are merged whole; their links are not followed again.  Sketches of 512 bits rule out nearly all pairs that share a passage but no more.  A few strangers among the copies of one text are thus done in one round.  A large group of near
copies therefore needs few comparisons per copy, and no comparison that could join two
groups is left out.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.tables import connected_components, read_table, store
from shelfmark.llm.wordhash import mix, row_sums, shingle_sets, text_slices
from shelfmark.operators.common import bounded_broadcast, top_k_per_group

BUCKET_HASHES = 2_000_000
SKETCH = [f"sketch{i}" for i in range(8)]  # columns of 64 bits each
MORE_HEADS = 16  # each round checks so many times the members of the round before
ENTRY_COST = 50  # storing and moving one entry takes as long as comparing about this many pairs of sketches
BROADCAST_ROWS = 2_000_000
LARGEST_SMALL_SET = 200


def _missing(n, percent: int):
    """How many shingles of a set of ``n`` a linked set may lack."""
    return n - -(-n * percent // 100)


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """(id, n, node, check): set size and two order-free digests of each text's shingle set."""
    def digest(batches):
        for b in text_slices(batches):
            values, first = shingle_sets(b.column("text"), words)
            yield pa.RecordBatch.from_pydict({
                "id": b.column("id"), "n": np.diff(first), "node": row_sums(mix(values), first).view(np.int64),
                "check": row_sums(mix(~values), first).view(np.int64)})

    return docs.mapInArrow(digest, "id long, n long, node long, check long")


def _count_shared(table: pa.Table) -> pa.Table:
    """(node, apart, together) from the packed blocks of a bucket, in whatever order they come.

    A node with copies in several batches can have a hash both marked ``several`` and plain.  The
    plain entry counts: ``together`` will stand for one batch only.
    """
    def joined(name, kind):
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    h, node, several = joined("hashes", np.uint64), joined("nodes", np.uint64), joined("several", bool)
    order = np.lexsort((several, node, h))
    h, node, several = h[order], node[order], several[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    other = np.zeros(len(h), bool)
    other[1:] = (h[1:] == h[:-1]) & (node[1:] != node[:-1])
    group = np.cumsum(new) - 1
    shared = (np.bincount(group, weights=other | several) > 0)[group] if len(h) else new
    once = new | other  # one entry for each hash and node, a plain one if there is any
    found, n = np.unique(node[shared & once & ~several], return_counts=True)
    known, times = joined("known", np.uint64), joined("times", np.int64)
    return pa.table({"node": np.concatenate([found, known]).view(np.int64),
                     "apart": np.concatenate([n, np.zeros(len(known), np.int64)]),
                     "together": np.concatenate([np.zeros(len(found), np.int64), times])})


def _shared_hashes(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """(node, shared): at least as many as the node's smallest hashes that other nodes have too.

    Hashes travel in packed blocks, one per batch and bucket.  A hash that several nodes of one
    batch have is known to be shared there, so a single entry stands for all of them and a
    frequent hash sends few entries to its bucket.
    """
    def post(batches):
        for b in text_slices(batches):
            values, first = shingle_sets(b.column("text"), words)
            n = np.diff(first)
            node = row_sums(mix(values), first)
            _, one = np.unique(node, return_index=True)  # equal sets count once
            take = np.zeros(len(n), np.int64)
            take[one] = np.minimum(n[one], _missing(n[one], percent) + n[one] // 10 + 1)
            row = np.repeat(np.arange(len(n)), take)
            at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(take) - take, take)
            order = np.argsort(values[at], kind="stable")
            h, owner = values[at][order], node[row][order]
            begins = np.ones(len(h), bool)
            begins[1:] = h[1:] != h[:-1]
            size = np.diff(np.append(np.flatnonzero(begins), len(h)))
            several = np.repeat(size > 1, size)
            known, times = np.unique(owner[several], return_counts=True)
            keep = ~several | begins
            h, owner, several = h[keep], owner[keep], several[keep]
            bucket = (h % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, at = np.unique(bucket[order], return_index=True)
            parts = np.split(order, at[1:]) if len(found) else []
            home = (known % np.uint64(buckets)).astype(np.int64)
            for k in np.union1d(found, home):
                i = np.searchsorted(found, k)
                own = parts[i] if i < len(found) and found[i] == k else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([int(k)]), "hashes": pa.array([h[own].tobytes()], pa.binary()),
                    "nodes": pa.array([owner[own].tobytes()], pa.binary()),
                    "several": pa.array([several[own].tobytes()], pa.binary()),
                    "known": pa.array([known[home == k].tobytes()], pa.binary()),
                    "times": pa.array([times[home == k].tobytes()], pa.binary())})

    packed = docs.mapInArrow(post, "bucket long, hashes binary, nodes binary, several binary, known binary, times binary")
    found = packed.groupBy("bucket").applyInArrow(_count_shared, "node long, apart long, together long")
    return found.groupBy("node").agg((F.sum("apart") + F.max("together")).alias("shared"))


def _parities(values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """For each row, 64 bits a column: bit i tells whether an odd number of the row's hashes fall on it."""
    place = mix(values) % np.uint64(64 * len(SKETCH))
    column, bit = place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63))
    sketches = []
    for i in range(len(SKETCH)):
        odd = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.where(column == i, bit, np.uint64(0)))])
        sketches.append((odd[first[1:]] ^ odd[first[:-1]]).view(np.int64))
    return sketches


def _explicit_sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, n, shingles, sketches): the whole shingle sets, for the texts that may have partners."""
    def sets(batches):
        for b in text_slices(batches):
            values, first = shingle_sets(b.column("text"), words)
            lists = pa.LargeListArray.from_arrays(first, values.view(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(np.diff(first)), lists, *map(pa.array, _parities(values, first))],
                                             ["id", "n", "shingles", *SKETCH])

    return docs.mapInArrow(sets, "id long, n long, shingles array<long>, " + ", ".join(f"{c} long" for c in SKETCH))


def _rarest_first(sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, alone, typical, rare, spare, listed, sketches) for nodes that can still have partners.

    ``alone``: how many of the node's shingles no other node has.
    ``rare``: the node's shared shingles, rarest first, as far as keys need them.  Shingles that
    no other node has come before all these in the order and use up ``spare`` places first.
    The shingles of a passage have the same holders throughout, so a digest of its holders stands for each shingle.
    """
    entries = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    common = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("df"), F.bit_xor(F.xxhash64("id")).alias("holders")).where("df > 1")
    spare = F.expr(f"n - ceil(n * {percent} / 100) - (n - count(1))").alias("spare")
    ranked = (entries.join(common, "shingle").groupBy("id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "holders", "shingle"))).alias("all"), (F.col("n") - F.count(F.lit(1))).alias("alone"),
                   (F.sum(F.log("df")) / F.col("n")).alias("typical"), spare)
              .where("spare >= 0"))
    ranked = ranked.join(sets.select("id", *SKETCH), "id")
    return ranked.select("id", "n", "alone", "typical", "spare", *SKETCH,
                         F.expr("transform(slice(all, 1, cast(spare + 2 as int)), x -> x.holders)").alias("rare"),
                         F.expr("aggregate(array_distinct(transform(slice(all, 1, cast(spare + 1 as int)), x -> struct(x.df, x.holders))),"
                                f" 0L, (s, x) -> s + least(x.df, {2 * MORE_HEADS}) + {ENTRY_COST})").alias("listed"))


def _subsets():
    """Keys of all two-shingle subsets of ``rare``."""
    return F.expr("array_distinct(flatten(transform(rare, (x, i) -> transform(slice(rare, i + 2, size(rare)), y -> xxhash64(x, y)))))")


def _boundary(ranked: DataFrame) -> int:
    """The largest set size that enumerates subsets, where both sides together cost least.

    A list entry is usually compared with the first heads of its list only, as most members merge then.
    """
    sizes = (ranked.groupBy(F.least("n", F.lit(LARGEST_SMALL_SET + 1)).alias("n"))
             .agg(F.sum(ENTRY_COST * F.size(_subsets())).alias("subsets"), F.sum("listed").alias("listed"))
             .orderBy("n").collect())
    best, cost = 0, sum(r["listed"] for r in sizes)
    lowest = cost
    for r in sizes:
        cost += r["subsets"] - r["listed"]
        if r["n"] <= LARGEST_SMALL_SET and cost < lowest:
            best, lowest = r["n"], cost
    return best


def _keys(ranked: DataFrame, boundary: int, percent: int) -> DataFrame:
    """(key, id, n, alone, typical, component, group_size, sketches, small): subsets of small sets, single shingles of all that large sets can meet."""
    node = ["id", "n", "alone", "typical", "component", "group_size", *SKETCH]
    small = F.col("n") <= boundary
    lists = F.expr("array_distinct(slice(rare, 1, cast(spare + 1 as int)))")
    subset_keys = ranked.where(small).select(F.explode(_subsets()).alias("key"), *node, F.lit(False).alias("small"))
    list_keys = (ranked.where(F.col("n") * 100 >= F.lit((boundary + 1) * percent))
                 .select(F.explode(lists).alias("key"), *node, small.alias("small")))
    return subset_keys.unionByName(list_keys)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold, checked on the whole sets."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b")
            .where(both * 100 >= (F.size("sa") + F.size("sb") - both) * percent).select(*pairs.columns))


def _heads(keys: DataFrame, at_once: int) -> DataFrame:
    """The ``at_once`` most typical members of each key and as many of its smallest groups, their columns marked as a head's."""
    typical, strange = (top_k_per_group(keys, ["key"], order, at_once, salt_col="id").drop("rank")
                        for order in ([F.desc("typical"), "id"], ["group_size", F.desc("typical"), "id"]))
    heads = typical.union(strange).dropDuplicates(["key", "id", "small"])
    return heads.select("key", F.col("id").alias("head"), *[F.col(c).alias(f"head_{c}") for c in ("n", "alone", "component", "small", *SKETCH)])


def _possible(percent: int):
    """Whether a member and a head can be linked: sizes, shingles that others have too, and sketches allow the threshold.

    Each bit in which two sketches differ stands for at least one shingle that only one of the sets has.
    """
    both = F.col("n") + F.col("head_n")
    shared = F.least(F.col("n") - F.col("alone"), F.col("head_n") - F.col("head_alone"))
    apart = reduce(add, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"head_{c}"))) for c in SKETCH])
    return ((F.least("n", "head_n") * 100 >= F.greatest("n", "head_n") * percent)
            & (shared * (100 + percent) >= both * percent) & (apart * (100 + percent) <= both * (100 - percent)))


def _first_links(ranked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of each node with the most typical node under its three rarest shingles."""
    keys = store(ranked.select(F.explode(F.slice(F.array_distinct("rare"), 1, 3)).alias("key"), "id", "n", "alone", "typical",
                               F.col("id").alias("component"), F.lit(1).alias("group_size"), F.lit(False).alias("small"), *SKETCH))
    pairs = (keys.join(_heads(keys, 1), "key").where((F.col("id") != F.col("head")) & _possible(percent))
             .select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct())
    return store(_linked(store(pairs), sets, percent))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, component) after ``links`` (a, b) between components have joined these."""
    joined = connected_components(links).withColumnRenamed("component", "joined").withColumnRenamed("id", "component")
    return store(groups.join(joined, "component", "left").select("id", F.coalesce("joined", "component").alias("component")))


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the component of each id and its size."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups.join(sizes, "component"), "id")


def _groups(ranked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, component): the smallest id that links reach from each id of ``ranked``."""
    groups = _merged(ranked.select("id", F.col("id").alias("component")), _first_links(ranked, sets, percent))
    ranked = store(_with_groups(ranked, groups))
    keys = _keys(ranked, _boundary(ranked), percent)
    members = keys.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("times"),
                                      F.bit_xor(F.xxhash64("id", "small")).alias("digest")).where("low < high")
    # One key stands for all that have the same members.
    needed = members.groupBy("low", "high", "times", "digest").agg(F.min("key").alias("key"))
    open_keys, at_once = store(keys.join(needed, "key", "left_semi")), 1
    while not open_keys.isEmpty():
        heads = store(_heads(open_keys, at_once))
        member, head = F.struct("id", "component"), F.struct(F.col("head").alias("id"), F.col("head_component").alias("component"))
        pairs = (open_keys.join(heads, "key")
                 .where((F.col("component") != F.col("head_component")) & ~(F.col("small") & F.col("head_small"))
                        & _possible(percent))
                 .select(F.least(member, head).alias("x"), F.greatest(member, head).alias("y")).distinct()
                 .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.component").alias("of_a"), F.col("y.component").alias("of_b")))
        links = _linked(store(pairs), sets, percent)
        groups = _merged(groups, links.select(F.least("of_a", "of_b").alias("a"), F.greatest("of_a", "of_b").alias("b")).distinct())
        left = open_keys.join(heads.select("key", F.col("head").alias("id")), ["key", "id"], "left_anti")
        left = _with_groups(left.drop("component", "group_size"), groups)
        apart = left.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        open_keys = store(left.join(apart, "key", "left_semi").select(*open_keys.columns))
        at_once *= MORE_HEADS
    return groups


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``words`` words, A-Z lower-cased; a shorter text
    has its whole word sequence as one run, and a text that is null or has no word has an empty
    set and no link.  Documents link when their sets' Jaccard index is at least ``percent`` / 100;
    ``component_id`` is the smallest id that links reach, the document's own included.  Rows with
    a repeated id each keep their row.  Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    summaries = store(_summaries(docs, words))
    total = summaries.agg(F.sum("n")).first()[0] or 0
    buckets = max(8, math.ceil(total * (100 - percent + 10) / 100 / BUCKET_HASHES))
    nodes = store(summaries.where("n > 0").groupBy("n", "node", "check").agg(F.min("id").alias("id")))
    # A partner of n shingles has at least percent * n of them, and one in ten of its own on top of what it may lack.
    enough = F.expr(f"floor(ceil(n * {percent} / 100) / 10) + 1")
    possible = store(nodes.join(_shared_hashes(docs, words, percent, buckets), "node").where(F.col("shared") >= enough)
                     .select("id"))
    sets = store(_explicit_sets(docs.join(bounded_broadcast(possible, BROADCAST_ROWS), "id", "left_semi"), words)
                 .dropDuplicates(["id"]))
    ranked = store(_rarest_first(sets, percent))
    groups = _groups(ranked, sets, percent).withColumnRenamed("id", "first")
    nodes = (nodes.withColumnRenamed("id", "first").join(groups, "first", "left")
             .withColumn("component", F.coalesce("component", "first")))
    return (summaries.join(nodes, ["n", "node", "check"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document in the ``documents`` table."""
    return jaccard_groups(read_table(spark, source_dir, "documents"))
