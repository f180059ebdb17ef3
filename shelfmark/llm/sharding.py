"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

A document's place on the ring is the hash of its text, so equal texts lie together and follow each other.  Each
shard owns the stretches of the ring before its virtual nodes.  Documents that find their
shard full go on clockwise to the next virtual node whose shard has room.  Shard capacities
add up to the number of documents, so counts differ by one at most, while a change of the
corpus or of the shards moves few documents beyond those it must.

The ring is divided into a fixed number of cells.  Only counts per cell reach the driver, which
plans what part of each cell goes where; documents are then ranked within their cell and
take their shard and slot from the plan.
"""

from __future__ import annotations

import bisect
import hashlib
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.tables import read_table, store

CELLS = 1 << 16
VIRTUAL_NODES = 128


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order."""
    def cell(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big") % CELLS

    return sorted((cell(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def plan_cells(counts: list[tuple[int, int, int]], shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple]:
    """Rows (cell, part, from, to, shard, slot): where the documents ranked from..to-1 of a cell's part go.

    ``counts`` has (cell, part, documents).  A part first fills its own shard; what is left over
    moves on clockwise once every shard has taken its own documents.
    """
    total = sum(n for _, _, n in counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    nodes = ring_nodes(shards, virtual_nodes)
    cells = [c for c, _ in nodes]
    plan, left = [], []

    def take(cell: int, part: int, start: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - used[shard])
        if n:
            plan.append((cell, part, start, start + n, shard, used[shard]))
            used[shard] += n
        return n

    for cell, part, n in sorted(counts):
        at = bisect.bisect_left(cells, cell) % len(nodes)
        done = take(cell, part, 0, n, nodes[at][1])
        if done < n:
            left.append((cell, part, done, n, at))
    for cell, part, done, n, at in left:
        while done < n:
            at = (at + 1) % len(nodes)
            done += take(cell, part, done, n - done, nodes[at][1])
    return plan


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.  The law is ``rows``:
    shards differ by one document at most, and slots run from 0 without a gap.  ``grown_shard``
    is null, as this law lets a further shard change more than its own documents.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = store(docs.select(F.col(id_col).cast("long").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(CELLS)).alias("cell")))
    spark = docs.sparkSession
    counts = placed.groupBy("cell").count().collect()
    usual = 1000 + 4 * sum(r["count"] for r in counts) // CELLS
    # A cell filled by one frequent text is divided by document id, so that no task ranks it alone.
    large = [(r["cell"], math.ceil(r["count"] / usual)) for r in counts if r["count"] > usual]
    large = spark.createDataFrame(large, "cell long, parts long")
    placed = (placed.join(F.broadcast(large), "cell", "left")
              .withColumn("part", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))).drop("parts"))
    counts = [tuple(r) for r in placed.groupBy("cell", "part").count().collect()]
    plan = pd.DataFrame(plan_cells(counts, shards), columns=["cell", "part", "start", "end", "shard", "first_slot"])
    plan = spark.createDataFrame(plan.astype("int64"), "cell long, part long, start long, end long, shard long, first_slot long")
    rank = F.row_number().over(Window.partitionBy("cell", "part").orderBy("text_crc32", "size", "id")) - 1
    return (placed.withColumn("rank", rank).join(F.broadcast(plan), ["cell", "part"])
            .where("rank >= start and rank < end")
            .select(F.col("id").alias(id_col), "size", "text_crc32", F.lit("rows").alias("law"),
                    F.col("shard").cast("int").alias("shard"), (F.col("first_slot") + F.col("rank") - F.col("start")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_documents(read_table(spark, source_dir, "documents"))
