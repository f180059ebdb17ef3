"""Centroid clustering with exact integer distances, read off bit planes.

The components of a vector become integers, and each binary digit of 64 components is packed into
one 64-bit word: a bit plane.  The dot product of two vectors is then a sum of the bits that a plane
of one shares with a plane of the other, each counted with the weight of both digits.  Distances are
exact, so ties are real ties and a repeated run gives the same clusters whatever the partitioning.

Vectors are packed once and stored.  Every round reads the planes, and each task sends back one sum
for each centroid, so nothing but a few sums is shuffled however many vectors a cluster has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.tables import read_table, store

BLOCK_ROWS = 4096
LIMIT = 1 << 27  # larger integers could give distances that a long cannot hold

_RESULT = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"


def bit_planes(values: np.ndarray, digits: int) -> np.ndarray:
    """(rows, digits, words): the planes of non-negative integers below 2**digits, lowest digit first."""
    rows, dims = values.shape
    padded = np.zeros((rows, -(-dims // 64) * 64), np.int64)
    padded[:, :dims] = values
    planes = [np.packbits((padded >> d & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8") for d in range(digits)]
    return np.stack(planes, axis=1) if planes else np.zeros((rows, 0, padded.shape[1] // 64), np.uint64)


def components(planes: np.ndarray, dims: int) -> np.ndarray:
    """The integers that ``bit_planes`` packed."""
    rows, digits, words = planes.shape
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(rows, digits, words * 8), axis=2, bitorder="little")
    out = np.zeros((rows, dims), np.int64)
    for d in range(digits):
        out += bits[:, d, :dims].astype(np.int64) << d
    return out


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot product of every row of ``a`` with every row of ``b``, both given as planes."""
    digits, words = a.shape[1:]
    out = np.zeros((len(a), len(b)), np.int64)
    for weight in range(2 * digits - 1):
        shared = np.zeros(out.shape, np.uint32)
        for d in range(max(0, weight - digits + 1), min(digits, weight + 1)):
            for w in range(words):
                shared += np.bitwise_count(a[:, d, w, None] & b[None, :, weight - d, w])
        out += shared.astype(np.int64) << weight
    return out


def squared_norms(a: np.ndarray) -> np.ndarray:
    """Exact squared length of every row, given as planes."""
    out = np.zeros(len(a), np.int64)
    for d in range(a.shape[1]):
        for e in range(d + 1):
            shared = np.bitwise_count(a[:, d] & a[:, e]).sum(axis=1, dtype=np.int64)
            out += shared << (d + e + (d != e))
    return out


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the first of equally near ones, and the squared distance to it."""
    norms = squared_norms(centroids)
    clusters, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(points), BLOCK_ROWS):
        block = points[at:at + BLOCK_ROWS]
        apart = norms - 2 * dot_products(block, centroids)
        clusters.append(apart.argmin(axis=1))
        distances.append(apart.min(axis=1) + squared_norms(block))
    return np.concatenate(clusters), np.concatenate(distances)


def _packed(column: pa.Array, digits: int, words: int) -> np.ndarray:
    flat = np.frombuffer(b"".join(column.to_pylist()), "<u8")
    return flat.reshape(len(column), digits, words)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: float = 256, dims: int = 64, seed: str = "2",
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Clusters of the vectors after ``rounds`` rounds of moving centroids to the middle of their vectors.

    Columns: id, ``cluster``, ``distance`` (squared, to the own centroid), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all), and ``centroid``.  Component x counts as floor(``scale`` * x).  Left out
    are vectors without exactly ``dims`` components, with a null, NaN or infinite one, or with one of 2**27 / ``scale``
    or more, whose distances a long may not hold.  The first centroids are the vectors whose ids have the smallest SHA-256 after
    ``seed`` and a colon; with fewer vectors than ``clusters`` each is one.  Centroids without vectors stay where they are.
    Repeated rows each count and keep a row; no vectors give no rows.
    """
    spark, words = vectors.sparkSession, -(-dims // 64)
    v = F.col("vector")
    kept = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where((F.size(v) == dims) & F.forall(v, lambda x: F.coalesce(F.abs(x) < LIMIT / scale, F.lit(False)))))
    least, most = kept.agg(F.min(F.array_min(v)), F.max(F.array_max(v))).first()
    if least is None:
        return spark.createDataFrame([], _RESULT.replace("id ", f"`{id_col}` ", 1))
    low, digits = int(np.floor(scale * least)), int(np.floor(scale * most) - np.floor(scale * least)).bit_length()

    def pack(batches):
        for b in batches:
            x = b.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            raw = bit_planes(np.floor(scale * x).astype(np.int64) - low, digits).tobytes()
            size = digits * words * 8
            rows = [raw[i * size:(i + 1) * size] for i in range(len(x))]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(rows, pa.binary())], ["id", "planes"])

    points = store(kept.mapInArrow(pack, "id long, planes binary"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(order, "planes").limit(clusters).collect()
    centroids = np.frombuffer(b"".join(bytes(r["planes"]) for r in first), "<u8").reshape(len(first), digits, words)

    def sums(batches):
        total = np.zeros((len(centroids), dims + 1), np.int64)  # the last column counts the vectors
        for b in batches:
            block = _packed(b.column("planes"), digits, words)
            own, _ = nearest(block, centroids)
            rows = np.argsort(own, kind="stable")
            found, starts = np.unique(own[rows], return_index=True)
            if len(found):
                total[found, :dims] += np.add.reduceat(components(block[rows], dims), starts, axis=0)
                total[found, dims] += np.diff(np.append(starts, len(rows)))
        used = np.flatnonzero(total[:, dims])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "sums"])

    for _ in range(rounds):
        total = np.zeros((len(centroids), dims + 1), object)
        parts = points.mapInArrow(sums, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "part"))
        for r in parts.groupBy("cluster", "at").agg(F.sum("part").alias("total")).collect():
            total[r["cluster"], r["at"]] = r["total"]
        moved = components(centroids, dims)
        used = np.flatnonzero(total[:, dims])
        moved[used] = (total[used, :dims] // total[used, dims:]).astype(np.int64)
        centroids = bit_planes(moved, digits)

    def assign(batches):
        for b in batches:
            own, distance = nearest(_packed(b.column("planes"), digits, words), centroids)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(own, pa.int32()), pa.array(distance, pa.int64())],
                                             ["id", "cluster", "distance"])

    assigned = store(points.mapInArrow(assign, "id long, cluster int, distance long"))
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    middles = (components(centroids, dims) + low).tolist()
    report = [(c, total, sum(inertia.values()), middles[c]) for c, total in inertia.items()]
    report = spark.createDataFrame(report, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(report), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of all embeddings, with a digest of each centroid."""
    found = cluster_vectors(read_table(spark, source_dir, "embeddings"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
