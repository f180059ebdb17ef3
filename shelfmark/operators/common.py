"""Small DataFrame building blocks shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                    salt_buckets: int = 64, salt_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols``, with a 1-based ``rank`` column.

    Exact and skew-proof: rows are first ranked within (group, salt) slices, where the salt
    is a hash of ``salt_col`` (or of the whole row), and only the top ``k`` of each slice go
    on to the final per-group ranking.  The global top ``k`` of a group is always among the
    slices' top ``k``, so a hot group is sorted by many tasks, and the last step sees at
    most ``k * salt_buckets`` rows per group.  Ties must be broken by ``order_cols``.
    """
    salt_source = F.col(salt_col) if salt_col else F.struct(*df.columns)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_source), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    survivors = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def md5_bucket(key: F.Column, seed: int = 100, buckets: int = 100) -> F.Column:
    """First 8 hex digits of MD5('<seed>:<key>') as an integer, modulo ``buckets``.

    Depends on the key only, never on partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count is a cheap job over a small reference table; beyond the bound the join
    falls back to a shuffle that adaptive execution may still turn into a broadcast.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
