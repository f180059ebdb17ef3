"""Intermediate tables of the corpus operators, and links turned into groups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import checkpoint_root


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    This cuts the lineage: what later steps reuse is neither computed again nor lost with an executor.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each id of ``links`` (columns a and b).

    Every id takes the smallest label among its neighbours, then the label of that label, which
    halves the distance to the smallest id in each pass.  It ends when no label changes.
    """
    both = store(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = store(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("component").alias("was"), F.least("component", "near").alias("low"))
        jump = labels.select(F.col("id").alias("low"), F.col("component").alias("lower"))
        passed = store(lower.join(jump, "low").select("id", "was", F.least("low", "lower").alias("component")))
        labels = passed.select("id", "component")
        if passed.where("component < was").isEmpty():
            return labels
