"""Held-out quality and probability laws of the single classifiers on the sf0.01 archive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def source_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def accuracy_and_majority(df):
    n = df.count()
    correct = df.where(F.col("label") == F.col("prediction")).count()
    majority = df.groupBy("label").count().agg(F.max("count")).first()[0]
    return correct / n, majority / n


def test_many_rows_are_learned_in_one_partition_for_each_core(spark):
    from shelfmark.ml.models import in_few_parts

    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 100 * cores, 1, 10 * cores)
    assert in_few_parts(rows, rows_per_part=10, most_rows=100).rdd.getNumPartitions() == cores
    assert in_few_parts(rows, rows_per_part=10, most_rows=50).rdd.getNumPartitions() == 2 * cores
    assert in_few_parts(rows).count() == 100 * cores
