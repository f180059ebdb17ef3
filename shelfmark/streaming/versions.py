"""A Parquet table kept by a streaming query: one complete version per micro-batch.

``foreachBatch`` writes the table's new state into a folder named by the batch id.  A
batch that is retried after a failure (Spark replays it with the same id) overwrites
the same folder, so the result is exactly-once; readers take the newest folder holding
a ``_SUCCESS`` marker.  Production deployments would use a table format with MERGE
instead; this keeps to plain Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"


class BatchVersions:
    """Versions of one table under ``root``: ``root/v<batch id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def complete_ids(self) -> list[int]:
        path, fs = self._fs()
        if not fs.exists(path):
            return []
        ids = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    ids.append(int(name[len(_PREFIX):]))
        return sorted(ids)

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{_PREFIX}{batch_id:012d}"

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version, or the newest older than ``before``; None when there is none."""
        ids = [i for i in self.complete_ids() if before is None or i < before]
        return self.spark.read.parquet(self.path(ids[-1])) if ids else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))
