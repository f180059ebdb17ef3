"""Session helpers: building a local session and locating the shared work folder.

Jobs write intermediate and result tables under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a written table
survives the loss of any executor and cuts the lineage of long plans.  The setting is
read from the session; only a local session without one gets a fresh folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORKSPACES: dict[tuple[str, str], str] = {}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "shelfmark") -> SparkSession:
    """A local session for tests and command-line runs, UI off, AQE on."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmark-ckpt-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, source_dir: str) -> str:
    """Folder for the tables and models one application derives from one source folder.

    The folder is new for each application, so results of an earlier run are never
    mistaken for current ones.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir))
    if key not in _WORKSPACES:
        digest = hashlib.sha1(key[1].encode()).hexdigest()[:10]
        root = checkpoint_root(spark).rstrip("/")
        _WORKSPACES[key] = f"{root}/shelfmark-{key[0]}-{uuid.uuid4().hex[:8]}/{digest}"
    return _WORKSPACES[key]


def source_state(spark: SparkSession, source_dir: str) -> str:
    """Short digest of the tables in a source folder: names, sizes, file counts and last changes.

    It changes when a table gains, loses or replaces files, so results stored under it are never stale.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = []
    for status in fs.listStatus(folder):
        content = fs.getContentSummary(status.getPath())
        tables.append((status.getPath().getName(), status.getModificationTime(), content.getLength(), content.getFileCount()))
    return hashlib.sha1(repr(sorted(tables)).encode()).hexdigest()[:10]


def new_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    """A fresh, unique folder below the workspace, for one run of a job."""
    return f"{workspace(spark, source_dir)}/{name}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a completed table (one with a ``_SUCCESS`` marker) is stored at ``path``."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def cached_table(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the table at ``path``, building and writing it first when it is absent."""
    if not table_exists(spark, path):
        write_table(build(), path)
    return spark.read.parquet(path)
