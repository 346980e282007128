"""Session helpers: building a session for scripts and tests, and finding shared work space.

Jobs that write tables, checkpoints or streaming state need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the helpers here
read it from the running session and never invent a machine-local one there. Only a local
session (scripts, tests) with no such setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def local_session(cores: int = 8, app_name: str = "salesmart", shuffle_partitions: int | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """A local session tuned for small data: AQE on, UTC time, UI off, partitions matched to cores."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="salesmart-warehouse-"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only for a local session."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a folder shared by all executors; "
            "jobs that write tables or state need it.")
    folder = tempfile.mkdtemp(prefix="salesmart-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it read back, cutting its lineage.

    The rows are cached while the checkpoint is written, so the plan runs once rather than once
    for the action and again for the checkpoint files; the cache is released afterwards."""
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and state written by jobs: a ``salesmart`` folder beside the checkpoints."""
    base = ensure_checkpoint_dir(spark)
    # The checkpoint folder Spark reports is a per-application subfolder; keep job output beside it.
    return base.rstrip("/") + "-work"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Hadoop-compatible path exists, checked through the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark lists the folders and files of a read in a few tasks for each core.

    By default every one of up to 10,000 paths gets its own task, whose start takes longer than the listing
    and whose report to the driver is larger than what it found."""
    before = spark.conf.get(LISTING_TASKS_CONF)
    spark.conf.set(LISTING_TASKS_CONF, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS_CONF, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist), via the Hadoop file system."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fails if it already exists."""
    hpath, fs = _fs(spark, path)
    fs.create(hpath, False).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers pass only folders that they made themselves in the same run."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with Python file APIs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
