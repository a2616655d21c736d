"""Spark session helpers: a tuned session, the shared work folder and checked broadcasts."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every executor as a broadcast hash table.
# Dimensions above it are joined with a shuffle instead.
BROADCAST_MAX_ROWS = 1_000_000

# Row counts of checked plans: key -> (count, time). Entries expire after a few minutes so
# a table rewritten in place is counted again.
_row_counts: dict[str, tuple[int, float]] = {}
CACHE_SECONDS = 300.0


def build_session(master: str | None = None, app_name: str = "benchmart",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution, skew-join handling and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               # checkpoint files are removed by Spark once nothing references them
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # streaming de-duplication state lives in RocksDB (off-heap, on local disk
               # per executor, snapshotted to the checkpoint) instead of the JVM heap
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset in a local run is
    a fresh temporary folder created and registered; on a cluster an unset folder is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="benchmart-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name, unique to this call, under the shared work folder."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def plan_key(df: DataFrame, purpose: str) -> str:
    """A cache key for a result derived from ``df``'s logical plan."""
    return f"{purpose}:{df.semanticHash()}"


def cached_scalar(key: str, compute):
    """Memoise a small result of a Spark job for ``CACHE_SECONDS``."""
    hit = _row_counts.get(key)
    now = time.monotonic()
    if hit is not None and now - hit[1] < CACHE_SECONDS:
        return hit[0]
    value = compute()
    _row_counts[key] = (value, now)
    return value


def row_count(df: DataFrame, key: str | None = None, limit: int = BROADCAST_MAX_ROWS) -> int:
    """Rows of ``df``, counted up to ``limit + 1``; memoised per plan (or ``key``)."""
    key = key or plan_key(df, f"rows<={limit}")
    return cached_scalar(key, lambda: df.limit(limit + 1).count())


def broadcast_if_small(df: DataFrame, key: str | None = None,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be at most ``max_rows``.

    Beyond the bound the frame is returned unchanged and the planner falls back to a
    shuffle join (sort-merge or shuffled hash), with adaptive execution re-planning it.
    """
    if row_count(df, key, max_rows) <= max_rows:
        return F.broadcast(df)
    return df


def checkpoint(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared work folder."""
    spark = spark or df.sparkSession
    work_dir(spark)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet under the shared work folder and reading it back.

    Cheaper than a checkpoint for wide rows (columnar, compressed) when later steps need the
    same rows but not the same partitioning. :func:`release` deletes the folder afterwards.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    out = spark.read.parquet(path)
    _materialized[id(out)] = path
    return out


_materialized: dict[int, str] = {}


def release(df: DataFrame) -> None:
    """Delete the folder that :func:`materialize` wrote for ``df`` (and only that folder)."""
    path = _materialized.pop(id(df), None)
    if path is None:
        return
    jvm = df.sparkSession._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(hpath, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python file APIs."""
    return path[5:] if path.startswith("file:") else path


__all__ = ["build_session", "work_dir", "new_run_dir", "row_count", "broadcast_if_small",
           "checkpoint", "materialize", "release", "exists", "local_path", "BROADCAST_MAX_ROWS"]
