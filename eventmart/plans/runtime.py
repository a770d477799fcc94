"""Session-level helpers: where jobs keep their working data, and settings
sized for an input.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    It is read from the session. Only a local session may have none; it then
    gets a fresh folder. On a cluster each machine would write to its own disk,
    so a missing folder is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="eventmart-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, inside the session's checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's summary."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength()) if fs.exists(hadoop_path) else 0


# Target bytes per scan split and per shuffle partition: large enough to keep
# task overhead small, small enough that a sort or hash table of one partition
# fits an executor core's share of memory and spills gracefully otherwise.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
# Nested exports expand several times once flattened and shuffled.
SHUFFLE_EXPANSION = 3


def scale_settings(total_input_bytes: int) -> dict[str, str]:
    """Session settings sized for an input of ``total_input_bytes``.

    Shuffle partitions start at about one per 256 MB of expanded input
    (at least 8); adaptive execution then coalesces small partitions and
    splits skewed ones at run time, so the number only needs to be large
    enough. Streaming state goes to RocksDB, which keeps large keyed state
    off the JVM heap.
    """
    partitions = max(8, total_input_bytes * SHUFFLE_EXPANSION // TARGET_PARTITION_BYTES)
    return {
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        STATE_STORE: DISK_STATE,
    }


def apply_unset(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Apply ``settings`` for the keys the application did not set itself
    (at submit time or in the session); returns what was applied."""
    given = spark.sparkContext.getConf()
    applied = {}
    for key, value in settings.items():
        if given.contains(key):
            continue
        spark.conf.set(key, value)
        applied[key] = value
    return applied


def use_disk_state(spark: SparkSession) -> None:
    """Keep the state of streams on disk, off the JVM heap, unless the application chose a store.

    The number of state rows is only a metric, and keeping it costs one more
    lookup for every write.
    """
    apply_unset(spark, {STATE_STORE: DISK_STATE, COUNT_STATE_ROWS: "false"})
