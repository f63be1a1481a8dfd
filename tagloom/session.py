"""Spark session settings and the shared working folder.

Jobs never pick a machine-local folder for intermediate tables: they use the
shared folder the cluster names in ``spark.checkpoint.dir``. Only where that
setting is unset (a laptop, a test) is a fresh temporary folder chosen.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a tagging job wants on any cluster: adaptive execution (coalescing
# small shuffles, splitting skewed join partitions), a UTC session clock so
# dates never shift, redaction of literal AES keys in plans and logs, and
# concurrent writers for partitioned writes (no per-task sort when a task
# writes few partition folders), streaming state in RocksDB (off-heap, spilled to local disk, checkpointed as
# changelogs), since the de-duplication state holds one entry per row id ever seen.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.redaction.string.regex": "(?i)unhex\\('[0-9a-f]{32,}'\\)|0x[0-9A-F]{32,}",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tagloom") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in {**JOB_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 "spark.driver.memory": "8g"}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Only a local session without the setting (a laptop, a test) gets a fresh
    temporary folder; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="tagloom-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run's tables."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")
