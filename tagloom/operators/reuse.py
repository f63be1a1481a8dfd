"""Run-scoped reuse of shared intermediate tables.

A family run derives many tags from the same few intermediates (visit-days,
transactions, contacts). Column pruning makes each branch's copy of a shared
subtree slightly different, so Spark cannot reuse one exchange for all of
them, and every branch re-plans and re-runs the whole subtree.

A ``Reuse`` scope computes each shared intermediate once. By default it
writes it as a Parquet table under a new folder in the cluster's shared
checkpoint folder and reads it back: later plans start from a short scan
(with column pruning), a lost executor re-reads the table instead of
recomputing its lineage, and plan analysis stays small. With
``mode="persist"`` it persists instead (memory, then local disk; lost blocks
are recomputed from lineage). Outside a scope it does nothing, so the same
plan code also returns plain lazy DataFrames.

Only the folders a scope wrote itself are removed when it ends, and only
if ``keep`` is false.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame


class Reuse:
    def __init__(self, enabled: bool = True, mode: str = "table", keep: bool = True):
        if mode not in ("table", "persist"):
            raise ValueError(f"unknown reuse mode {mode!r}")
        self.enabled = enabled
        self.mode = mode
        self.keep = keep
        self._held: list[DataFrame] = []
        self._root: str | None = None
        self._written: list[str] = []

    def __call__(self, df: DataFrame) -> DataFrame:
        if not self.enabled:
            return df
        if self.mode == "persist":
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._held.append(df)
            return df
        spark = df.sparkSession
        if self._root is None:
            from tagloom.session import scratch_path
            self._root = scratch_path(spark, "reuse")
        path = os.path.join(self._root, f"t{len(self._written)}")
        df.write.parquet(path)
        self._written.append(path)
        return spark.read.parquet(path)

    def release(self) -> None:
        for df in self._held:
            df.unpersist()
        self._held.clear()
        if not self.keep and self._written:
            spark_fs_delete(self._written)
        self._written.clear()

    def __enter__(self) -> "Reuse":
        return self

    def __exit__(self, *exc) -> None:
        self.release()


def spark_fs_delete(paths: list[str]) -> None:
    """Removes folders this process wrote, through the Hadoop file system of each path."""
    from pyspark import SparkContext
    sc = SparkContext._active_spark_context
    if sc is None:
        return
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    for p in paths:
        jp = jvm.org.apache.hadoop.fs.Path(p)
        jp.getFileSystem(conf).delete(jp, True)


NO_REUSE = Reuse(enabled=False)
