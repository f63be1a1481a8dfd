"""A table appended to once per micro-batch, exactly once.

``foreachBatch`` may run a batch again after a restart. Each attempt writes
its rows to a folder of its own, and only a commit entry for the batch id
(written after the rows, and never twice) makes them visible; a batch that
is already committed is skipped. Readers see each batch id's committed rows
once, whatever happened in between. Nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tagloom.operators.joins import bounded_broadcast

_COMMIT = StructType([StructField("attempt", StringType(), False)])


class BatchTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.data_path = os.path.join(root, "data")
        self.commit_path = os.path.join(root, "_batches")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def committed(self, batch_id: int) -> bool:
        return self._exists(os.path.join(self.commit_path, f"batch_id={batch_id}"))

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Writes one micro-batch's rows, unless that batch id is already committed."""
        if self.committed(batch_id):
            return
        attempt = uuid.uuid4().hex
        (rows.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists")
         .parquet(os.path.join(self.data_path, f"batch_id={batch_id}", f"attempt={attempt}")))
        (self.spark.createDataFrame([(attempt,)], _COMMIT).coalesce(1).write.mode("errorifexists")
         .parquet(os.path.join(self.commit_path, f"batch_id={batch_id}")))

    def read(self) -> DataFrame:
        """Committed rows of every batch, with their ``batch_id``."""
        full = StructType([*self.schema.fields, StructField("batch_id", LongType(), True),
                           StructField("attempt", StringType(), True)])
        if not self._exists(self.commit_path):
            return self.spark.createDataFrame([], full).drop("attempt")
        commits = self.spark.read.schema(StructType([*_COMMIT.fields, StructField("batch_id", LongType())])) \
            .parquet(self.commit_path)
        data = self.spark.read.schema(full).parquet(self.data_path)
        return data.join(bounded_broadcast(commits), ["batch_id", "attempt"], "left_semi").drop("attempt")
