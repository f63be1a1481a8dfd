"""Whole tables replaced at once: written to a new folder, then pointed to in Spark's catalog.

A reader sees the table either before or after the change. A write that stops
half way leaves the old table and can be repeated. No file is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame


def publish(df: DataFrame, name: str, location: str) -> DataFrame:
    """Makes ``df`` the content of table ``name``, in a new folder under ``location``; returns the table."""
    spark = df.sparkSession
    folder = os.path.join(location, f"write-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{folder}'")
    return spark.table(name)
