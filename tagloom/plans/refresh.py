"""Incremental campaign refresh: recompute only the people whose phone key got new CRM rows.

Keys with CRM rows loaded since the last run are found with a filter on
``loaded_at``; campaign tags are recomputed over the whole history but only
for those keys (participations are semi-joined to them before any
aggregation), and the affected people's campaign rows are merged into the tag
store. The run's high-water mark (latest ``loaded_at`` seen) is recorded, so
the next run starts from it.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tagloom.config import Settings
from tagloom.plans import campaign
from tagloom.plans.identity import owners
from tagloom.plans.runs import default_run_ts, publish_rows
from tagloom.sinks.tag_store import PREFIX_LEN, TagStore
from tagloom.sources.tables import Tables

MARK = StructType([StructField("last_run_ts", TimestampNTZType(), True)])
JOB = "campaign_incremental_refresh"


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def last_run(spark: SparkSession, state: str) -> dt.datetime | None:
    """The latest recorded high-water mark, or None before the first run."""
    if not _exists(spark, state):
        return None
    row = spark.read.schema(MARK).parquet(state).agg(F.max("last_run_ts").alias("m")).first()
    return row["m"] if row else None


def record_run(spark: SparkSession, state: str, mark: dt.datetime) -> None:
    """Adds a new high-water mark entry (entries are never rewritten)."""
    (spark.createDataFrame([(mark,)], MARK).coalesce(1).write.mode("errorifexists")
     .parquet(os.path.join(state, f"run={time.time_ns()}")))


def campaign_prefixes(t: Tables, s: Settings) -> list[str]:
    """Tag-id prefixes of the active campaign catalogue rows (a bounded reference list)."""
    cat = (t.tag_catalogue.where((F.col("brand") == s.brand) & (F.col("family") == "campaign")
                                 & F.col("retired_at").isNull())
           .select(F.substring("tag_id", 1, PREFIX_LEN).alias("p")).distinct())
    return sorted(r["p"] for r in cat.collect())


def refreshed_rows(t: Tables, s: Settings, since: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(tag rows of affected people, affected people) for keys with rows loaded after ``since``."""
    keys = campaign.changed_keys(t, since)
    affected = owners(t).join(keys, "phone_key", "left_semi").select("person_id").distinct()
    return campaign.campaign_tags(t, s, keys=keys), affected


def refresh_campaign_tags(t: Tables, s: Settings, store: TagStore, state: str,
                          since: dt.datetime | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Merges recomputed campaign rows of affected people into ``store``; returns those tag rows."""
    spark = t.spark
    since = since or last_run(spark, state) or dt.datetime.min
    rows, affected = refreshed_rows(t, s, since)
    published = publish_rows(t, s, "campaign", rows, run_ts or default_run_ts(s), JOB)
    store.merge_people(published, affected, campaign_prefixes(t, s))
    mark = t.crm_contacts.agg(F.max("loaded_at").alias("m")).first()["m"]
    record_run(spark, state, mark or since)
    return rows
