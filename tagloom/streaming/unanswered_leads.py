"""Leads that had no test drive within two weeks, kept current while CRM rows arrive as a stream.

The stream keeps, per phone key and day, that day's leads and whether there was
a test drive, without a watermark: a row loaded long after its event still
counts, and a late test drive takes leads off the list again. After each
micro-batch the changed days are stored, exactly once per batch, and the list
is published anew, since earlier leads fall due as time goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, StringType, StructField, StructType

from tagloom import schemas
from tagloom.sinks.published import publish
from tagloom.streaming.batch_table import BatchTable

ANSWER_DAYS = 14
LEAD = StructType([schemas.CRM_CONTACTS[c] for c in ("row_id", "dealer", "dept", "model_code")])
DAYS = StructType([StructField("phone_key", StringType()), StructField("day", DateType()),
                   StructField("leads", ArrayType(LEAD)), StructField("driven", BooleanType()),
                   StructField("loaded_on", DateType())])


def contact_days(contacts: DataFrame) -> DataFrame:
    """Per phone key and day: its leads, whether there was a test drive, and the latest day of loading.

    Rows of other kinds, or without key or date, come together in one row
    without a key. They only tell how far the clock has moved.
    """
    counts = F.col("source").isin("lead", "test_drive") & F.col("phone_key").isNotNull() & F.col("event_ts").isNotNull()
    lead = F.when(counts & (F.col("source") == "lead"), F.struct(*LEAD.names))
    return (contacts.select(F.when(counts, F.col("phone_key")).alias("phone_key"),
                            F.when(counts, F.to_date("event_ts")).alias("day"), lead.alias("lead"),
                            (counts & (F.col("source") == "test_drive")).alias("drive"), F.to_date("loaded_at").alias("loaded"))
            .groupBy("phone_key", "day").agg(F.collect_list("lead").alias("leads"), F.bool_or("drive").alias("driven"),
                                             F.max("loaded").alias("loaded_on")))


def unanswered(days: DataFrame) -> DataFrame:
    """(row_id, phone_key, dealer, dept, model_code, event_date): leads that are due and unanswered.

    ``days`` is as ``contact_days`` gives it. A lead is due when the latest day
    of loading is more than ``ANSWER_DAYS`` after it, and answered by a test
    drive of its phone key 0 to ``ANSWER_DAYS`` days after it.
    """
    clock = days.agg(F.max("loaded_on")).first()[0]
    later = Window.partitionBy("phone_key").orderBy(F.desc("day"))
    next_drive = F.last(F.when(F.col("driven"), F.col("day")), ignorenulls=True).over(later)
    waited = F.coalesce(F.datediff("next_drive", "day") > ANSWER_DAYS, F.lit(True))
    return (days.where(F.col("phone_key").isNotNull()).withColumn("next_drive", next_drive)
            .where(waited & (F.datediff(F.lit(clock).cast("date"), "day") > ANSWER_DAYS))
            .select("phone_key", F.col("day").alias("event_date"), F.inline("leads"))
            .select("row_id", "phone_key", "dealer", "dept", "model_code", "event_date"))


def stored_days(spark: SparkSession, store_root: str) -> DataFrame:
    """The latest state of every phone key's days over all stored batches."""
    latest = F.max_by(F.struct("leads", "driven", "loaded_on"), "batch_id").alias("latest")
    return (BatchTable(spark, store_root, DAYS).read().groupBy("phone_key", "day").agg(latest)
            .select("phone_key", "day", "latest.*"))


def run(spark: SparkSession, contacts_stream: DataFrame, store_root: str, checkpoint: str, table: str) -> int:
    """Processes what the stream holds now, publishes the list as ``table``, and returns the number of batches run.

    Progress lives in ``checkpoint``. Rerunning with the same folders continues
    where the last run stopped, and no batch is stored twice.
    """
    days, seen = BatchTable(spark, store_root, DAYS), []

    def store(batch: DataFrame, batch_id: int) -> None:
        days.write_batch(batch, batch_id)
        publish(unanswered(stored_days(spark, store_root)), table, f"{store_root}/list")
        seen.append(batch_id)

    query = (contact_days(contacts_stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(store).trigger(availableNow=True).start())
    query.awaitTermination()
    return len(seen)
