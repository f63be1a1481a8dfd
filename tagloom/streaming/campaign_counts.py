"""Yearly campaign participation counts kept current while CRM rows arrive as a stream.

Participations are filtered from the CRM stream and counted per phone key and
event date by a stateful streaming aggregation (no watermark: a row loaded long
after its event still counts). After each micro-batch the changed counters are
stored in a batch table, exactly once per batch; the current counter is the one
from the latest batch. The trailing year is applied when counts are read, so
one stream serves every run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tagloom import schemas
from tagloom.config import Settings
from tagloom.plans.campaign import all_participations, participations
from tagloom.plans.identity import owners
from tagloom.sources.tables import Tables, recent_dates
from tagloom.streaming.batch_table import BatchTable

COUNTS = StructType([StructField("phone_key", StringType(), True),
                     StructField("event_date", DateType(), True),
                     StructField("participations", LongType(), True)])


def participation_counts(contacts_stream: DataFrame) -> DataFrame:
    """Running participations per phone key and event date over a CRM contact stream."""
    return (all_participations(contacts_stream).groupBy("phone_key", F.to_date("event_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("participations")))


def run(spark: SparkSession, contacts_stream: DataFrame, store_root: str, checkpoint: str) -> int:
    """Processes what the stream holds now (``availableNow``) and returns the number of batches run.

    Progress lives in ``checkpoint``; rerunning with the same folders continues
    where the last run stopped, and a batch is never stored twice.
    """
    table = BatchTable(spark, store_root, COUNTS)
    seen = []

    def store(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
        seen.append(batch_id)

    query = (participation_counts(contacts_stream).writeStream
             .outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(store)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return len(seen)


def current_counts(spark: SparkSession, store_root: str, s: Settings) -> DataFrame:
    """(phone_key, participations): each key's count over the year up to the run date, from all stored batches."""
    stored = BatchTable(spark, store_root, COUNTS).read().where(recent_dates("event_date", s.as_of, s.history_days))
    latest = stored.groupBy("phone_key", "event_date").agg(F.max_by("participations", "batch_id").alias("n"))
    return latest.groupBy("phone_key").agg(F.sum("n").alias("participations"))


def person_counts(t: Tables, counts: DataFrame) -> DataFrame:
    """(person_id, participations) for every person with a phone key, zero without any."""
    return (owners(t).join(counts, "phone_key", "left")
            .select("person_id", F.coalesce("participations", F.lit(0)).cast("long").alias("participations")))


def batch_person_counts(t: Tables, s: Settings) -> DataFrame:
    """The same result computed in one batch over the whole table, for comparison."""
    counts = participations(t, s).groupBy("phone_key").agg(F.count(F.lit(1)).alias("participations"))
    return person_counts(t, counts)


def read_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """CRM contact files arriving in ``source_dir``, oldest first, as a stream; a batch takes all new files by default."""
    stream = spark.readStream.schema(schemas.CRM_CONTACTS)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(source_dir)
