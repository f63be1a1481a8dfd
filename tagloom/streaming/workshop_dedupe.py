"""Workshop lines ingested as a stream into a staging table, each line once.

The stream is deduplicated on ``row_id`` (copies of an export row share it)
with streaming state and no watermark, so a repeat is dropped however late it
arrives. The staging table is Spark's file sink, whose commit log makes each
micro-batch's files visible exactly once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom import schemas


def run(lines_stream: DataFrame, staging: str, checkpoint: str) -> None:
    """Appends every new distinct line of the stream to ``staging`` and stops when caught up."""
    query = (lines_stream.dropDuplicates(["row_id"]).writeStream
             .format("parquet")
             .outputMode("append")
             .option("checkpointLocation", checkpoint)
             .option("path", staging)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def staged_lines(spark: SparkSession, staging: str) -> DataFrame:
    """The staging table as committed by the stream."""
    return spark.read.schema(schemas.WORKSHOP_LINES).parquet(staging)


def read_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Workshop line files arriving in ``source_dir`` as a stream; a batch takes all new files by default."""
    stream = spark.readStream.schema(schemas.WORKSHOP_LINES)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(source_dir)
