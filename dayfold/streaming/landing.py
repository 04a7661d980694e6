"""Incremental landing of member files with Structured Streaming.

New landed-file batches arrive as Parquet files in an inbox folder.  Each
run processes everything that arrived since the last run
(``trigger(availableNow=True)``) and stops; progress lives in the
checkpoint, so a stop at any point resumes without loss or duplicates, and
a run with nothing new adds nothing.

* :func:`land_incrementally` appends every new file member to a bronze
  table partitioned by dataset and export date.  The file sink commits each
  micro-batch atomically through its metadata log, which gives exactly-once
  output across restarts.
* :func:`count_landings` keeps running counts per dataset and export date.
  Late files update their own date however late they arrive: there is no
  watermark, and the state is one row per (dataset, day), which stays
  small.  Each micro-batch replaces the result table with the complete
  counts, so replaying a batch after a crash cannot double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold.functions.dates import text_date
from dayfold.sources.landed import is_directory
from dayfold.sources.tables import LANDED_FILES_SCHEMA

STREAM_BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("member", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("export_date", T.DateType()),
    ]
)


def landed_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The inbox of landed-file batches as a stream (explicit schema, no inference)."""
    reader = spark.readStream.schema(LANDED_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def land_incrementally(spark: SparkSession, inbox: str, bronze_root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Append newly arrived file members to bronze; returns when the inbox is drained."""
    members = landed_stream(spark, inbox, max_files_per_trigger).where(~is_directory("member")).select(
        "file_id",
        "member",
        F.col("body").alias("content"),
        "landed_at",
        "dataset",
        text_date("export_date").alias("export_date"),
    )
    query = (
        members.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("dataset", "export_date")
        .trigger(availableNow=True)
        .start(bronze_root)
    )
    query.awaitTermination()


def read_stream_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Committed rows of the streamed bronze table (the sink's log hides partial files)."""
    return spark.read.schema(STREAM_BRONZE_SCHEMA).parquet(bronze_root).select(
        "file_id", "dataset", "export_date", "member", "content"
    )


def landing_counts(stream: DataFrame) -> DataFrame:
    """Running counts per dataset and export date; late means landed after the day following."""
    files = stream.where(~is_directory("member")).withColumn("export_day", text_date("export_date"))
    late = F.to_date("landed_at") > F.date_add("export_day", 1)
    return files.groupBy("dataset", F.col("export_day").alias("export_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(late).alias("late_files"),
        F.max("landed_at").alias("last_landed_at"),
    )


def count_landings(spark: SparkSession, inbox: str, result_root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Update the running counts with newly arrived files; returns when the inbox is drained."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_root)

    query = (
        landing_counts(landed_stream(spark, inbox, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_counts(spark: SparkSession, result_root: str) -> DataFrame:
    return spark.read.parquet(result_root).select(
        "dataset", "export_date", "files", "late_files", "last_landed_at"
    )
