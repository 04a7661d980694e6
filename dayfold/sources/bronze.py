"""Bronze landing: archive members stored unchanged, partitioned by dataset and date.

The export manifest names the archives of each endpoint and export date.
Members of listed archives are landed with their body as-is (NULL,
truncated or non-JSON text included; nothing is parsed here).  A member
landed more than once keeps its latest copy, so reruns never duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold.functions.dates import text_date
from dayfold.sources.landed import files
from dayfold.sources.sinks import write_partitions

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("export_date", T.DateType()),
    ]
)

BRONZE_COLUMNS = ["dataset", "export_date", "archive", "member", "content"]


def listed_members(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """File members whose archive the manifest lists, latest copy per member.

    The manifest side has one row per listed archive; adaptive execution
    broadcasts it only when its measured size is under the broadcast limit.
    """
    listed = files(landed).join(
        manifest.select(F.col("file").alias("archive")).distinct(), "archive", "left_semi"
    )
    return latest_copies(listed, "file_id")


def latest_copies(members: DataFrame, tie: str) -> DataFrame:
    """Bronze rows of landed members: of each member the copy that landed last, ties by the larger ``tie``."""
    w = Window.partitionBy("dataset", "export_date", "archive", "member").orderBy(
        F.col("landed_at").desc(), F.col(tie).desc()
    )
    return (
        members.withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .select(
            "dataset",
            text_date("export_date").alias("export_date"),
            "archive",
            "member",
            F.col("body").alias("content"),
        )
    )


def ingest_summary(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per dataset and export date: the landed file names and the manifest's declared count."""
    landed_files = (
        landed.groupBy("dataset", "export_date")
        .agg(F.array_sort(F.collect_set(F.when(~F.col("member").endswith("/"), F.col("member")))).alias("files"))
    )
    declared = manifest.groupBy(F.col("endpoint").alias("dataset"), "export_date").agg(
        F.sum("total_records").alias("declared_records")
    )
    both = landed_files.join(declared, ["dataset", "export_date"], "full_outer")
    names = F.coalesce(F.col("files"), F.array().cast("array<string>"))
    return both.select(
        "dataset",
        text_date("export_date").alias("export_date"),
        names.alias("files"),
        F.size(names).cast("int").alias("file_count"),
        F.col("declared_records").cast("bigint").alias("declared_records"),
    )


def land_bronze(spark: SparkSession, landed: DataFrame, manifest: DataFrame, bronze_root: str) -> DataFrame:
    """Write listed members into bronze; a rerun replaces only the partitions it writes."""
    write_partitions(listed_members(landed, manifest), bronze_root, ["dataset", "export_date"])
    return read_bronze(spark, bronze_root)


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_root).select(*BRONZE_COLUMNS)
