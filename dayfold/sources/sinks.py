"""Parquet sinks: whole-table replace and per-partition replace.

Partitioned writes always use dynamic partition overwrite, so a rerun of one
date replaces only that date's folder and leaves every other partition alone
(the static default would delete them all).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], gathered: bool = False) -> None:
    """Replace only the partitions present in ``df``; others stay untouched.

    Rows are rebalanced on the partition columns first so each task writes few
    files per partition instead of one small file per (task, partition); with
    adaptive execution a large partition value is split over several tasks
    rather than landing in one.  Files are compressed by zstd, which halves hashes
    written as text.  ``gathered`` rows, which come from files that
    are partitioned in the same way or were rebalanced before, are written as they are.
    """
    (
        (df if gathered else df.hint("rebalance", *partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_days(df: DataFrame, path: str, column: str, schema: T.StructType,
                 days: Collection[dt.date] | None = None, present: DataFrame | None = None, gathered: bool = False) -> None:
    """Replace the partitions of ``days`` (all stored ones when None) by the rows of ``df``.

    Unlike :func:`write_partitions`, a stored day for which ``df`` has no rows
    is left empty.  ``present`` may name the days that ``df`` has rows for, if
    that is cheaper to read than ``df``.  For ``gathered`` see :func:`write_partitions`.
    """
    spark = df.sparkSession
    stored = read_parquet_or_none(spark, path, schema)
    if stored is not None and days is not None:
        stored = stored.where(F.col(column).isin(list(days)))  # reads no other partition
    # One row per day: a bounded list, not data.
    before = set() if stored is None else {r[0] for r in stored.select(column).distinct().collect()}
    write_partitions(df, path, [column], gathered)
    if not before:
        return
    now = {r[0] for r in (df if present is None else present).select(column).distinct().collect()}
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != column]))
    for day in before - now:
        write_table(empty, f"{path}/{column}={'__HIVE_DEFAULT_PARTITION__' if day is None else day.isoformat()}")


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to the table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet table, or return None when nothing exists at ``path``.

    Only absence is swallowed; any other read error propagates.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        if schema is not None:
            # A user schema defers the existence check to planning; force it now.
            df.inputFiles()
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
