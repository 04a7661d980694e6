"""Exact distinct counts over any span of days, from one stored summary for each day.

A summary has one bit for every value that occurs on its day.  Joining bitmaps
counts a value of several days once, so spans need neither the rows nor
estimates.  The bit of a value is its number in a stored list, which only grows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.operators.windows import global_row_number
from dayfold.session import cut_lineage
from dayfold.sources.sinks import append_rows, read_parquet_or_none, write_partitions


class SpanSummaries:
    """Summaries below ``root`` of the distinct ``values``, each one or more columns, on each ``day``.

    A value with a NULL part isn't counted; text is compared exactly.
    """

    def __init__(self, spark: SparkSession, root: str, day: str, values: Mapping[str, Sequence[str]]):
        self.spark, self.day, self.values = spark, day, values
        self.days, self.numbers = f"{root}/days", f"{root}/numbers"

    def add(self, rows: DataFrame) -> None:
        """Store the summaries of the days in ``rows``; each replaces that day's and leaves others as they are."""
        day = F.col(self.day).alias("day")
        seen = reduce(DataFrame.unionByName, [
            rows.where(" AND ".join(f"{c} IS NOT NULL" for c in columns)).select(
                day, F.lit(name).alias("kind"), F.to_json(F.array(*[F.col(c).cast("string") for c in columns])).alias("value")).distinct()
            for name, columns in self.values.items()])
        seen = cut_lineage(seen.where("day IS NOT NULL"))
        known = read_parquet_or_none(self.spark, self.numbers, "kind string, value string, number long")
        new = seen.select("kind", "value").distinct()
        last = 0
        if known is not None:
            new = new.join(known, ["kind", "value"], "left_anti")
            last = known.agg(F.max("number")).first()[0] or 0
        numbered = global_row_number(new, [F.col("kind").asc(), F.col("value").asc()], "number")
        append_rows(numbered.select("kind", "value", (F.col("number") + last).alias("number")), self.numbers)
        numbers = self.spark.read.parquet(self.numbers)
        bits = seen.join(numbers, ["kind", "value"]).groupBy("day", "kind", F.bitmap_bucket_number("number").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
        # Every day has a row of its own, also if none of its values counts.
        itself = rows.select(day).where("day IS NOT NULL").distinct().select(
            "day", F.lit("").alias("kind"), F.lit(0).cast("long").alias("bucket"), F.lit(None).cast("binary").alias("bits"))
        write_partitions(bits.unionByName(itself), self.days, ["day"])

    def every_span(self) -> DataFrame:
        """(from_date, to_date, days) and the number of distinct values of each kind, for any two stored days in order."""
        stored = self.spark.read.schema("kind string, bucket long, bits binary, day date").parquet(self.days)
        days = stored.where("kind = ''").select("day")
        # One row for each day: a bounded table.
        spans = days.select(F.col("day").alias("from_date")).join(F.broadcast(days.select(F.col("day").alias("to_date"))), F.col("from_date") <= F.col("to_date"))
        inside = F.col("day").between(F.col("from_date"), F.col("to_date"))
        merged = stored.join(F.broadcast(spans), inside).groupBy("from_date", "to_date", "kind", "bucket").agg(
            F.count(F.lit(1)).alias("n"), F.bitmap_count(F.bitmap_or_agg("bits")).alias("found"))
        return merged.groupBy("from_date", "to_date").agg(
            F.sum(F.when(F.col("kind") == "", F.col("n"))).cast("int").alias("days"),
            *[F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("found"))), F.lit(0)).alias(name) for name in self.values])
