"""Joining each row with the latest one before it, however many rows a group has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayfold.session import cut_lineage


def latest_before(rows: DataFrame, events: DataFrame, by: str, at: str, event_at: str, tie: str, take: Sequence[str],
                  num_partitions: int | None = None) -> DataFrame:
    """``rows`` with the columns ``take`` of the latest of ``events`` not after ``at``, NULL if there is none.

    Only events with the same ``by`` count; of simultaneous ones, that with the
    largest ``tie``.  Both sides are sorted together by group and time, and
    each row takes the latest event seen so far.  The sorted rows are
    cut into ranges, so a large group is shared by many tasks; a range that
    begins inside a group starts from the latest event of the ranges before it,
    of which one row for each range is broadcast.  Rows without ``by`` or
    ``at`` find nothing.
    """
    event = F.struct(F.col(event_at).alias("at"), F.col(tie).alias("tie"), *[F.col(c).alias(f"take_{c}") for c in take])
    seen = events.where(F.col(event_at).isNotNull() & F.col(by).isNotNull()).select(
        F.col(by).alias("_by"), F.col(event_at).alias("_at"), F.lit(None).cast(rows.schema).alias("_row"), event.alias("_event"))
    asked = rows.select(F.col(by).alias("_by"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"),
                        F.lit(None).cast(seen.schema["_event"].dataType).alias("_event"))
    n = num_partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    last = F.col("_row").isNotNull()  # an event counts for rows of the same moment
    order = [F.col("_at").asc_nulls_first(), last.asc()]
    spread = F.xxhash64("_row")  # many rows of one moment still fill several ranges
    ranged = seen.unionByName(asked).repartitionByRange(n, F.col("_by"), *order, spread).withColumn("_range", F.spark_partition_id())
    upto = Window.partitionBy("_range", "_by").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = cut_lineage(ranged.withColumn("_found", F.max("_event").over(upto)))
    ends = local.groupBy("_range", "_by").agg(F.max("_event").alias("_event"))
    before = Window.partitionBy("_by").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("_range").alias("_r"), F.col("_by").alias("_b"), F.max("_event").over(before).alias("_earlier")).where(
        "_earlier IS NOT NULL")
    joined = local.where("_row IS NOT NULL").join(
        F.broadcast(carried), (F.col("_range") == F.col("_r")) & (F.col("_by") == F.col("_b")), "left")
    found = F.when(F.col("_at").isNotNull(), F.coalesce("_found", "_earlier"))
    return joined.select("_row.*", *[found[f"take_{c}"].alias(c) for c in take])
