"""Gold star schema: drug, manufacturer and status dimensions and the daily fact.

Dimension ids are hashes of the row's own columns, so the fact derives them
locally instead of joining back to the dimensions: the joins would only act
as a validity filter, which is expressed directly as the reject rules.  That
removes two shuffles over the largest table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold.operators.keys import drug_key, manufacturer_key

# Fixed status lookup: (status_name, status_id, is_active).
STATUS_ROWS = [
    ("Active", 1, True),
    ("Resolved", 2, False),
    ("Discontinued", 3, False),
    ("PartiallyResolved", 4, True),
]

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("status_name", T.StringType(), False),
        T.StructField("status_id", T.LongType(), False),
        T.StructField("is_active", T.BooleanType(), False),
    ]
)


def dim_status(spark: SparkSession) -> DataFrame:
    """The four-row status dimension."""
    return spark.createDataFrame(STATUS_ROWS, STATUS_SCHEMA)


def status_id(status: str | Column = "status") -> Column:
    """Exact-text status -> status id; other or NULL statuses give NULL."""
    s = F.col(status) if isinstance(status, str) else status
    expr = None
    for name, sid, _ in STATUS_ROWS:
        expr = (F.when(s == name, F.lit(sid)) if expr is None else expr.when(s == name, F.lit(sid)))
    return expr.otherwise(F.lit(None)).cast("bigint")


ACTIVE_STATUS_IDS = [sid for _, sid, active in STATUS_ROWS if active]


def dim_drug(silver: DataFrame) -> DataFrame:
    """One row per exact (drug_name, ndc) pair, NULL counting as a value.

    ``related_treatments`` is the sorted, duplicate-free union of the pair's
    non-NULL treatments over all rows.  ``collect_set`` aggregates partially on
    the map side, so a group's buffer is bounded by its distinct treatments.
    Most rows repeat those of other days and are dropped before that.
    """
    return (
        silver.select("drug_name", "ndc", "related_treatments")
        .distinct()
        .select("drug_name", "ndc", F.explode_outer("related_treatments").alias("t"))
        .groupBy("drug_name", "ndc")
        .agg(F.array_sort(F.collect_set("t")).alias("related_treatments"))
        .withColumn("drug_id", drug_key())
    )


def dim_manufacturer(silver: DataFrame) -> DataFrame:
    """Distinct exact manufacturer names with their hashed id (NULL name, NULL id)."""
    return silver.select("manufacturer_name").distinct().withColumn("manufacturer_id", manufacturer_key())


def reject_reason() -> Column:
    """The first rule a silver row breaks on its way into the fact, else NULL."""
    return (
        F.when(F.col("drug_name").isNull(), F.lit("null_drug_name"))
        .when(F.col("ndc").isNull(), F.lit("null_ndc"))
        .when(F.col("manufacturer_name").isNull(), F.lit("null_manufacturer"))
        .when(status_id("status").isNull(), F.lit("unknown_status"))
    )


def fact_shortages(silver: DataFrame) -> DataFrame:
    """Daily shortage fact: silver rows that match all three dimensions."""
    return silver.where(reject_reason().isNull()).select(
        "shortage_id",
        drug_key().alias("drug_id"),
        manufacturer_key().alias("manufacturer_id"),
        status_id("status").alias("status_id"),
        "first_reported_date",
        "estimated_resolution_date",
        "actual_resolution_date",
        F.col("export_date").alias("last_updated_date"),
        (F.col("change_type") != F.lit("resolved")).alias("is_current"),
    )


def fact_rejects(silver: DataFrame) -> DataFrame:
    """Silver rows kept out of the fact, with the first reason each one fails."""
    return (
        silver.withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select("export_date", "shortage_id", "status", "reason")
    )
