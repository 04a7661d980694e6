"""Operational jobs: verified backups and audit-stamped loads."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold.functions.conditional import audit_columns
from dayfold.session import cut_lineage, scratch_path
from dayfold.sources import bronze
from dayfold.sources.sinks import read_parquet_or_none, write_partitions
from dayfold.sources.tables import read_table

BACKUP_TABLES = [
    "shortage_feed", "landed_files", "export_manifest", "retail_orders", "retail_order_items",
    "employees", "departments", "managers", "accounts", "transfers",
]

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("copied_rows", T.LongType()),
        T.StructField("identical", T.BooleanType()),
    ]
)


def row_fingerprint(df: DataFrame, *by: str) -> DataFrame:
    """Order-insensitive multiset fingerprint, for each ``by``: row count and two sums of 64-bit row hashes.

    Each column is hashed together with its NULL flag, so (x, NULL) and
    (NULL, x) differ, and each list with the flags of its elements.  The sums are exact decimals, and the aggregation runs
    map-side, so fingerprinting never shuffles rows.
    """
    parts = []
    for c in df.columns:
        parts.extend([F.col(f"`{c}`"), F.col(f"`{c}`").isNull()])
        if isinstance(df.schema[c].dataType, T.ArrayType):
            parts.append(F.transform(f"`{c}`", lambda x: x.isNull()))
    h1 = F.xxhash64(*parts).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second-seed"), *parts).cast("decimal(38,0)")
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def backup_and_verify(spark: SparkSession, tables: dict[str, DataFrame], backup_root: str) -> DataFrame:
    """Write each table to ``backup_root/<name>``, read it back and compare fingerprints and types."""

    def copy_and_check(name: str, df: DataFrame) -> tuple:
        target = f"{backup_root}/{name}"
        df.write.mode("overwrite").parquet(target)
        copy = spark.read.parquet(target)
        src_fp = row_fingerprint(df).first()
        dst_fp = row_fingerprint(copy).first()
        same_types = [f.dataType for f in df.schema.fields] == [f.dataType for f in copy.schema.fields]
        identical = same_types and tuple(src_fp) == tuple(dst_fp)
        return (name, int(src_fp["rows"]), int(dst_fp["rows"]), bool(identical))

    # Tables are independent jobs; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=min(8, max(len(tables), 1))) as pool:
        futures = [pool.submit(copy_and_check, name, df) for name, df in tables.items()]
        rows = [f.result() for f in futures]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def verified_backup(spark: SparkSession, root: str, tables: Sequence[str] = tuple(BACKUP_TABLES)) -> DataFrame:
    """Back up every data-set table to a fresh folder and verify each copy."""
    backup_root = scratch_path(spark, "backup")
    return backup_and_verify(spark, {t: read_table(spark, root, t) for t in tables}, backup_root)


def back_up_partitions(spark: SparkSession, store: DataFrame, backup_root: str, schema: str | T.StructType) -> DataFrame:
    """Copy the partitions of ``store`` that its backup lacks or holds with other rows, and compare all of them.

    The fingerprints of all partitions form a tree: where a partition's own
    agrees on both sides, nothing below it is read or written again.  Copies
    are read back for the comparison.  A partition that left the store stays in
    the backup and isn't reported.
    """
    by = ["dataset", "export_date"]
    sums = ["rows", "h1", "h2"]

    def prints(rows: DataFrame | None, name: str) -> DataFrame:
        found = row_fingerprint(spark.createDataFrame([], store.schema) if rows is None else rows.select(store.columns), *by)
        return found.select(*[F.col(c).alias(f"{name}_{c}") for c in by], F.struct(*sums).alias(name))

    def beside(left: DataFrame, right: DataFrame, name: str) -> DataFrame:
        return left.join(right, F.expr(" AND ".join(f"store_{c} <=> {name}_{c}" for c in by)), "left")

    now = prints(store, "store")
    states = cut_lineage(beside(now, prints(read_parquet_or_none(spark, backup_root, schema), "held"), "held").select(
        *[f"store_{c}" for c in by], "store",
        F.when(F.col("held").isNull(), "new").when(F.col("held") == F.col("store"), "unchanged").otherwise("changed").alias("state")))
    stale = states.where("state <> 'unchanged'")
    if not stale.isEmpty():
        write_partitions(store.join(stale, F.expr(" AND ".join(f"{c} <=> store_{c}" for c in by)), "left_semi"), backup_root, by)
    members = F.col("store.rows")
    return beside(states, prints(spark.read.schema(schema).parquet(backup_root), "copy"), "copy").select(
        *[F.col(f"store_{c}").alias(c) for c in by], "state", members.alias("members"),
        F.when(F.col("state") == "unchanged", 0).otherwise(members).alias("copied_members"),
        F.coalesce(F.col("copy") == F.col("store"), F.lit(False)).alias("identical"))


def incremental_backup(spark: SparkSession, root: str, first_at: str = "2024-03-15 12:00:00") -> DataFrame:
    """Back up bronze as of ``first_at``, then as it is now; report what the second backup had to copy."""
    landed, manifest = (read_table(spark, root, t) for t in ("landed_files", "export_manifest"))
    base = scratch_path(spark, "incremental")
    early = landed.where(F.col("landed_at") <= F.lit(first_at).cast("timestamp_ntz"))
    for name, files in (("first", early), ("now", landed)):
        stored = bronze.land_bronze(spark, files, manifest, f"{base}/{name}")
        states = cut_lineage(back_up_partitions(spark, stored, f"{base}/backup", bronze.BRONZE_SCHEMA))
    return states


INCREMENTAL_BACKUP_SQL = """
WITH copies AS (
    SELECT cutoff, dataset, export_date, archive, member, body,
           row_number() OVER (PARTITION BY cutoff, dataset, export_date, archive, member ORDER BY landed_at DESC, file_id DESC) AS n
    FROM landed_files, (VALUES (TIMESTAMP '2024-03-15 12:00:00'), (TIMESTAMP '9999-01-01')) AS t(cutoff)
    WHERE landed_at <= cutoff AND NOT member LIKE '%/' AND archive IN (SELECT file FROM export_manifest)),
parts AS (
    SELECT cutoff, dataset, export_date, count(*) AS members, list((archive, member, body) ORDER BY archive, member) AS held
    FROM copies WHERE n = 1 GROUP BY cutoff, dataset, export_date)
SELECT b.dataset, CAST(b.export_date AS DATE) AS export_date,
       CASE WHEN a.held IS NULL THEN 'new' WHEN a.held IS DISTINCT FROM b.held THEN 'changed' ELSE 'unchanged' END AS state, b.members,
       CASE WHEN a.held IS NOT DISTINCT FROM b.held THEN 0 ELSE b.members END AS copied_members, true AS identical
FROM parts b LEFT JOIN parts a ON a.cutoff < b.cutoff AND a.dataset = b.dataset AND a.export_date = b.export_date
WHERE b.cutoff = TIMESTAMP '9999-01-01'
"""


def audit_stamped_load(spark: SparkSession, root: str) -> DataFrame:
    """The department lookup stamped with user, database, engine version and load time."""
    return read_table(spark, root, "departments").withColumns(audit_columns())
