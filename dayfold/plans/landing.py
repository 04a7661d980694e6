"""Jobs over landed export members and the export manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.functions.dates import str_to_date, text_date
from dayfold.operators.asof import latest_before
from dayfold.operators.changes import RECORD_COLUMNS
from dayfold.operators.nested import column_profile, flatten_structs
from dayfold.plans import pipeline
from dayfold.session import scratch_path
from dayfold.sources import bronze, fields, landed
from dayfold.sources.sinks import write_table
from dayfold.sources.tables import read_table


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_manifest")


def bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every listed archive member into a fresh bronze store and return it.

    The ingest summary is written beside bronze as the run's report.
    """
    base = scratch_path(spark, "bronze")
    lf, mf = landed_files(spark, root), manifest(spark, root)
    stored = bronze.land_bronze(spark, lf, mf, f"{base}/bronze")
    bronze.ingest_summary(lf, mf).write.mode("overwrite").parquet(f"{base}/ingest_summary")
    return stored


def bronze_shortage_feed(stored: DataFrame) -> DataFrame:
    """Shortage records of bronze documents, as rows of the daily feed; absent fields are NULL."""
    rec = landed.records(stored.withColumnRenamed("content", "body"), "shortages")
    return rec.select(F.col("export_date").cast("string").alias("export_date"),
                      *[F.col("record").getField(c).alias(c) for c in RECORD_COLUMNS])


def landed_silver_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Silver from landed JSON: documents land in bronze, their records become daily snapshots.

    Documents that are not one JSON object are set aside beside silver.
    """
    base = scratch_path(spark, "landed_silver")
    stored = bronze.land_bronze(spark, landed_files(spark, root), manifest(spark, root), f"{base}/bronze")
    documents = stored.where(F.col("dataset") == "shortages").withColumnRenamed("content", "body")
    write_table(landed.unreadable(documents), f"{base}/unreadable")
    return pipeline.publish_silver(spark, bronze_shortage_feed(stored), f"{base}/silver")


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return bronze.ingest_summary(landed_files(spark, root), manifest(spark, root))


def manifest_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives of each endpoint's latest export date, as listed."""
    mf = manifest(spark, root)
    latest = mf.groupBy("endpoint").agg(F.max("export_date").alias("export_date"))
    return mf.join(latest, ["endpoint", "export_date"], "left_semi").select(
        "endpoint", text_date("export_date").alias("export_date"), "file", "total_records"
    )


def unreadable_documents(spark: SparkSession, root: str) -> DataFrame:
    """Load the readable documents, quarantine the unreadable ones, and report the quarantine."""
    base = scratch_path(spark, "document_load")
    _, quarantine = landed.load_and_quarantine(landed_files(spark, root), f"{base}/records", f"{base}/quarantine")
    return spark.read.parquet(quarantine).select("file_id", "dataset", "member")


def landed_shortage_records(spark: SparkSession, root: str) -> DataFrame:
    rec = landed.records(landed_files(spark, root), "shortages")
    fields = ["drug_name", "ndc", "manufacturer_name", "status", "shortage_reason",
              "related_treatments", "first_reported_date"]
    return rec.select("file_id", "record_index", *[F.col("record").getField(f).alias(f) for f in fields])


def _applications(spark: SparkSession, root: str) -> DataFrame:
    return landed.records(landed_files(spark, root), "applications")


def application_records(spark: SparkSession, root: str) -> DataFrame:
    rec = _applications(spark, root)
    return rec.select(
        "file_id",
        "record_index",
        F.col("record.application_number").alias("application_number"),
        F.col("record.sponsor_name").alias("sponsor_name"),
        F.coalesce(F.size("record.products"), F.lit(0)).cast("int").alias("product_count"),
        F.coalesce(F.size("record.submissions"), F.lit(0)).cast("int").alias("submission_count"),
    )


def application_products_outer(spark: SparkSession, root: str) -> DataFrame:
    rec = _applications(spark, root).select(
        "file_id", "record_index", F.col("record.application_number").alias("application_number"),
        F.posexplode_outer("record.products").alias("product_index", "p"),
    )
    return rec.select(
        "file_id",
        "record_index",
        "application_number",
        F.col("product_index").cast("int").alias("product_index"),
        F.col("p.product_number").alias("product_number"),
        F.col("p.dosage_form").alias("dosage_form"),
        F.col("p.marketing_status").alias("marketing_status"),
        F.when(F.col("p").isNotNull(), F.coalesce(F.size("p.active_ingredients"), F.lit(0)))
        .cast("int").alias("ingredient_count"),
    )


def application_submissions(spark: SparkSession, root: str) -> DataFrame:
    rec = _applications(spark, root).select(
        "file_id", "record_index", F.col("record.application_number").alias("application_number"),
        F.explode("record.submissions").alias("s"),
    )
    return rec.select(
        "file_id",
        "record_index",
        "application_number",
        F.col("s.submission_type").alias("submission_type"),
        F.col("s.submission_number").alias("submission_number"),
        F.col("s.submission_status").alias("submission_status"),
        str_to_date(F.col("s.submission_status_date"), "%Y%m%d").alias("status_date"),
    )


def flatten_applications(spark: SparkSession, root: str) -> DataFrame:
    """Application records with nested objects flattened to dotted columns (arrays whole)."""
    rec = _applications(spark, root).select("file_id", "record_index", "record.*")
    return flatten_structs(rec)


def document_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL counts of every flattened application column."""
    return column_profile(flatten_applications(spark, root), exclude=("file_id", "record_index"))


def landed_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the readable landed documents, named by a schema or not, with its types and counts."""
    return fields.field_counts(fields.parse_documents(landed_files(spark, root)), "file_id", ["dataset"])


def superseded_landings(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file with the listing in force when it landed, and how far that was ahead of the file."""
    files = landed_files(spark, root).select("file_id", "dataset", "export_date", "landed_at")
    listings = manifest(spark, root).select(
        F.col("endpoint").alias("dataset"), "listed_at", "listing_id", text_date("export_date").alias("listed_export_date"))
    found = latest_before(files, listings, "dataset", "landed_at", "listed_at", "listing_id", ["listing_id", "listed_export_date"])
    day = text_date("export_date")
    return found.select("file_id", "dataset", day.alias("export_date"), "listing_id", "listed_export_date",
                        F.datediff("listed_export_date", day).alias("days_behind"))


SUPERSEDED_LANDINGS_SQL = """
WITH found AS (
    SELECT f.file_id, f.dataset, CAST(f.export_date AS DATE) AS export_date, m.listing_id, CAST(m.export_date AS DATE) AS listed_export_date,
           row_number() OVER (PARTITION BY file_id ORDER BY m.listed_at DESC NULLS LAST, m.listing_id DESC) AS n
    FROM landed_files f LEFT JOIN export_manifest m ON m.endpoint = f.dataset AND m.listed_at <= f.landed_at)
SELECT file_id, dataset, export_date, listing_id, listed_export_date, CAST(listed_export_date - export_date AS INTEGER) AS days_behind
FROM found WHERE n = 1
"""


def landed_json_flatten(spark: SparkSession, root: str) -> DataFrame:
    """All readable envelopes of both datasets exploded and flattened into one wide table."""
    parsed = landed.parse_envelopes(landed_files(spark, root), landed.ANY_RECORD)
    rec = landed.explode_records(parsed.select("file_id", "dataset", "export_date", "member", "envelope"))
    return flatten_structs(rec.select("file_id", "dataset", "export_date", "member", "record_index", "record.*"))


def stacked_document_records(spark: SparkSession, root: str) -> DataFrame:
    """Shortage and application records stacked by column name, gaps filled with NULL."""
    short = landed_shortage_records(spark, root).select(
        F.lit("shortages").alias("dataset"), "file_id", "record_index", "drug_name", "manufacturer_name", "status"
    )
    apps = application_records(spark, root).select(
        F.lit("applications").alias("dataset"), "file_id", "record_index", "application_number", "sponsor_name"
    )
    return short.unionByName(apps, allowMissingColumns=True).select(
        "dataset", "file_id", "record_index", "drug_name", "manufacturer_name", "status",
        "application_number", "sponsor_name",
    )


def manifest_record_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Declared record count of each manifest archive against records found in its members.

    Each member name counts once: among its readable copies the latest
    landed one (ties by larger file_id) supplies the count.
    """
    lf = landed.files(landed_files(spark, root)).select(
        "archive", "member", "landed_at", "file_id", landed.is_readable("body").alias("ok"), landed.record_count().alias("records")
    )
    ok = F.col("ok")
    w = Window.partitionBy("archive", "member").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    good = (
        lf.where(ok)
        .withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .groupBy("archive")
        .agg(F.sum("records").alias("found_records"))
    )
    bad = lf.where(~ok).groupBy("archive").agg(F.count_distinct("member").alias("unreadable_members"))
    mf = manifest(spark, root)
    found = F.coalesce(F.col("found_records"), F.lit(0)).cast("bigint")
    return (
        mf.join(good, mf["file"] == good["archive"], "left")
        .drop("archive")
        .join(bad, mf["file"] == bad["archive"], "left")
        .select(
            "listing_id",
            "file",
            "total_records",
            found.alias("found_records"),
            F.coalesce(F.col("unreadable_members"), F.lit(0)).cast("bigint").alias("unreadable_members"),
            (F.col("total_records") == found).alias("matches"),
        )
    )


# ------------------------------------------------------------ reference SQL (DuckDB)

_READABLE_SQL = "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"
_DOC_SQL = f"CAST(CASE WHEN {_READABLE_SQL} THEN body END AS JSON)"

UNREADABLE_DOCUMENTS_SQL = f"""
SELECT file_id, dataset, member FROM landed_files
WHERE NOT member LIKE '%/' AND NOT {_READABLE_SQL}
"""

_RECORDS_SQL = f"""
SELECT file_id, CAST(i AS INTEGER) AS record_index, json_extract(body, '$.results[' || i || ']') AS r
FROM (
  SELECT file_id, doc AS body, unnest(range(CAST(coalesce(json_array_length(doc, '$.results'), 0) AS BIGINT))) AS i
  FROM (SELECT file_id, {_DOC_SQL} AS doc FROM landed_files
        WHERE dataset = '{{dataset}}' AND NOT member LIKE '%/') d
  WHERE doc IS NOT NULL
) t
"""

LANDED_SHORTAGE_RECORDS_SQL = f"""
SELECT file_id, record_index, r->>'drug_name' AS drug_name, r->>'ndc' AS ndc,
       r->>'manufacturer_name' AS manufacturer_name, r->>'status' AS status, r->>'shortage_reason' AS shortage_reason,
       CAST(r->'related_treatments' AS VARCHAR[]) AS related_treatments, r->>'first_reported_date' AS first_reported_date
FROM ({_RECORDS_SQL.format(dataset='shortages')}) x
"""

APPLICATION_RECORDS_SQL = f"""
SELECT file_id, record_index, r->>'application_number' AS application_number, r->>'sponsor_name' AS sponsor_name,
       CAST(coalesce(json_array_length(r, '$.products'), 0) AS INTEGER) AS product_count,
       CAST(coalesce(json_array_length(r, '$.submissions'), 0) AS INTEGER) AS submission_count
FROM ({_RECORDS_SQL.format(dataset='applications')}) x
"""

APPLICATION_SUBMISSIONS_SQL = f"""
SELECT file_id, record_index, r->>'application_number' AS application_number,
       s->>'submission_type' AS submission_type, s->>'submission_number' AS submission_number,
       s->>'submission_status' AS submission_status,
       CASE WHEN regexp_full_match(s->>'submission_status_date', '[0-9]{{8}}')
            THEN CAST(try_strptime(s->>'submission_status_date', '%Y%m%d') AS DATE) END AS status_date
FROM (SELECT *, unnest(CAST(r->'submissions' AS JSON[])) AS s
      FROM ({_RECORDS_SQL.format(dataset='applications')}) x) y
"""

APPLICATION_PRODUCTS_OUTER_SQL = f"""
SELECT file_id, record_index, r->>'application_number' AS application_number,
       CAST(CASE WHEN n > 0 THEN k END AS INTEGER) AS product_index,
       p->>'product_number' AS product_number, p->>'dosage_form' AS dosage_form,
       p->>'marketing_status' AS marketing_status,
       CAST(CASE WHEN n > 0 THEN coalesce(json_array_length(p, '$.active_ingredients'), 0) END AS INTEGER)
           AS ingredient_count
FROM (
  SELECT *, CASE WHEN n > 0 THEN json_extract(r, '$.products[' || k || ']') END AS p
  FROM (
    SELECT *, unnest(CASE WHEN n > 0 THEN range(CAST(n AS BIGINT)) ELSE [0] END) AS k
    FROM (SELECT *, coalesce(json_array_length(r, '$.products'), 0) AS n
          FROM ({_RECORDS_SQL.format(dataset='applications')}) x) y
  ) z
) w
"""

STACKED_DOCUMENT_RECORDS_SQL = f"""
SELECT 'shortages' AS dataset, file_id, record_index, r->>'drug_name' AS drug_name,
       r->>'manufacturer_name' AS manufacturer_name, r->>'status' AS status,
       NULL AS application_number, NULL AS sponsor_name
FROM ({_RECORDS_SQL.format(dataset='shortages')}) a
UNION ALL
SELECT 'applications', file_id, record_index, NULL, NULL, NULL, r->>'application_number', r->>'sponsor_name'
FROM ({_RECORDS_SQL.format(dataset='applications')}) b
"""

INGEST_SUMMARY_SQL = """
WITH l AS (SELECT dataset, export_date,
                  list_sort(list_distinct(list(member) FILTER (WHERE NOT member LIKE '%/'))) AS files
           FROM landed_files GROUP BY 1, 2),
m AS (SELECT endpoint AS dataset, export_date, sum(total_records) AS declared FROM export_manifest GROUP BY 1, 2)
SELECT coalesce(l.dataset, m.dataset) AS dataset, CAST(coalesce(l.export_date, m.export_date) AS DATE) AS export_date,
       coalesce(l.files, []::VARCHAR[]) AS files, CAST(len(coalesce(l.files, []::VARCHAR[])) AS INTEGER) AS file_count,
       CAST(m.declared AS BIGINT) AS declared_records
FROM l FULL OUTER JOIN m ON l.dataset = m.dataset AND l.export_date = m.export_date
"""

MANIFEST_ARCHIVES_SQL = """
SELECT endpoint, CAST(export_date AS DATE) AS export_date, file, total_records FROM export_manifest m
WHERE export_date = (SELECT max(export_date) FROM export_manifest x WHERE x.endpoint = m.endpoint)
"""

BRONZE_LANDING_SQL = """
SELECT dataset, CAST(export_date AS DATE) AS export_date, archive, member, body AS content FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, export_date, archive, member
                               ORDER BY landed_at DESC, file_id DESC) AS rn
  FROM landed_files WHERE NOT member LIKE '%/' AND archive IN (SELECT file FROM export_manifest)
) t WHERE rn = 1
"""

MANIFEST_RECORD_RECONCILIATION_SQL = f"""
WITH f AS (SELECT * FROM landed_files WHERE NOT member LIKE '%/'),
good AS (
  SELECT archive, sum(coalesce(json_array_length(doc, '$.results'), 0)) AS found FROM (
    SELECT *, row_number() OVER (PARTITION BY archive, member ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM (SELECT *, {_DOC_SQL} AS doc FROM f) r WHERE doc IS NOT NULL) g
  WHERE rn = 1 GROUP BY archive),
bad AS (SELECT archive, count(DISTINCT member) AS n FROM f WHERE NOT {_READABLE_SQL} GROUP BY archive)
SELECT m.listing_id, m.file, m.total_records, CAST(coalesce(good.found, 0) AS BIGINT) AS found_records,
       coalesce(bad.n, 0) AS unreadable_members, m.total_records = coalesce(good.found, 0) AS matches
FROM export_manifest m LEFT JOIN good ON good.archive = m.file LEFT JOIN bad ON bad.archive = m.file
"""

DOCUMENT_FIELD_PROFILE_SQL = f"""
WITH r AS ({_RECORDS_SQL.format(dataset='applications')}),
n AS (SELECT count(*) AS total FROM r)
SELECT c AS column_name, k AS non_null_count, (SELECT total FROM n) AS total_rows FROM (
  SELECT 'application_number' AS c, count(r->>'application_number') AS k FROM r
  UNION ALL SELECT 'sponsor_name', count(r->>'sponsor_name') FROM r
  UNION ALL SELECT 'labeling.brand_name', count(r->'labeling'->'brand_name') FROM r
  UNION ALL SELECT 'labeling.generic_name', count(r->'labeling'->'generic_name') FROM r
  UNION ALL SELECT 'labeling.manufacturer_name', count(r->'labeling'->'manufacturer_name') FROM r
  UNION ALL SELECT 'products', count(r->'products') FROM r
  UNION ALL SELECT 'submissions', count(r->'submissions') FROM r
) x
"""
