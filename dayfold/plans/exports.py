"""Jobs that follow whole exports: packed archives to the star, the application catalogue, landing times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.functions.dates import (
    duration_hour, duration_minute, duration_second, duration_text, str_to_date, text_date,
)
from dayfold.operators.keys import record_key
from dayfold.plans import pipeline
from dayfold.plans.landing import bronze_shortage_feed
from dayfold.session import scratch_path
from dayfold.sources import archives, bronze, landed
from dayfold.sources.sinks import write_partitions, write_table
from dayfold.sources.tables import read_table

# ------------------------------------------------------------------------------- archives

def unpacked_exports(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Unpack all export archives below ``base`` once; the ids of unreadable ones are written beside them."""
    write_table(archives.unpack_archives(read_table(spark, root, "export_archives")), f"{base}/members")
    unpacked = spark.read.parquet(f"{base}/members")
    write_table(unpacked.where("member IS NULL").select("archive_id", "dataset", "export_date", "archive"),
                f"{base}/unreadable_archives")
    return unpacked.where("member IS NOT NULL")


def landed_archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Every member of the downloaded archives; damaged archives are reported and don't stop the load."""
    members = unpacked_exports(spark, root, scratch_path(spark, "archives"))
    return members.select("archive_id", "dataset", text_date("export_date").alias("export_date"), "archive", "member",
                          "body", "size_bytes")


def archived_exports_to_star(spark: SparkSession, root: str) -> DataFrame:
    """From packed archives to the shortage fact: unpack, land in bronze, build silver, publish the star.

    Unreadable archives and documents, and silver rows that can't enter the
    fact, are written beside the tables.
    """
    base = scratch_path(spark, "archived_exports")
    members = unpacked_exports(spark, root, base).where("dataset = 'shortages'")
    copies = bronze.latest_copies(landed.files(members), "archive_id")
    write_partitions(copies, f"{base}/bronze", ["dataset", "export_date"])
    stored = bronze.read_bronze(spark, f"{base}/bronze")
    write_table(landed.unreadable(stored.withColumnRenamed("content", "body")), f"{base}/unreadable_documents")
    silver = pipeline.publish_silver(spark, bronze_shortage_feed(stored), f"{base}/silver")
    return pipeline.read_fact(spark, pipeline.publish_gold(spark, silver, f"{base}/gold")["fact_shortages"])


def archive_landing_latency(spark: SparkSession, root: str) -> DataFrame:
    """Time from each archive's listing until the last of its files had landed."""
    members = landed.files(read_table(spark, root, "landed_files")).groupBy("archive", "member").agg(F.min("landed_at").alias("at"))
    done = members.groupBy("archive").agg(F.count(F.lit(1)).alias("files"), F.max("at").alias("at"))
    listed = read_table(spark, root, "export_manifest")
    took = listed.join(done, F.col("file") == F.col("archive"), "left").withColumn("latency", F.col("at") - F.col("listed_at"))
    return took.select(
        "listing_id", "endpoint", text_date("export_date").alias("export_date"), "file",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"), "latency",
        duration_hour("latency").alias("latency_hours"), duration_minute("latency").alias("latency_minutes"),
        duration_second("latency").alias("latency_seconds"), duration_text("latency").alias("latency_text"),
    )


# ------------------------------------------------------------------------------ applications

def _is_marketed(product: Column) -> Column:
    return F.coalesce(product["marketing_status"] != "Discontinued", F.lit(False))


def _ingredients(products: Column) -> Column:
    """The names of all ingredients of some products, ascending and once each."""
    names = F.transform(products, lambda p: F.coalesce(F.transform(p["active_ingredients"], lambda i: i["name"]), F.array().cast("array<string>")))
    return F.array_sort(F.array_distinct(F.filter(F.flatten(names), lambda n: n.isNotNull())))


def current_applications(files: DataFrame) -> DataFrame:
    """The latest record of each drug application, summed up, and the number of exports that hold it.

    Records are reduced to what the catalogue needs before they are grouped,
    so whole documents are never shuffled.
    """
    records = landed.records(files, "applications").where("record.application_number IS NOT NULL")
    products = F.coalesce("record.products", F.array().cast(records.select("record.products").schema[0].dataType))
    dated = F.transform("record.submissions", lambda s: F.struct(
        str_to_date(s["submission_status_date"], "%Y%m%d").alias("day"),
        ((s["submission_type"] == "ORIG") & (s["submission_status"] == "AP")).alias("approval")))
    day = text_date("export_date")
    summary = F.struct(
        day.alias("export_date"), F.col("record.sponsor_name").alias("sponsor_name"), F.size(products).alias("products"),
        F.size(F.filter(products, _is_marketed)).alias("marketed_products"), _ingredients(products).alias("ingredients"),
        F.array_min(F.transform(F.filter(dated, lambda s: s["approval"]), lambda s: s["day"])).alias("first_approved"),
        F.array_max(F.transform(dated, lambda s: s["day"])).alias("last_submission"),
        _ingredients(F.filter(products, _is_marketed)).alias("marketed_ingredients"),
    )
    rows = records.select(F.col("record.application_number").alias("application_number"), day.alias("day"), summary.alias("current"),
                          F.struct(day, "landed_at", "file_id", "record_index").alias("version"))
    latest = rows.groupBy("application_number", "day").agg(F.max_by("current", "version").alias("current"), F.max("version").alias("version"))
    return latest.groupBy("application_number").agg(
        F.max_by("current", "version").alias("current"), F.count("day").alias("exports")
    ).select("application_number", "current.*", "exports")


def application_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The current catalogue of drug applications: sponsor, products, ingredients and approval dates."""
    return current_applications(read_table(spark, root, "landed_files")).drop("marketed_ingredients")


def related_treatment_supply(spark: SparkSession, root: str) -> DataFrame:
    """For each alternative named in current shortages, the marketed applications and sponsors that could supply it."""
    def name(c: str) -> Column:
        return F.lower(F.trim(F.col(c)))

    feed = read_table(spark, root, "shortage_feed")
    last = feed.agg(F.max("export_date")).first()[0]
    named = feed.where(F.col("export_date") == F.lit(last)).select(record_key().alias("shortage_id"), F.explode("related_treatments").alias("t"))
    wanted = named.select("shortage_id", name("t").alias("treatment")).where("treatment <> ''").groupBy("treatment").agg(
        F.count_distinct("shortage_id").alias("shortages"))
    offers = current_applications(read_table(spark, root, "landed_files")).select(
        "application_number", "sponsor_name", F.explode("marketed_ingredients").alias("i"))
    supply = offers.groupBy(name("i").alias("treatment")).agg(
        F.count_distinct("application_number").alias("applications"), F.count_distinct("sponsor_name").alias("sponsors"))
    return wanted.join(supply, "treatment", "left").select(
        "treatment", "shortages", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("applications", "sponsors")])


# ------------------------------------------------------------ reference SQL (DuckDB)

ARCHIVE_LANDING_LATENCY_SQL = """
WITH f AS (SELECT archive, member, min(landed_at) AS landed FROM landed_files WHERE NOT member LIKE '%/' GROUP BY 1, 2),
d AS (SELECT archive, count(*) AS files, max(landed) AS landed FROM f GROUP BY 1),
t AS (SELECT m.*, coalesce(files, 0) AS files, epoch_us(landed) - epoch_us(listed_at) AS us
      FROM export_manifest m LEFT JOIN d ON d.archive = m.file),
p AS (SELECT *, abs(us) // 3600000000 AS h, abs(us) // 60000000 % 60 AS mi, abs(us) // 1000000 % 60 AS s FROM t)
SELECT listing_id, endpoint, CAST(export_date AS DATE) AS export_date, file, files, to_microseconds(us) AS latency,
       h AS latency_hours, mi AS latency_minutes, s AS latency_seconds,
       CASE WHEN us < 0 THEN '-' ELSE '' END || CASE WHEN h < 10 THEN '0' ELSE '' END || h || ':' || lpad(CAST(mi AS VARCHAR), 2, '0')
           || ':' || lpad(CAST(s AS VARCHAR), 2, '0') AS latency_text
FROM p
"""

_CURRENT_APPLICATIONS_SQL = """
docs AS (SELECT *, CAST(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS JSON) AS doc
         FROM landed_files WHERE dataset = 'applications' AND NOT member LIKE '%/'),
idx AS (SELECT *, unnest(range(CAST(coalesce(json_array_length(doc, '$.results'), 0) AS BIGINT))) AS i FROM docs WHERE doc IS NOT NULL),
recs AS (SELECT *, json_extract(doc, '$.results[' || i || ']') AS r FROM idx),
numbered AS (SELECT *, r->>'application_number' AS a, row_number() OVER (PARTITION BY r->>'application_number'
                    ORDER BY export_date DESC, landed_at DESC, file_id DESC, i DESC) AS n FROM recs),
cur AS (SELECT *, coalesce(CAST(r->'products' AS JSON[]), []) AS ps, coalesce(CAST(r->'submissions' AS JSON[]), []) AS ss
        FROM numbered WHERE n = 1 AND a IS NOT NULL),
prod AS (SELECT a, unnest(ps) AS p FROM cur),
ing AS (SELECT a, coalesce(p->>'marketing_status' <> 'Discontinued', false) AS marketed,
               unnest(coalesce(CAST(p->'active_ingredients' AS JSON[]), []))->>'name' AS name FROM prod),
sub AS (SELECT a, s->>'submission_type' = 'ORIG' AND s->>'submission_status' = 'AP' AS approval,
               CASE WHEN regexp_full_match(s->>'submission_status_date', '[0-9]{8}')
                    THEN CAST(try_strptime(s->>'submission_status_date', '%Y%m%d') AS DATE) END AS day
        FROM (SELECT a, unnest(ss) AS s FROM cur))
"""

APPLICATION_CATALOG_SQL = f"""
WITH {_CURRENT_APPLICATIONS_SQL}
SELECT a AS application_number, CAST(export_date AS DATE) AS export_date, r->>'sponsor_name' AS sponsor_name,
       len(ps) AS products,
       (SELECT count(*) FROM prod WHERE prod.a = cur.a AND p->>'marketing_status' <> 'Discontinued') AS marketed_products,
       coalesce((SELECT list_sort(list(DISTINCT name)) FROM ing WHERE ing.a = cur.a AND name IS NOT NULL), []) AS ingredients,
       (SELECT min(day) FROM sub WHERE sub.a = cur.a AND approval) AS first_approved,
       (SELECT max(day) FROM sub WHERE sub.a = cur.a) AS last_submission,
       (SELECT count(DISTINCT x.export_date) FROM numbered x WHERE x.a = cur.a) AS exports
FROM cur
"""

RELATED_TREATMENT_SUPPLY_SQL = f"""
WITH {_CURRENT_APPLICATIONS_SQL},
named AS (SELECT lower(coalesce(drug_name, 'None') || '_' || coalesce(manufacturer_name, 'None') || '_' || coalesce(ndc, 'None')) AS k,
                 lower(trim(unnest(related_treatments), ' ')) AS t
          FROM shortage_feed WHERE export_date = (SELECT max(export_date) FROM shortage_feed)),
wanted AS (SELECT t, count(DISTINCT k) AS shortages FROM named WHERE t <> '' GROUP BY t),
offers AS (SELECT lower(trim(name, ' ')) AS t, a FROM ing WHERE marketed)
SELECT t AS treatment, shortages, count(DISTINCT cur.a) AS applications, count(DISTINCT r->>'sponsor_name') AS sponsors
FROM wanted LEFT JOIN offers USING (t) LEFT JOIN cur ON cur.a = offers.a
GROUP BY t, shortages
"""
