"""Jobs over the daily shortage feed: silver, gold and the reports built on them.

Every job reads the whole feed (or the layers derived from it).  Reports that
only need the de-duplicated daily snapshots use them directly instead of the
full silver history: the non-resolved silver rows of a date are exactly that
date's snapshot, which saves the change-detection join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.functions.dates import iso_date, str_to_date, text_date
from dayfold.functions.strings import pad_left
from dayfold.operators.changes import (
    DEDUP_ORDER,
    change_between,
    dedup_snapshot,
    keyed_records,
    mark_all_new,
    silver_history,
)
from dayfold.operators.keys import record_key
from dayfold.operators.star import ACTIVE_STATUS_IDS, dim_drug, dim_manufacturer, fact_rejects, reject_reason, status_id
from dayfold.plans import pipeline
from dayfold.session import cut_lineage, scratch_path
from dayfold.sources.sinks import write_partitions
from dayfold.sources.tables import SCHEMAS, read_table

SILVER_OUT = [
    "shortage_id", "drug_name", "ndc", "manufacturer_name", "status", "shortage_reason",
    "related_treatments", "first_reported_date", "estimated_resolution_date",
    "actual_resolution_date", "export_date", "change_type",
]


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shortage_feed")


def snapshots(spark: SparkSession, root: str, order: Sequence[str] = DEDUP_ORDER, byte_keys: bool = False) -> DataFrame:
    """De-duplicated daily snapshots (one row per export date and key).

    A job that reads only the first columns of ``order`` may leave out those
    after them: copies that tie so far are alike in what it reads, and no other
    column is shuffled.  ``byte_keys`` are half the size of their text, for jobs that don't return them.
    """
    records = keyed_records(feed(spark, root))
    return dedup_snapshot(records.withColumn("shortage_id", F.unhex("shortage_id")) if byte_keys else records, order)


def silver(spark: SparkSession, root: str) -> DataFrame:
    """The full silver history, computed lazily from the feed."""
    return silver_history(keyed_records(feed(spark, root))).select(*SILVER_OUT)


def export_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One row per export date with its position among export dates and its raw row count.

    The table has one row per calendar day of the feed's span, so the global
    ordering window runs over a bounded, tiny input.
    """
    per_day = feed(spark, root).groupBy("export_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    return per_day.select(
        text_date("export_date").alias("export_date"),
        "raw_rows",
        F.row_number().over(Window.orderBy("export_date")).alias("export_no"),
    )


# ------------------------------------------------------------------ silver layer

def silver_daily_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Publish silver for every export date and return the stored table."""
    path = scratch_path(spark, "silver")
    stored = pipeline.publish_silver(spark, feed(spark, root), path)
    return stored.select(*SILVER_OUT)


def silver_partition_read(spark: SparkSession, root: str, export_date: str = "2024-03-15") -> DataFrame:
    """Publish the silver date ``export_date`` and read back that one partition."""
    path = scratch_path(spark, "silver")
    pipeline.publish_silver(spark, feed(spark, root), path, [export_date])
    return pipeline.read_silver_partition(spark, path, export_date).select(
        "shortage_id", "status", "export_date", "change_type"
    )


def change_detection_pair(spark: SparkSession, root: str, date_a: str = "2024-03-01",
                          date_b: str = "2024-03-02") -> DataFrame:
    """Classify the keys of two export dates against each other."""
    f = feed(spark, root)
    snap_a = dedup_snapshot(keyed_records(f.where(F.col("export_date") == date_a)))
    snap_b = dedup_snapshot(keyed_records(f.where(F.col("export_date") == date_b)))
    return change_between(snap_a, snap_b)


def first_load_changes(spark: SparkSession, root: str) -> DataFrame:
    """The earliest export date loaded with no previous snapshot: every key new."""
    f = feed(spark, root)
    first = f.select(F.min("export_date").alias("export_date"))
    first_rows = f.join(F.broadcast(first), "export_date", "left_semi")
    return mark_all_new(dedup_snapshot(keyed_records(first_rows))).select(
        "shortage_id", "drug_name", "manufacturer_name", "ndc", "status", "export_date", "change_type"
    )


def previous_export_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Per export date: the previous calendar day if it is an export, and the latest earlier date."""
    cal = export_calendar(spark, root)
    prev = cal.select(
        F.date_add("export_date", 1).alias("export_date"),
        F.col("export_date").alias("previous_date"),
        F.col("raw_rows").alias("previous_rows"),
    )
    earlier = F.lag("export_date").over(Window.orderBy("export_date"))
    return (
        cal.join(prev, "export_date", "left")
        .select(
            "export_date",
            "previous_date",
            earlier.alias("latest_earlier_date"),
            F.coalesce("previous_rows", F.lit(0)).cast("bigint").alias("previous_rows"),
        )
    )


def shortage_record_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with its case-insensitive shortage key."""
    return feed(spark, root).select(
        "export_date", "drug_name", "manufacturer_name", "ndc", record_key().alias("shortage_id")
    )


def shortage_date_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row's three date texts as dates (NULL when not exactly yyyy-mm-dd)."""
    return feed(spark, root).select(
        "drug_name",
        "ndc",
        "manufacturer_name",
        iso_date("first_reported_date").alias("first_reported"),
        iso_date("estimated_resolution_date").alias("estimated_resolution"),
        iso_date("actual_resolution_date").alias("actual_resolution"),
        text_date("export_date").alias("export_date"),
    )


COMPARED_FEED_COLUMNS = [
    "export_date", "drug_name", "ndc", "manufacturer_name", "status", "shortage_reason",
    "related_treatments", "first_reported_date", "estimated_resolution_date", "actual_resolution_date",
]


def repeated_export_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys occurring more than once in one export, and how many distinct versions they have.

    Both steps are aggregations with map-side combining: first per distinct
    row version, then per key.  A version is known by the hash of its columns,
    so that a task which meets millions of them holds few bytes for each.
    """
    version = F.unhex(F.md5(F.to_json(F.struct(*COMPARED_FEED_COLUMNS))))
    keyed = feed(spark, root).select("export_date", F.unhex(record_key()).alias("shortage_id"), version.alias("version"))
    versions = keyed.groupBy("export_date", "shortage_id", "version").agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("export_date", "shortage_id")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("copies") > 1)
        .select("export_date", F.lower(F.hex("shortage_id")).alias("shortage_id"), F.col("copies").cast("bigint"), "distinct_versions")
    )


# -------------------------------------------------------------------- gold layer

def gold_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish silver, then the star (dimensions, fact, rejects); return the stored fact."""
    base = scratch_path(spark, "pipeline")
    stored_silver = pipeline.publish_silver(spark, feed(spark, root), f"{base}/silver")
    paths = pipeline.publish_gold(spark, stored_silver, f"{base}/gold")
    return pipeline.read_fact(spark, paths["fact_shortages"])


def gold_date_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star one export date at a time; report what each date added to it."""
    base = scratch_path(spark, "gold_by_date")
    stored = pipeline.publish_silver(spark, feed(spark, root), f"{base}/silver")
    report = cut_lineage(publishing_report(stored))
    # One row per export day: a bounded list of dates, not data.
    for row in report.where("export_date IS NOT NULL").orderBy("export_date").collect():
        pipeline.publish_gold_day(spark, stored, f"{base}/gold", row["export_date"])
    return report


def publishing_report(silver_rows: DataFrame) -> DataFrame:
    """Per export date: facts, rejects, dimension rows that no earlier date has, and the dimensions' sizes.

    Dates, drugs and manufacturers are grouped in one scan; each drug and
    manufacturer then counts for its first date.
    """
    drug, manufacturer = ["drug_name", "ndc"], ["manufacturer_name"]
    groups = silver_rows.groupingSets([["export_date"], drug, manufacturer], "export_date", *drug, *manufacturer).agg(
        (F.grouping("export_date") == 0).alias("is_date"),
        (F.grouping("drug_name") == 0).alias("is_drug"),
        (F.grouping("manufacturer_name") == 0).alias("is_manufacturer"),
        F.min("export_date").alias("first_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count(reject_reason()).alias("rejected"),
    )
    dated = F.col("first_date").isNotNull()
    report = groups.groupBy(F.col("first_date").alias("export_date")).agg(
        F.sum(F.when(F.col("is_date"), F.col("rows") - F.col("rejected"))).alias("fact_rows"),
        F.sum(F.when(F.col("is_date"), F.col("rejected"))).alias("rejected_rows"),
        F.count_if(F.col("is_drug") & dated).alias("new_drugs"),
        F.count_if(F.col("is_manufacturer") & dated).alias("new_manufacturers"),
    )
    so_far = Window.orderBy("export_date")  # over one row per day
    return report.select(
        "export_date", "fact_rows", "rejected_rows", "new_drugs", "new_manufacturers",
        F.sum("new_drugs").over(so_far).alias("drugs_total"),
        F.sum("new_manufacturers").over(so_far).alias("manufacturers_total"),
    )


def drug_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Drug dimension over all silver dates."""
    return dim_drug(snapshots(spark, root)).select("drug_name", "ndc", "related_treatments", "drug_id")


def manufacturer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Manufacturer dimension over all silver dates."""
    return dim_manufacturer(snapshots(spark, root)).select("manufacturer_name", "manufacturer_id")


def fact_reject_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows that cannot enter the fact, with the first failing rule."""
    return fact_rejects(silver(spark, root))


def manufacturer_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per export date and exact manufacturer name, counts of each change type."""
    s = silver(spark, root)

    def n(kind: str):
        return F.count_if(F.col("change_type") == F.lit(kind)).alias(f"{kind}_count")

    return s.groupBy("export_date", "manufacturer_name").agg(n("new"), n("updated"), n("resolved"), n("unchanged"))


def manufacturer_active_ranking(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per day, manufacturers ranked by current active shortages; ranks up to ``top`` kept.

    Fact rows are the silver rows passing the reject rules, and the fact's
    manufacturer id is the hash of that row's name, so the name is read from
    the same row instead of being joined back from the dimension.
    """
    s = silver(spark, root)
    active = s.where(
        reject_reason().isNull()
        & (F.col("change_type") != F.lit("resolved"))
        & status_id("status").isin(ACTIVE_STATUS_IDS)
    )
    counts = active.groupBy(F.col("export_date").alias("last_updated_date"), "manufacturer_name").agg(
        F.count(F.lit(1)).alias("active_shortages")
    )
    w = Window.partitionBy("last_updated_date").orderBy(F.col("active_shortages").desc())
    return (
        counts.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= top)
        .select("last_updated_date", "manufacturer_name", "active_shortages", F.col("rank").cast("int"))
    )


# ------------------------------------------------------------------ history reports

def current_shortages(spark: SparkSession, root: str) -> DataFrame:
    """Publish silver and merge it date by date into a resumable current-state table."""
    base = scratch_path(spark, "current")
    pipeline.publish_silver(spark, feed(spark, root), f"{base}/silver")
    return pipeline.merge_current_state(spark, f"{base}/silver", f"{base}/state")


def shortage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive exports in which a key is present (gaps and islands)."""
    cal = export_calendar(spark, root).select("export_date", "export_no")
    present = (
        feed(spark, root)
        .select(text_date("export_date").alias("export_date"), record_key().alias("shortage_id"))
        .distinct()
        .join(F.broadcast(cal), "export_date")
    )
    by_key = Window.partitionBy("shortage_id").orderBy("export_no")
    runs = present.withColumn("_island", F.col("export_no") - F.row_number().over(by_key))
    episodes = runs.groupBy("shortage_id", "_island").agg(
        F.min("export_date").alias("episode_start"),
        F.max("export_date").alias("episode_end"),
        F.count(F.lit(1)).cast("int").alias("exports"),
    )
    return episodes.select(
        "shortage_id",
        F.row_number().over(Window.partitionBy("shortage_id").orderBy("episode_start")).cast("int").alias("episode_no"),
        "episode_start",
        "episode_end",
        "exports",
    )


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of (from_status, to_status) over updated silver rows.

    An updated row on d is a key present in the snapshots of d and d-1 with a
    different status, so each row is compared with the key's previous one.
    """
    snap = snapshots(spark, root, order=["first_reported_date", "status"], byte_keys=True)
    by_key = Window.partitionBy("shortage_id").orderBy("export_date")
    steps = snap.select(
        F.lag("status").over(by_key).alias("from_status"),
        F.col("status").alias("to_status"),
        (F.lag("export_date").over(by_key) == F.date_sub("export_date", 1)).alias("next_day"),
    )
    moved = steps.where(F.col("next_day") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moved.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def open_shortage_age(spark: SparkSession, root: str) -> DataFrame:
    """Shortages open on the last export date and their age in days and weeks."""
    rows = feed(spark, root)
    last = rows.agg(F.max("export_date")).first()[0]
    snap = dedup_snapshot(keyed_records(rows.where(F.col("export_date") == F.lit(last))))
    days = F.datediff("export_date", "first_reported_date")
    return snap.select(
        "shortage_id",
        "manufacturer_name",
        "first_reported_date",
        days.cast("int").alias("days_open"),
        F.expr("datediff(export_date, first_reported_date) div 7").cast("int").alias("weeks_open"),
    )


def daily_snapshot_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per export date: snapshot size, resolved rows, distinct drugs and manufacturers, raw rows."""
    s = silver(spark, root)
    open_row = F.col("change_type") != F.lit("resolved")
    totals = s.groupBy("export_date").agg(
        F.count_if(open_row).alias("shortages"),
        F.count_if(~open_row).alias("resolved"),
        F.count_distinct(F.when(open_row, F.col("drug_name")), F.when(open_row, F.col("ndc"))).alias("drugs"),
        F.count_distinct(F.when(open_row, F.col("manufacturer_name"))).alias("manufacturers"),
    )
    raw = export_calendar(spark, root).select("export_date", "raw_rows")
    return totals.join(raw, "export_date", "left").select(
        "export_date", "shortages", "resolved", "drugs", "manufacturers",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
    )


def shortage_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each key's status over consecutive exports (non-resolved rows)."""
    cal = export_calendar(spark, root).select("export_date", "export_no")
    snap = snapshots(spark, root).select("shortage_id", "export_date", "status").join(F.broadcast(cal), "export_date")
    w = Window.partitionBy("shortage_id").orderBy("export_no")
    starts = (F.lag("export_no").over(w).isNull()
              | (F.lag("export_no").over(w) != F.col("export_no") - 1)
              | ~F.lag("status").over(w).eqNullSafe(F.col("status")))
    runs = snap.withColumn("_start", starts.cast("int")).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    spans = runs.groupBy("shortage_id", "_run").agg(
        F.first("status").alias("status"),
        F.min("export_date").alias("valid_from"),
        F.max("export_date").alias("valid_to"),
    )
    last_run = F.max("_run").over(Window.partitionBy("shortage_id"))
    return spans.select(
        "shortage_id", "status", "valid_from", "valid_to", (F.col("_run") == last_run).alias("is_latest")
    )


# ---------------------------------------------------------------- text functions

def shortage_date_text(spark: SparkSession, root: str) -> DataFrame:
    """First-report dates parsed from ISO or US layouts and formatted for display."""
    f = feed(spark, root)
    iso = str_to_date("first_reported_date", "%Y-%m-%d")
    us = str_to_date("first_reported_date", "%m/%d/%Y")
    parsed = F.coalesce(iso, us)
    return f.select(
        "first_reported_date",
        iso.alias("iso_date"),
        us.alias("us_date"),
        parsed.alias("parsed"),
        F.date_format(parsed, "dd MMM yyyy").alias("display"),
        text_date("export_date").cast("timestamp_ntz").alias("export_ts"),
    )


def ndc_text_parts(spark: SparkSession, root: str) -> DataFrame:
    """Split each distinct ndc into labeler, product and package; normalise to 5-4-2."""
    codes = feed(spark, root).select("ndc").where(F.col("ndc").isNotNull()).distinct()
    parts = F.split(F.col("ndc"), "-", -1)
    first_dash = F.instr(F.col("ndc"), "-")
    return codes.select(
        "ndc",
        F.get(parts, 0).alias("labeler"),
        F.get(parts, 1).alias("product"),
        F.get(parts, 2).alias("package"),
        first_dash.cast("int").alias("dash_pos"),
        F.when(first_dash > 0, F.expr("locate('-', ndc, instr(ndc, '-') + 1)"))
        .otherwise(F.lit(0)).cast("int").alias("second_dash_pos"),
        F.replace(F.col("ndc"), F.lit("-"), F.lit("")).alias("digits_only"),
        F.when(
            F.size(parts) == 3,
            F.concat_ws(
                "-",
                pad_left(F.get(parts, 0), 5),
                pad_left(F.get(parts, 1), 4),
                pad_left(F.get(parts, 2), 2),
            ),
        ).alias("normalized"),
    )


# ------------------------------------------------------------ reference SQL (DuckDB)
# Set-based statements of what the jobs above return, used by the tests as an
# independent check.  Tables are views named after the data-set tables.

def _iso(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


SHORTAGE_KEY_SQL = (
    "md5(lower(coalesce(drug_name, 'None') || '_' || coalesce(manufacturer_name, 'None') "
    "|| '_' || coalesce(ndc, 'None')))"
)

SNAPSHOTS_SQL = f"""
SELECT shortage_id, drug_name, ndc, manufacturer_name, status, shortage_reason, related_treatments,
       first_reported_date, estimated_resolution_date, actual_resolution_date, export_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY export_date, shortage_id
      ORDER BY first_reported_date DESC NULLS LAST, status DESC NULLS LAST, shortage_reason DESC NULLS LAST,
               estimated_resolution_date DESC NULLS LAST, actual_resolution_date DESC NULLS LAST,
               drug_name DESC NULLS LAST, manufacturer_name DESC NULLS LAST, ndc DESC NULLS LAST,
               related_treatments DESC NULLS LAST) AS pick
  FROM (
    SELECT CAST(export_date AS DATE) AS export_date, {SHORTAGE_KEY_SQL} AS shortage_id,
           drug_name, ndc, manufacturer_name, status, shortage_reason, related_treatments,
           {_iso('first_reported_date')} AS first_reported_date,
           {_iso('estimated_resolution_date')} AS estimated_resolution_date,
           {_iso('actual_resolution_date')} AS actual_resolution_date
    FROM shortage_feed
  ) keyed
) ranked
WHERE pick = 1
"""

SILVER_SQL = f"""
WITH snap AS ({SNAPSHOTS_SQL}),
prev AS (SELECT * REPLACE (CAST(export_date + 1 AS DATE) AS export_date) FROM snap),
dates AS (SELECT DISTINCT export_date FROM snap)
SELECT coalesce(c.shortage_id, p.shortage_id) AS shortage_id,
       CASE WHEN c.shortage_id IS NOT NULL THEN c.drug_name ELSE p.drug_name END AS drug_name,
       CASE WHEN c.shortage_id IS NOT NULL THEN c.ndc ELSE p.ndc END AS ndc,
       CASE WHEN c.shortage_id IS NOT NULL THEN c.manufacturer_name ELSE p.manufacturer_name END AS manufacturer_name,
       CASE WHEN c.shortage_id IS NOT NULL THEN c.status ELSE p.status END AS status,
       CASE WHEN c.shortage_id IS NOT NULL THEN c.shortage_reason ELSE p.shortage_reason END AS shortage_reason,
       CASE WHEN c.shortage_id IS NOT NULL THEN c.related_treatments ELSE p.related_treatments END AS related_treatments,
       CASE WHEN c.shortage_id IS NOT NULL THEN c.first_reported_date ELSE p.first_reported_date END AS first_reported_date,
       CASE WHEN c.shortage_id IS NOT NULL THEN c.estimated_resolution_date ELSE p.estimated_resolution_date END
           AS estimated_resolution_date,
       CASE WHEN c.shortage_id IS NOT NULL THEN c.actual_resolution_date ELSE p.actual_resolution_date END
           AS actual_resolution_date,
       coalesce(c.export_date, p.export_date) AS export_date,
       CASE WHEN p.shortage_id IS NULL THEN 'new'
            WHEN c.shortage_id IS NULL THEN 'resolved'
            WHEN c.status IS DISTINCT FROM p.status THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM snap c FULL OUTER JOIN prev p ON c.shortage_id = p.shortage_id AND c.export_date = p.export_date
WHERE coalesce(c.export_date, p.export_date) IN (SELECT export_date FROM dates)
"""

SILVER_DAILY_SNAPSHOTS_SQL = SILVER_SQL

MANUFACTURER_DAILY_CHANGES_SQL = f"""
SELECT export_date, manufacturer_name,
       count(*) FILTER (WHERE change_type = 'new') AS new_count,
       count(*) FILTER (WHERE change_type = 'updated') AS updated_count,
       count(*) FILTER (WHERE change_type = 'resolved') AS resolved_count,
       count(*) FILTER (WHERE change_type = 'unchanged') AS unchanged_count
FROM ({SILVER_SQL}) s GROUP BY export_date, manufacturer_name
"""

SILVER_PARTITION_READ_SQL = f"""
SELECT shortage_id, status, export_date, change_type FROM ({SILVER_SQL}) s WHERE export_date = DATE '2024-03-15'
"""

STATUS_CASE_SQL = (
    "CASE status WHEN 'Active' THEN 1 WHEN 'Resolved' THEN 2 WHEN 'Discontinued' THEN 3 "
    "WHEN 'PartiallyResolved' THEN 4 END"
)

GOLD_STAR_SCHEMA_SQL = f"""
SELECT shortage_id, md5(concat_ws('_', drug_name, ndc)) AS drug_id, md5(manufacturer_name) AS manufacturer_id,
       CAST({STATUS_CASE_SQL} AS BIGINT) AS status_id, first_reported_date, estimated_resolution_date,
       actual_resolution_date, export_date AS last_updated_date, change_type <> 'resolved' AS is_current
FROM ({SILVER_SQL}) s
WHERE drug_name IS NOT NULL AND ndc IS NOT NULL AND manufacturer_name IS NOT NULL AND {STATUS_CASE_SQL} IS NOT NULL
"""

FACT_REJECTS_SQL = f"""
SELECT export_date, shortage_id, status,
       CASE WHEN drug_name IS NULL THEN 'null_drug_name' WHEN ndc IS NULL THEN 'null_ndc'
            WHEN manufacturer_name IS NULL THEN 'null_manufacturer' ELSE 'unknown_status' END AS reason
FROM ({SILVER_SQL}) s
WHERE drug_name IS NULL OR ndc IS NULL OR manufacturer_name IS NULL OR {STATUS_CASE_SQL} IS NULL
"""

DRUG_DIMENSION_SQL = f"""
SELECT drug_name, ndc,
       coalesce(list_sort(list_distinct(flatten(list(related_treatments)))), []::VARCHAR[]) AS related_treatments,
       md5(concat_ws('_', drug_name, ndc)) AS drug_id
FROM ({SILVER_SQL}) s GROUP BY drug_name, ndc
"""

MANUFACTURER_DIMENSION_SQL = f"""
SELECT DISTINCT manufacturer_name, md5(manufacturer_name) AS manufacturer_id FROM ({SILVER_SQL}) s
"""

CURRENT_SHORTAGES_SQL = f"""
SELECT shortage_id, drug_name, manufacturer_name, status, first_seen_date, export_date AS last_seen_date,
       change_type AS last_change_type, change_type <> 'resolved' AS is_open
FROM (
  SELECT *, min(export_date) OVER (PARTITION BY shortage_id) AS first_seen_date,
         row_number() OVER (PARTITION BY shortage_id ORDER BY export_date DESC) AS rn
  FROM ({SILVER_SQL}) s
) t WHERE rn = 1
"""

STATUS_TRANSITIONS_SQL = f"""
WITH s AS ({SILVER_SQL})
SELECT p.status AS from_status, c.status AS to_status, count(*) AS transitions
FROM s c JOIN s p ON c.shortage_id = p.shortage_id AND p.export_date = c.export_date - 1
WHERE c.change_type = 'updated' AND p.change_type <> 'resolved'
GROUP BY ALL
"""

MANUFACTURER_ACTIVE_RANKING_SQL = f"""
SELECT * FROM (
  SELECT last_updated_date, manufacturer_name, active_shortages,
         CAST(rank() OVER (PARTITION BY last_updated_date ORDER BY active_shortages DESC) AS INTEGER) AS rank
  FROM (
    SELECT export_date AS last_updated_date, manufacturer_name, count(*) AS active_shortages
    FROM ({SILVER_SQL}) s
    WHERE drug_name IS NOT NULL AND ndc IS NOT NULL AND manufacturer_name IS NOT NULL
      AND status IN ('Active', 'PartiallyResolved') AND change_type <> 'resolved'
    GROUP BY ALL
  ) c
) r WHERE rank <= 10
"""

OPEN_SHORTAGE_AGE_SQL = f"""
WITH s AS ({SILVER_SQL})
SELECT shortage_id, manufacturer_name, first_reported_date,
       CAST(export_date - first_reported_date AS INTEGER) AS days_open,
       CAST(trunc((export_date - first_reported_date) / 7) AS INTEGER) AS weeks_open
FROM s WHERE export_date = (SELECT max(export_date) FROM s) AND change_type <> 'resolved'
"""

DAILY_SNAPSHOT_TOTALS_SQL = f"""
WITH s AS ({SILVER_SQL}),
raw AS (SELECT CAST(export_date AS DATE) AS export_date, count(*) AS raw_rows FROM shortage_feed GROUP BY 1)
SELECT t.export_date, shortages, resolved, drugs, manufacturers, coalesce(raw_rows, 0) AS raw_rows
FROM (
  SELECT export_date,
         count(*) FILTER (WHERE change_type <> 'resolved') AS shortages,
         count(*) FILTER (WHERE change_type = 'resolved') AS resolved,
         count(DISTINCT CASE WHEN change_type <> 'resolved' AND drug_name IS NOT NULL AND ndc IS NOT NULL
                             THEN [drug_name, ndc] END) AS drugs,
         count(DISTINCT CASE WHEN change_type <> 'resolved' THEN manufacturer_name END) AS manufacturers
  FROM s GROUP BY export_date
) t LEFT JOIN raw USING (export_date)
"""

FIRST_LOAD_CHANGES_SQL = f"""
WITH snap AS ({SNAPSHOTS_SQL})
SELECT shortage_id, drug_name, manufacturer_name, ndc, status, export_date, 'new' AS change_type
FROM snap WHERE export_date = (SELECT min(export_date) FROM snap)
"""

CHANGE_DETECTION_PAIR_SQL = f"""
WITH snap AS ({SNAPSHOTS_SQL}),
a AS (SELECT shortage_id, status FROM snap WHERE export_date = DATE '2024-03-01'),
b AS (SELECT shortage_id, status FROM snap WHERE export_date = DATE '2024-03-02')
SELECT coalesce(a.shortage_id, b.shortage_id) AS shortage_id, a.status AS status_before, b.status AS status_after,
       CASE WHEN a.shortage_id IS NULL THEN 'new' WHEN b.shortage_id IS NULL THEN 'resolved'
            WHEN a.status IS DISTINCT FROM b.status THEN 'updated' ELSE 'unchanged' END AS change_type
FROM a FULL OUTER JOIN b ON a.shortage_id = b.shortage_id
"""

PREVIOUS_EXPORT_LOOKUP_SQL = """
WITH d AS (SELECT CAST(export_date AS DATE) AS export_date, count(*) AS n FROM shortage_feed GROUP BY 1)
SELECT d.export_date, p.export_date AS previous_date,
       lag(d.export_date) OVER (ORDER BY d.export_date) AS latest_earlier_date,
       coalesce(p.n, 0) AS previous_rows
FROM d LEFT JOIN d p ON p.export_date = d.export_date - 1
"""

SHORTAGE_RECORD_KEYS_SQL = f"""
SELECT export_date, drug_name, manufacturer_name, ndc, {SHORTAGE_KEY_SQL} AS shortage_id FROM shortage_feed
"""

SHORTAGE_DATE_PARSING_SQL = f"""
SELECT drug_name, ndc, manufacturer_name, {_iso('first_reported_date')} AS first_reported,
       {_iso('estimated_resolution_date')} AS estimated_resolution,
       {_iso('actual_resolution_date')} AS actual_resolution, CAST(export_date AS DATE) AS export_date
FROM shortage_feed
"""

REPEATED_EXPORT_KEYS_SQL = f"""
SELECT export_date, shortage_id, count(*) AS copies,
       count(DISTINCT [to_json([drug_name, ndc, manufacturer_name, status, shortage_reason,
                                first_reported_date, estimated_resolution_date, actual_resolution_date]),
                       to_json(related_treatments)]) AS distinct_versions
FROM (SELECT *, {SHORTAGE_KEY_SQL} AS shortage_id FROM shortage_feed) f
GROUP BY export_date, shortage_id HAVING count(*) > 1
"""

SHORTAGE_EPISODES_SQL = f"""
WITH d AS (SELECT export_date, row_number() OVER (ORDER BY export_date) AS k
           FROM (SELECT DISTINCT CAST(export_date AS DATE) AS export_date FROM shortage_feed)),
p AS (SELECT DISTINCT {SHORTAGE_KEY_SQL} AS shortage_id, CAST(export_date AS DATE) AS export_date FROM shortage_feed),
g AS (SELECT p.shortage_id, p.export_date, d.k - row_number() OVER (PARTITION BY p.shortage_id ORDER BY d.k) AS grp
      FROM p JOIN d USING (export_date))
SELECT shortage_id, CAST(row_number() OVER (PARTITION BY shortage_id ORDER BY min(export_date)) AS INTEGER) AS episode_no,
       min(export_date) AS episode_start, max(export_date) AS episode_end, CAST(count(*) AS INTEGER) AS exports
FROM g GROUP BY shortage_id, grp
"""

SHORTAGE_STATUS_HISTORY_SQL = f"""
WITH d AS (SELECT export_date, row_number() OVER (ORDER BY export_date) AS k
           FROM (SELECT DISTINCT CAST(export_date AS DATE) AS export_date FROM shortage_feed)),
s AS (SELECT shortage_id, status, export_date, k FROM ({SILVER_SQL}) x JOIN d USING (export_date)
      WHERE change_type <> 'resolved'),
f AS (SELECT *, CASE WHEN lag(k) OVER w IS NULL OR lag(k) OVER w <> k - 1
                          OR lag(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END AS start
      FROM s WINDOW w AS (PARTITION BY shortage_id ORDER BY k)),
r AS (SELECT *, sum(start) OVER (PARTITION BY shortage_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT shortage_id, any_value(status) AS status, min(export_date) AS valid_from, max(export_date) AS valid_to,
       run = max(run) OVER (PARTITION BY shortage_id) AS is_latest
FROM r GROUP BY shortage_id, run
"""

SHORTAGE_DATE_TEXT_SQL = """
SELECT first_reported_date, iso_date, us_date, coalesce(iso_date, us_date) AS parsed,
       strftime(coalesce(iso_date, us_date), '%d %b %Y') AS display,
       CAST(CAST(export_date AS DATE) AS TIMESTAMP) AS export_ts
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(first_reported_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(first_reported_date, '%Y-%m-%d') AS DATE) END AS iso_date,
    CASE WHEN regexp_full_match(first_reported_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(first_reported_date, '%m/%d/%Y') AS DATE) END AS us_date
  FROM shortage_feed
) t
"""

NDC_TEXT_PARTS_SQL = """
SELECT ndc, parts[1] AS labeler, parts[2] AS product, parts[3] AS package,
       CAST(strpos(ndc, '-') AS INTEGER) AS dash_pos,
       CAST(CASE WHEN strpos(ndc, '-') = 0 THEN 0
                 WHEN strpos(substr(ndc, strpos(ndc, '-') + 1), '-') = 0 THEN 0
                 ELSE strpos(ndc, '-') + strpos(substr(ndc, strpos(ndc, '-') + 1), '-') END AS INTEGER)
            AS second_dash_pos,
       replace(ndc, '-', '') AS digits_only,
       CASE WHEN len(parts) = 3 THEN lpad(parts[1], 5, '0') || '-' || lpad(parts[2], 4, '0') || '-'
                                     || lpad(parts[3], 2, '0') END AS normalized
FROM (SELECT DISTINCT ndc, string_split(ndc, '-') AS parts FROM shortage_feed WHERE ndc IS NOT NULL) t
"""


# ------------------------------------------------------------------ added reports

def manufacturer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Manufacturer names that differ only in letter case or surrounding spaces.

    Names are grouped by their trimmed upper-case form; a group is reported
    when it holds more than one exact spelling.  Spellings are collected per
    group after a distinct, so a group's list is bounded by its spellings,
    not by its rows.
    """
    f = feed(spark, root).where(F.col("manufacturer_name").isNotNull())
    spellings = f.groupBy("manufacturer_name").agg(F.count(F.lit(1)).alias("rows"))
    normal = F.upper(F.trim(F.col("manufacturer_name")))
    return (
        spellings.groupBy(normal.alias("normalized_name"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_list("manufacturer_name")).alias("spellings"),
            F.sum("rows").alias("rows"),
        )
        .where(F.col("variants") > 1)
    )


MANUFACTURER_NAME_VARIANTS_SQL = """
SELECT upper(trim(manufacturer_name, ' ')) AS normalized_name, count(*) AS variants,
       list_sort(list(manufacturer_name)) AS spellings, sum(n) AS rows
FROM (SELECT manufacturer_name, count(*) AS n FROM shortage_feed WHERE manufacturer_name IS NOT NULL GROUP BY 1) s
GROUP BY 1 HAVING count(*) > 1
"""


def silver_replayed_daily(spark: SparkSession, root: str) -> DataFrame:
    """Silver built the daily way: each export date in order against the stored previous day.

    This is the production path for a new day's export; it gives the same
    rows as the set-based :func:`silver_daily_snapshots`.  The feed is stored by
    export date first, so that each day reads its own export only.
    """
    path = scratch_path(spark, "silver_daily")
    exports = f"{path}_feed"
    write_partitions(feed(spark, root), exports, ["export_date"], gathered=True)
    f = spark.read.schema(SCHEMAS["shortage_feed"]).parquet(exports)
    # One row per export day: a bounded list of dates, not data.
    days = [r[0] for r in f.select("export_date").distinct().orderBy("export_date").collect()]
    for day in days:
        pipeline.append_silver_day(spark, f, path, day)
    return pipeline.read_silver(spark, path).select(*SILVER_OUT)


SILVER_REPLAYED_DAILY_SQL = SILVER_SQL


def shortage_fact_report(spark: SparkSession, root: str) -> DataFrame:
    """The published fact joined back to its dimensions: names, status and activity per day.

    This is the star's read path.  The status dimension has four rows and is
    broadcast; the drug and manufacturer joins are left to adaptive
    execution, which broadcasts a dimension only when its measured size is
    small and otherwise shuffles both sides on the id.
    """
    base = scratch_path(spark, "star_report")
    stored_silver = pipeline.publish_silver(spark, feed(spark, root), f"{base}/silver")
    paths = pipeline.publish_gold(spark, stored_silver, f"{base}/gold")
    fact = pipeline.read_fact(spark, paths["fact_shortages"])
    drugs = spark.read.parquet(paths["dim_drug"]).select("drug_id", "drug_name", "ndc")
    makers = spark.read.parquet(paths["dim_manufacturer"]).select("manufacturer_id", "manufacturer_name")
    statuses = spark.read.parquet(paths["dim_status"])
    return (
        fact.join(drugs, "drug_id")
        .join(makers, "manufacturer_id")
        .join(F.broadcast(statuses), "status_id")
        .select(
            "last_updated_date", "shortage_id", "drug_name", "ndc", "manufacturer_name",
            "status_name", "is_active", "is_current",
        )
    )


SHORTAGE_FACT_REPORT_SQL = f"""
SELECT export_date AS last_updated_date, shortage_id, drug_name, ndc, manufacturer_name, status AS status_name,
       status IN ('Active', 'PartiallyResolved') AS is_active, change_type <> 'resolved' AS is_current
FROM ({SILVER_SQL}) s
WHERE drug_name IS NOT NULL AND ndc IS NOT NULL AND manufacturer_name IS NOT NULL AND {STATUS_CASE_SQL} IS NOT NULL
"""


def silver_backfill_refresh(spark: SparkSession, root: str, changed: tuple[str, ...] = ("2024-03-15",)) -> DataFrame:
    """Backfill: rewrite the silver dates a late export change affects, in place.

    Silver is published once, then the changed export dates and the day after
    each (whose comparison depends on them) are recomputed and replace their
    partitions; every other date is left untouched.  Returns the whole table
    afterwards, which equals a full rebuild.
    """
    path = scratch_path(spark, "silver_backfill")
    f = feed(spark, root)
    pipeline.publish_silver(spark, f, path)
    pipeline.publish_silver(spark, f, path, pipeline.dates_to_refresh(changed))
    return pipeline.read_silver(spark, path).select(*SILVER_OUT)


SILVER_BACKFILL_REFRESH_SQL = SILVER_SQL
