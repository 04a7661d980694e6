"""Reports on how drug supply develops: renames, gaps, durations and misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.functions.dates import text_date
from dayfold.operators.matching import best_pairs_first
from dayfold.operators.spelling import close_pairs
from dayfold.plans import shortages
from dayfold.session import cut_lineage, scratch_path
from dayfold.sources.summaries import SpanSummaries

ACTIVE_STATUSES = ["Active", "PartiallyResolved"]
NAME_PARTS = ["drug_name", "manufacturer_name", "ndc"]


def compared(name: str | Column) -> Column:
    """A name as it is compared: in lower case, without spaces around it."""
    return F.lower(F.trim(name))


# ------------------------------------------------------------------------ renames

def renamed_pairs(silver: DataFrame) -> DataFrame:
    """Each ``resolved`` row of a date with the ``new`` one that continues it under a changed name.

    Both have the same first report and agree in two of drug, manufacturer and
    ndc.  Closest spellings are paired first, and no row twice.
    """
    parts = {"drug_name": compared("drug_name"), "manufacturer_name": compared("manufacturer_name"),
             "ndc": F.replace(compared("ndc"), F.lit("-"), F.lit(""))}
    rows = cut_lineage(silver.where("change_type IN ('resolved', 'new') AND first_reported_date IS NOT NULL").select(
        "export_date", "first_reported_date", "change_type", "shortage_id", *[c.alias(n) for n, c in parts.items()]))

    def side(kind: str, prefix: str) -> DataFrame:
        return rows.where(F.col("change_type") == kind).select(
            "export_date", "first_reported_date", F.col("shortage_id").alias(f"{prefix}_shortage_id"),
            *[F.col(n).alias(f"{prefix}_{n}") for n in parts])

    old, new = side("resolved", "old"), side("new", "new")
    same = ["export_date", "first_reported_date"]
    pairs = None
    for other in parts:  # any two parts agree if all but one do
        on = [old[c] == new[c] for c in same] + [old[f"old_{n}"] == new[f"new_{n}"] for n in parts if n != other]
        found = old.join(new, on).select(old["export_date"], *[c for c in old.columns + new.columns if c not in same])
        pairs = found if pairs is None else pairs.unionByName(found)
    distance = sum((F.levenshtein(F.coalesce(f"old_{n}", F.lit("")), F.coalesce(f"new_{n}", F.lit(""))) for n in parts), F.lit(0))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}")), n) for n in parts]))
    described = pairs.distinct().select("export_date", "old_shortage_id", "new_shortage_id", changed.alias("changed"), distance.alias("distance"))
    return best_pairs_first(described, ["export_date", "old_shortage_id"], ["export_date", "new_shortage_id"],
                            ["distance", "old_shortage_id", "new_shortage_id"])


def renamed_shortages(spark: SparkSession, root: str) -> DataFrame:
    """Shortages that go on under a changed name, so that they don't count as resolved and new."""
    return renamed_pairs(shortages.silver(spark, root))


# --------------------------------------------------------------------------- gaps

def drug_supply_gaps(spark: SparkSession, root: str) -> DataFrame:
    """For each drug, the runs of consecutive exports in which all its manufacturers are short.

    Manufacturers are counted per drug and export and compared with all the
    drug has, so no shortage is compared with another.
    """
    rows = shortages.feed(spark, root).select(
        compared("drug_name").alias("drug"), compared("manufacturer_name").alias("manufacturer"), "export_date",
        F.coalesce(F.col("status").isin(ACTIVE_STATUSES), F.lit(False)).alias("short"))
    known = rows.where("drug IS NOT NULL AND manufacturer IS NOT NULL").groupBy("drug", "manufacturer", "export_date").agg(F.max("short").alias("short"))
    makers = known.groupBy("drug", "manufacturer").agg(F.lit(1)).groupBy("drug").agg(F.count(F.lit(1)).alias("manufacturers"))
    short = known.where("short").groupBy("drug", "export_date").agg(F.count(F.lit(1)).alias("n"))
    gaps = short.join(makers, "drug").where("n = manufacturers").withColumn("export_date", text_date("export_date"))
    # One row for each export: a bounded table.
    placed = gaps.join(F.broadcast(shortages.export_calendar(spark, root).select("export_date", "export_no")), "export_date")
    run = F.col("export_no") - F.row_number().over(Window.partitionBy("drug").orderBy("export_no"))
    return placed.withColumn("run", run).groupBy("drug", "manufacturers", "run").agg(
        F.min("export_date").alias("period_start"), F.max("export_date").alias("period_end"), F.count(F.lit(1)).cast("int").alias("exports"),
    ).drop("run")


DRUG_SUPPLY_GAPS_SQL = """
WITH named AS (
    SELECT lower(trim(drug_name, ' ')) AS drug, lower(trim(manufacturer_name, ' ')) AS maker, export_date, status
    FROM shortage_feed WHERE drug_name IS NOT NULL AND manufacturer_name IS NOT NULL),
exports AS (SELECT export_date, row_number() OVER (ORDER BY export_date) AS no FROM (SELECT DISTINCT export_date FROM shortage_feed)),
makers AS (SELECT drug, count(DISTINCT maker) AS manufacturers FROM named GROUP BY drug),
gaps AS (
    SELECT drug, export_date, any_value(manufacturers) AS manufacturers FROM named JOIN makers USING (drug)
    WHERE status IN ('Active', 'PartiallyResolved') GROUP BY drug, export_date HAVING count(DISTINCT maker) = any_value(manufacturers)),
runs AS (SELECT *, no - row_number() OVER (PARTITION BY drug ORDER BY no) AS run FROM gaps JOIN exports USING (export_date))
SELECT drug, manufacturers, CAST(min(export_date) AS DATE) AS period_start, CAST(max(export_date) AS DATE) AS period_end,
       CAST(count(*) AS INTEGER) AS exports
FROM runs GROUP BY drug, manufacturers, run
"""


# ---------------------------------------------------------------------- durations

def shortage_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier estimate of the share of shortages that last longer than a number of exports."""
    episodes = shortages.shortage_episodes(spark, root)
    span = shortages.feed(spark, root).select(text_date("export_date").alias("day")).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    lengths = episodes.join(F.broadcast(span)).where("episode_start > first").groupBy(F.col("exports").alias("length")).agg(
        F.count_if(F.col("episode_end") < F.col("last")).alias("ended"), F.count(F.lit(1)).alias("n"))
    # One row for each length, of which there are no more than exports.
    longer = Window.orderBy(F.desc("length"))
    at_risk = lengths.select("length", "ended", F.sum("n").over(longer).alias("at_risk")).where("ended > 0")
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.orderBy("length"))
    return at_risk.select("length", "ended", "at_risk", left.alias("share_left"))


# -------------------------------------------------------------------------- names

def name_typo_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Drug and manufacturer names one or two typing errors apart; names with other digits are other products."""
    rows = shortages.feed(spark, root)
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), compared(c).alias("name")) for k, c in (("drug", "drug_name"), ("manufacturer", "manufacturer_name"))])
    names = cut_lineage(rows.select(F.inline(kinds)).where("name IS NOT NULL").groupBy("kind", "name").agg(F.count(F.lit(1)).alias("rows")))
    pairs = close_pairs(names.withColumn("digits", F.regexp_replace("name", "[^0-9]", "")), "name", ["kind", "digits"])
    counts = {s: names.select("kind", F.col("name").alias(s), F.col("rows").alias(f"rows_{s}")) for s in "ab"}
    return pairs.join(counts["a"], ["kind", "a"]).join(counts["b"], ["kind", "b"]).select(
        "kind", F.col("a").alias("name_a"), F.col("b").alias("name_b"), "errors", "rows_a", "rows_b")


NAME_TYPO_PAIRS_SQL = """
WITH names AS (
    SELECT kind, name, count(*) AS n, regexp_replace(name, '[^0-9]', '', 'g') AS digits FROM (
        SELECT 'drug' AS kind, lower(trim(drug_name, ' ')) AS name FROM shortage_feed
        UNION ALL SELECT 'manufacturer', lower(trim(manufacturer_name, ' ')) FROM shortage_feed)
    WHERE name IS NOT NULL GROUP BY kind, name)
SELECT a.kind, a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.name, b.name) AS INTEGER) AS errors, a.n AS rows_a, b.n AS rows_b
FROM names a JOIN names b ON a.kind = b.kind AND a.digits = b.digits AND a.name < b.name
WHERE abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 2
"""


# -------------------------------------------------------------------------- spans

def drugs_short_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Exact numbers of distinct drugs and manufacturers over every span of export dates, from daily summaries."""
    rows = shortages.feed(spark, root).withColumn("export_date", text_date("export_date"))
    summaries = SpanSummaries(spark, scratch_path(spark, "spans"), "export_date", {"drugs": ["drug_name", "ndc"], "manufacturers": ["manufacturer_name"]})
    summaries.add(rows)
    return summaries.every_span().select("from_date", "to_date", F.col("days").alias("exports"), "drugs", "manufacturers")


DRUGS_SHORT_BY_SPAN_SQL = """
WITH days AS (SELECT DISTINCT export_date AS d FROM shortage_feed)
SELECT CAST(a.d AS DATE) AS from_date, CAST(b.d AS DATE) AS to_date, CAST(count(DISTINCT export_date) AS INTEGER) AS exports,
       count(DISTINCT CASE WHEN drug_name IS NOT NULL AND ndc IS NOT NULL THEN (drug_name, ndc) END) AS drugs,
       count(DISTINCT manufacturer_name) AS manufacturers
FROM days a JOIN days b ON a.d <= b.d JOIN shortage_feed ON export_date BETWEEN a.d AND b.d
GROUP BY a.d, b.d
"""
