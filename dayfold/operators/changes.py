"""Daily snapshot change detection (bronze records -> silver snapshots).

Each export date d becomes a silver snapshot: one row per shortage key with a
``change_type`` of ``new``, ``updated``, ``resolved`` or ``unchanged`` against
the snapshot of calendar day d-1.

The non-resolved rows of silver d-1 are exactly the de-duplicated records of
export d-1, so a silver day depends on two consecutive exports and nothing
earlier.  That lets the whole history be computed set-based, pairing each
date's records with the previous day's on ``(shortage_id, export_date)``: a
de-duplication and one look at each key's dates replace a sequential day-by-day
replay, and refreshing any set of dates only needs those dates and their
previous days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayfold.functions.dates import iso_date, text_date
from dayfold.operators.keys import record_key

RECORD_COLUMNS = [
    "drug_name",
    "ndc",
    "manufacturer_name",
    "status",
    "shortage_reason",
    "related_treatments",
    "first_reported_date",
    "estimated_resolution_date",
    "actual_resolution_date",
]

DATE_COLUMNS = ["first_reported_date", "estimated_resolution_date", "actual_resolution_date"]

SILVER_COLUMNS = ["shortage_id", *RECORD_COLUMNS, "export_date", "change_type"]

# Preference among records sharing one key in one export: the latest first report,
# then the greatest status, reason and resolution dates, NULL losing each time.  The
# remaining record columns only make the choice deterministic.
DEDUP_ORDER = [
    "first_reported_date",
    "status",
    "shortage_reason",
    "estimated_resolution_date",
    "actual_resolution_date",
    "drug_name",
    "manufacturer_name",
    "ndc",
    "related_treatments",
]


def parse_record_dates(df: DataFrame) -> DataFrame:
    """Turn the three date texts into dates (exact yyyy-mm-dd, else NULL) and type export_date."""
    return df.withColumns({c: iso_date(c) for c in DATE_COLUMNS}).withColumn(
        "export_date", text_date("export_date")
    )


def keyed_records(feed: DataFrame) -> DataFrame:
    """Feed rows with parsed dates and their shortage key; one row per feed row."""
    return parse_record_dates(feed.select("export_date", *RECORD_COLUMNS)).withColumn(
        "shortage_id", record_key()
    )


def dedup_snapshot(keyed: DataFrame, order: Sequence[str] = DEDUP_ORDER) -> DataFrame:
    """Keep one record per (export_date, shortage_id) by the preference order.

    ``row_number() == 1`` over the key is planned with a partial window group
    limit before the shuffle, so repeated copies are dropped map-side.
    """
    # Hashes first: rows are sorted by them, and nearly all differ in their first bytes.
    w = Window.partitionBy("shortage_id", "export_date").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (
        keyed.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select("shortage_id", *RECORD_COLUMNS, "export_date")
    )


def mark_all_new(snapshot: DataFrame) -> DataFrame:
    """First load: with no previous snapshot every shortage is new."""
    return snapshot.withColumn("change_type", F.lit("new")).select(*SILVER_COLUMNS)


def _classify(cur_present: Column, prev_present: Column, cur_status: Column, prev_status: Column,
              compare: Sequence[tuple[Column, Column]] | None = None) -> Column:
    pairs = compare if compare is not None else [(cur_status, prev_status)]
    differs = F.lit(False)
    for a, b in pairs:
        differs = differs | ~a.eqNullSafe(b)
    return (
        F.when(~prev_present, F.lit("new"))
        .when(~cur_present, F.lit("resolved"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )


def detect_changes(current: DataFrame, previous: DataFrame, export_date: str,
                   compare: Sequence[str] = ("status",)) -> DataFrame:
    """Classify one day's snapshot against the previous day's non-resolved snapshot.

    Both inputs hold one row per ``shortage_id`` with the silver record
    columns; every output row is stamped with ``export_date`` (yyyy-mm-dd), and
    resolved rows carry the previous day's values.  Only the ``compare``
    columns decide ``updated`` and they are compared NULL-safely.
    """
    cur = current.select("shortage_id", *[F.col(c).alias(f"c_{c}") for c in RECORD_COLUMNS], F.lit(True).alias("c_in"))
    prev = previous.select("shortage_id", *[F.col(c).alias(f"p_{c}") for c in RECORD_COLUMNS], F.lit(True).alias("p_in"))
    joined = cur.join(prev, "shortage_id", "full_outer")
    cur_in = F.coalesce(F.col("c_in"), F.lit(False))
    prev_in = F.coalesce(F.col("p_in"), F.lit(False))
    change = _classify(cur_in, prev_in, F.col("c_status"), F.col("p_status"),
                       [(F.col(f"c_{c}"), F.col(f"p_{c}")) for c in compare])
    return joined.select(
        "shortage_id",
        *[F.when(cur_in, F.col(f"c_{c}")).otherwise(F.col(f"p_{c}")).alias(c) for c in RECORD_COLUMNS],
        F.to_date(F.lit(export_date)).alias("export_date"),
        change.alias("change_type"),
    )


def silver_history(records: DataFrame, export_dates: DataFrame | None = None,
                   compare: Sequence[str] = ("status",), order: Sequence[str] = DEDUP_ORDER) -> DataFrame:
    """Silver rows for every export date of ``records`` in one set-based pass.

    ``records`` holds keyed records (``shortage_id``, ``export_date`` and the
    record columns), de-duplicated or not.  Each date is compared with
    calendar day d-1: keys only on d are new, keys only on d-1 are resolved on
    d (carrying d-1's values) provided d is itself an export date, and keys on
    both are updated or unchanged.  A skipped day therefore means a first
    load: every row of the following date is new.

    Records are first reduced to one per (export_date, shortage_id); that
    step drops repeated copies on the map side, so even a key flooded with
    copies reaches the reducers as a handful of rows.  Whole records are
    shuffled only there: each key's dates are compared on the key and the
    ``compare`` columns alone, and what changed is joined back to the records.

    ``export_dates`` (column ``export_date``) restricts the dates produced; it
    defaults to the dates present in ``records``.  It has one row per
    calendar day, so broadcasting it is bounded by the span of days.
    """
    if export_dates is None:
        export_dates = records.select("export_date").distinct()
    snapshot = dedup_snapshot(records, order)
    by_key = Window.partitionBy("shortage_id").orderBy("export_date")
    day, before, after = F.col("export_date"), F.lag("export_date").over(by_key), F.lead("export_date").over(by_key)
    seen = snapshot.select(
        "shortage_id", "export_date",
        before.eqNullSafe(F.date_sub(day, 1)).alias("_before"), after.eqNullSafe(F.date_add(day, 1)).alias("_after"),
        *[(F.col(c), F.lag(c).over(by_key).alias(f"p_{c}"))[i] for c in compare for i in (0, 1)],
    )
    change = _classify(F.lit(True), F.col("_before"), F.lit(None), F.lit(None), [(F.col(c), F.col(f"p_{c}")) for c in compare])
    moved = seen.select("shortage_id", "export_date", change.alias("_change"), (~F.col("_after")).alias("_gone")).where(
        "_change <> 'unchanged' OR _gone")
    # In a steady feed few rows change, but on a first load all do: too many to broadcast.
    joined = snapshot.join(moved.hint("merge"), ["shortage_id", "export_date"], "left")
    own = F.struct("export_date", F.coalesce("_change", F.lit("unchanged")).alias("change_type"))
    resolved = F.struct(F.date_add("export_date", 1).alias("export_date"), F.lit("resolved").alias("change_type"))
    rows = joined.select("shortage_id", *RECORD_COLUMNS, F.inline(F.when(F.col("_gone"), F.array(own, resolved)).otherwise(F.array(own))))
    # Resolved rows are only emitted on dates that are exports themselves.
    return rows.join(F.broadcast(export_dates.select("export_date").distinct()), "export_date", "left_semi").select(*SILVER_COLUMNS)


def silver_from_feed(feed: DataFrame) -> DataFrame:
    """All silver snapshots of a feed: key, parse, de-duplicate and classify."""
    return silver_history(keyed_records(feed))


def change_between(snap_a: DataFrame, snap_b: DataFrame) -> DataFrame:
    """Classify keys of two de-duplicated snapshots a (earlier) and b (later).

    Returns ``shortage_id, status_before, status_after, change_type``; a
    snapshot compared with itself gives only ``unchanged``.
    """
    a = snap_a.select("shortage_id", F.col("status").alias("status_before"), F.lit(True).alias("a_in"))
    b = snap_b.select("shortage_id", F.col("status").alias("status_after"), F.lit(True).alias("b_in"))
    j = a.join(b, "shortage_id", "full_outer")
    a_in = F.coalesce(F.col("a_in"), F.lit(False))
    b_in = F.coalesce(F.col("b_in"), F.lit(False))
    return j.select(
        "shortage_id",
        "status_before",
        "status_after",
        _classify(b_in, a_in, F.col("status_after"), F.col("status_before")).alias("change_type"),
    )
