"""The shortage pipeline as jobs over stored layers: feed -> silver -> gold.

* :func:`publish_silver` writes silver snapshots for any set of export dates
  in one set-based job (each date depends only on its export and the previous
  calendar day's export), replacing only the dates it writes.
* :func:`append_silver_day` is the daily incremental form: it classifies one
  new export against the stored silver partition of the previous day.
* :func:`publish_gold` writes the dimensions, the fact and its rejects;
  :func:`publish_gold_day` adds or replaces one export date there.
* :func:`merge_current_state` upserts silver dates into a current-state table,
  resuming from the last applied date.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold.functions.dates import text_date
from dayfold.operators.changes import (
    SILVER_COLUMNS,
    dedup_snapshot,
    detect_changes,
    keyed_records,
    silver_history,
)
from dayfold.operators.keys import record_key
from dayfold.operators.star import dim_drug, dim_manufacturer, dim_status, fact_rejects, fact_shortages
from dayfold.session import cut_lineage
from dayfold.sources.sinks import append_rows, read_parquet_or_none, replace_days, write_partitions, write_table

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("shortage_id", T.StringType()),
        T.StructField("drug_name", T.StringType()),
        T.StructField("ndc", T.StringType()),
        T.StructField("manufacturer_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("shortage_reason", T.StringType()),
        T.StructField("related_treatments", T.ArrayType(T.StringType())),
        T.StructField("first_reported_date", T.DateType()),
        T.StructField("estimated_resolution_date", T.DateType()),
        T.StructField("actual_resolution_date", T.DateType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("export_date", T.DateType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("shortage_id", T.StringType()),
        T.StructField("drug_id", T.StringType()),
        T.StructField("manufacturer_id", T.StringType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("first_reported_date", T.DateType()),
        T.StructField("estimated_resolution_date", T.DateType()),
        T.StructField("actual_resolution_date", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("last_updated_date", T.DateType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("shortage_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("export_date", T.DateType()),
    ]
)


def _as_dates(dates: Iterable[str | dt.date]) -> list[dt.date]:
    return sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates})


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """The stored silver table with its declared types, columns in silver order."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_root).select(*SILVER_COLUMNS)


def read_silver_partition(spark: SparkSession, silver_root: str, export_date: str | dt.date) -> DataFrame:
    """One export date of silver; the filter prunes every other date's folder."""
    d = export_date if isinstance(export_date, dt.date) else dt.date.fromisoformat(export_date)
    return read_silver(spark, silver_root).where(F.col("export_date") == F.lit(d))


def _history_by_date(feed: DataFrame, export_dates: DataFrame | None = None) -> DataFrame:
    """Silver history with the rows of each date in few tasks.

    Keys are hashes, which don't compress.  They are shuffled as bytes, half the
    size of their text, and made again from the names once rows are gathered.
    """
    key = F.coalesce(F.unhex("shortage_id"), F.lit(b""))  # never NULL, or Spark filters one side of a join and shuffles both
    history = silver_history(keyed_records(feed).withColumn("shortage_id", key), export_dates)
    gathered = history.drop("shortage_id").hint("rebalance", "export_date")
    return gathered.withColumn("shortage_id", record_key()).select(*SILVER_COLUMNS)


def silver_for_dates(feed: DataFrame, dates: Iterable[str | dt.date] | None = None) -> DataFrame:
    """Silver rows for ``dates`` (all export dates when None), computed from the feed and gathered by date.

    Only the requested dates and their previous calendar days are read; the
    date filter is pushed into the feed scan.
    """
    if dates is None:
        return _history_by_date(feed)
    wanted = _as_dates(dates)
    needed = sorted(set(wanted) | {d - dt.timedelta(days=1) for d in wanted})
    texts = [d.isoformat() for d in needed]
    scoped = feed.where(F.col("export_date").isin(texts))
    export_dates = (
        scoped.select(text_date("export_date").alias("export_date"))
        .where(F.col("export_date").isin(wanted))
        .distinct()
    )
    return _history_by_date(scoped, export_dates)


def publish_silver(spark: SparkSession, feed: DataFrame, silver_root: str,
                   dates: Iterable[str | dt.date] | None = None) -> DataFrame:
    """Write silver for ``dates`` (all when None) and return the stored table.

    A backfill of date d also changes d+1's comparison, so callers pass both;
    :func:`dates_to_refresh` computes that closure.  Rerunning any date
    rewrites the same rows into the same partition.  A date whose export was
    withdrawn from the feed loses its rows.
    """
    silver = silver_for_dates(feed, dates).select(*[f.name for f in SILVER_SCHEMA.fields])
    exported = feed.select(text_date("export_date").alias("export_date"))
    replace_days(silver, silver_root, "export_date", SILVER_SCHEMA, None if dates is None else _as_dates(dates), exported, gathered=True)
    return read_silver(spark, silver_root)


def dates_to_refresh(changed: Iterable[str | dt.date]) -> list[dt.date]:
    """Dates whose silver depends on the changed exports: each date and the day after."""
    ds = _as_dates(changed)
    return sorted(set(ds) | {d + dt.timedelta(days=1) for d in ds})


def _previous_silver(spark: SparkSession, silver_root: str, day: dt.date) -> DataFrame:
    prev_day = day - dt.timedelta(days=1)
    stored = read_parquet_or_none(spark, silver_root, SILVER_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], SILVER_SCHEMA).select(*SILVER_COLUMNS)
    return stored.where((F.col("export_date") == F.lit(prev_day)) & (F.col("change_type") != F.lit("resolved")))


def append_silver_day(spark: SparkSession, feed: DataFrame, silver_root: str,
                      export_date: str | dt.date) -> DataFrame:
    """Daily incremental silver: classify one export against the stored previous day.

    Only a missing previous partition means a first load (every row new); any
    other read error propagates.  The written date is replaced, so a rerun
    changes nothing.  A day without an export is left out: nothing is known
    about it, so no shortage counts as resolved.
    """
    day = export_date if isinstance(export_date, dt.date) else dt.date.fromisoformat(export_date)
    export = feed.where(F.col("export_date") == F.lit(day.isoformat()))
    if export.isEmpty():
        stored = read_parquet_or_none(spark, silver_root, SILVER_SCHEMA)
        return spark.createDataFrame([], SILVER_SCHEMA) if stored is None else read_silver_partition(spark, silver_root, day)
    today = dedup_snapshot(keyed_records(export))
    previous = _previous_silver(spark, silver_root, day)
    silver = detect_changes(today, previous, day.isoformat()).select(*[f.name for f in SILVER_SCHEMA.fields])
    write_partitions(silver, silver_root, ["export_date"])
    return read_silver_partition(spark, silver_root, day)


def _gold_paths(gold_root: str) -> dict[str, str]:
    tables = ["dim_drug", "dim_manufacturer", "dim_status", "fact_shortages", "fact_rejects"]
    return {name: f"{gold_root}/{name}" for name in tables}


def _run_together(writes: list[Callable[[], None]]) -> None:
    """Submit independent writes at once, so that they fill the cluster instead of running in turn."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()


def _replace_dimension(rows: DataFrame, path: str) -> None:
    """Replace a stored dimension, with a complete copy beside it first: a run that is stopped here loses no row."""
    write_table(rows, f"{path}_next")
    write_table(rows.sparkSession.read.schema(rows.schema).parquet(f"{path}_next"), path)


def _dimension_size(dimension: DataFrame) -> Row:
    """Rows of a dimension and entries of its lists; a dimension that only grows has changed if these have."""
    lists = [f.name for f in dimension.schema.fields if isinstance(f.dataType, T.ArrayType)]
    return dimension.agg(F.count(F.lit(1)), *[F.sum(F.size(c)) for c in lists]).first()


def _extend_dimension(build: Callable[[DataFrame], DataFrame], rows: DataFrame, path: str) -> None:
    """Add to a stored dimension what ``rows`` of silver bring; write nothing if that is nothing.

    Dimensions only grow here, so the table and the copy beside it together
    hold all rows, wherever an earlier run was stopped.
    """
    new = build(rows)
    table, copy = (read_parquet_or_none(rows.sparkSession, p, new.schema) for p in (path, f"{path}_next"))
    shared = [c for c in new.columns if c in rows.columns]
    parts = [part.select(shared) for part in (rows, table, copy) if part is not None]
    merged = cut_lineage(build(reduce(DataFrame.unionByName, parts)))  # neither can be read while it is replaced
    if table is None or _dimension_size(merged) != _dimension_size(table):
        _replace_dimension(merged, path)


def _stored_by_date(silver: DataFrame) -> bool:
    """Whether silver is read from files that hold one export date each."""
    files = silver.inputFiles()
    return bool(files) and all("/export_date=" in f for f in files)


def publish_gold(spark: SparkSession, silver: DataFrame, gold_root: str) -> dict[str, str]:
    """Write the star from all retained silver dates; return the path of each table.

    Dimensions are rebuilt from every silver date so older facts keep their
    drug and manufacturer rows.  The fact and its rejects are partitioned by
    date; every stored date is replaced, also by nothing.  Silver read from its
    stored table has its dates in files of their own, so that no fact is shuffled.
    """
    paths, stored = _gold_paths(gold_root), _stored_by_date(silver)
    _run_together([
        lambda: _replace_dimension(dim_drug(silver), paths["dim_drug"]),
        lambda: _replace_dimension(dim_manufacturer(silver), paths["dim_manufacturer"]),
        lambda: write_table(dim_status(spark), paths["dim_status"]),
        lambda: replace_days(fact_shortages(silver), paths["fact_shortages"], "last_updated_date", FACT_SCHEMA, gathered=stored),
        lambda: replace_days(fact_rejects(silver), paths["fact_rejects"], "export_date", REJECT_SCHEMA, gathered=stored),
    ])
    return paths


def publish_gold_day(spark: SparkSession, silver: DataFrame, gold_root: str, export_date: str | dt.date) -> dict[str, str]:
    """Publish one export date of silver to the star; return the path of each table.

    Only that date's facts and rejects are replaced.  Dimension rows of other
    dates stay, and missing rows and treatments are added.  Publishing every
    date this way gives the same star as :func:`publish_gold`, also if a run was
    stopped on the way and the next date published after it.
    """
    days = _as_dates([export_date])
    rows, paths, stored = silver.where(F.col("export_date") == F.lit(days[0])), _gold_paths(gold_root), _stored_by_date(silver)
    writes = [
        lambda: _extend_dimension(dim_drug, rows, paths["dim_drug"]),
        lambda: _extend_dimension(dim_manufacturer, rows, paths["dim_manufacturer"]),
        lambda: replace_days(fact_shortages(rows), paths["fact_shortages"], "last_updated_date", FACT_SCHEMA, days, gathered=stored),
        lambda: replace_days(fact_rejects(rows), paths["fact_rejects"], "export_date", REJECT_SCHEMA, days, gathered=stored),
    ]
    if read_parquet_or_none(spark, paths["dim_status"]) is None:
        writes.append(lambda: write_table(dim_status(spark), paths["dim_status"]))
    _run_together(writes)
    return paths


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    cols = [
        "shortage_id", "drug_id", "manufacturer_id", "status_id", "first_reported_date",
        "estimated_resolution_date", "actual_resolution_date", "last_updated_date", "is_current",
    ]
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path).select(*cols)


# ---------------------------------------------------------------- current state

STATE_COLUMNS = [
    "shortage_id", "drug_name", "manufacturer_name", "status",
    "first_seen_date", "last_seen_date", "last_change_type", "is_open",
]


def upsert_latest(state: DataFrame | None, silver_batch: DataFrame) -> DataFrame:
    """Upsert silver rows into the current state, keyed by ``shortage_id``.

    The latest row of a key wins and ``first_seen_date`` keeps the earliest
    date.  The merge is associative, so applying dates one by one or all at
    once, twice or after a restart, gives the same table.
    """
    incoming = silver_batch.select(
        "shortage_id", "drug_name", "manufacturer_name", "status",
        F.col("export_date").alias("first_seen_date"),
        F.col("export_date").alias("last_seen_date"),
        F.col("change_type").alias("last_change_type"),
    )
    rows = incoming if state is None else state.select(*incoming.columns).unionByName(incoming)
    latest = F.max(F.struct("last_seen_date", "drug_name", "manufacturer_name", "status", "last_change_type"))
    merged = rows.groupBy("shortage_id").agg(latest.alias("_l"), F.min("first_seen_date").alias("first_seen_date"))
    return merged.select(
        "shortage_id",
        F.col("_l.drug_name").alias("drug_name"),
        F.col("_l.manufacturer_name").alias("manufacturer_name"),
        F.col("_l.status").alias("status"),
        "first_seen_date",
        F.col("_l.last_seen_date").alias("last_seen_date"),
        F.col("_l.last_change_type").alias("last_change_type"),
        (F.col("_l.last_change_type") != F.lit("resolved")).alias("is_open"),
    )


PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("merge_no", T.LongType()),
        T.StructField("applied_from", T.DateType()),
        T.StructField("applied_through", T.DateType()),
        T.StructField("version", T.StringType()),
    ]
)


def _versions_in_force(progress: DataFrame | None) -> list[Row]:
    """Logged state versions, oldest first, without those that a later merge replaced.

    A merge replaces every version that reaches its first date or beyond.  The
    log has one row per merge: a bounded list, not data.
    """
    kept: list[Row] = []
    for row in progress.orderBy("merge_no").collect() if progress is not None else []:
        while kept and kept[-1]["applied_through"] >= row["applied_from"]:
            kept.pop()
        kept.append(row)
    return kept


def merge_current_state(spark: SparkSession, silver_root: str, state_root: str, dates_per_merge: int | None = None,
                        refreshed: Iterable[str | dt.date] = ()) -> DataFrame:
    """Apply every silver date not yet merged into the state table, in date order.

    ``refreshed`` names silver dates that were rewritten or withdrawn since
    they were merged: the state goes back to its last version before the first
    of them and takes all later dates again.

    Each merge writes a new state version folder (never the folder being
    read) and then appends one row to a small progress log.  A stop between
    the two leaves an unlisted folder that is ignored, so the next run resumes
    from the last logged version without loss or double application.
    """
    silver = read_silver(spark, silver_root)
    progress_path = f"{state_root}/progress"
    versions = _versions_in_force(read_parquet_or_none(spark, progress_path, PROGRESS_SCHEMA))
    merge_no = versions[-1]["merge_no"] + 1 if versions else 0
    again = min(_as_dates(refreshed), default=None)
    went_back = False
    while again and versions and versions[-1]["applied_through"] >= again:
        versions.pop()
        went_back = True
    last = versions[-1] if versions else None
    state = spark.read.parquet(last["version"]) if last else None
    pending_df = silver.select("export_date").distinct()
    if last:
        pending_df = pending_df.where(F.col("export_date") > F.lit(last["applied_through"]))
    # One row per calendar day: a bounded list, not data.
    pending = [r[0] for r in pending_df.orderBy("export_date").collect()]

    def log(first: dt.date, through: dt.date, version: str) -> None:
        nonlocal merge_no
        append_rows(spark.createDataFrame([(merge_no, first, through, version)], PROGRESS_SCHEMA), progress_path)
        merge_no += 1

    if went_back and last:
        log(again, last["applied_through"], last["version"])
    step = dates_per_merge or max(len(pending), 1)
    for i in range(0, len(pending), step):
        batch_dates = pending[i:i + step]
        batch = silver.where(F.col("export_date").isin(batch_dates))
        merged = upsert_latest(state, batch).select(*STATE_COLUMNS)
        target = f"{state_root}/version={batch_dates[-1].isoformat()}-{uuid.uuid4().hex[:8]}"
        write_table(merged, target)
        log(batch_dates[0], batch_dates[-1], target)
        state = spark.read.parquet(target)
    if state is None:
        raise ValueError("silver holds no dates to merge")
    return state.select(*STATE_COLUMNS)
