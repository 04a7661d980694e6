"""Corrected and withdrawn exports, and publishing by date, equal a full rebuild."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dayfold.plans import landing, pipeline, shortages
from dayfold.session import scratch_path
from dayfold.sources.tables import read_table
from tests.oracle import rows_of_spark
from tests.test_pipeline import feed_rows

ROWS = [
    ("2024-01-01", "A", "M", "1", "Active", "r", ["x"], "2023-01-01"),
    ("2024-01-02", "A", "M", "1", "Active", "r", ["y"], "2023-01-01"),
    ("2024-01-02", "B", None, "2", "Active", "r", [], "2023-01-01"),
    ("2024-01-03", "C", "N", "3", "Unheard", "r", None, "2023-01-01"),
    ("2024-01-04", "A", "M", "1", "Resolved", "r", [], "2023-01-01"),
]


def texts(df):
    return sorted(str(tuple(r)) for r in df.select(*sorted(df.columns)).collect())


def star(spark, paths):
    return {name: texts(spark.read.parquet(path)) for name, path in paths.items()}


def test_correction_and_withdrawal_equal_a_rebuild(spark):
    base = scratch_path(spark, "corrected")
    silver = pipeline.publish_silver(spark, feed_rows(spark, ROWS), f"{base}/silver")
    pipeline.publish_gold(spark, silver, f"{base}/gold")
    pipeline.merge_current_state(spark, f"{base}/silver", f"{base}/state", dates_per_merge=1)

    corrected = [(*r[:4], "Active", *r[5:]) if r[0] == "2024-01-03" else r for r in ROWS if r[0] != "2024-01-04"]
    feed = feed_rows(spark, corrected)
    dates = pipeline.dates_to_refresh(["2024-01-03", "2024-01-04"])
    silver = pipeline.publish_silver(spark, feed, f"{base}/silver", dates)
    paths = pipeline.publish_gold(spark, silver, f"{base}/gold")
    state = pipeline.merge_current_state(spark, f"{base}/silver", f"{base}/state", refreshed=dates)

    fresh = pipeline.publish_silver(spark, feed, f"{base}/fresh")
    assert texts(silver) == texts(fresh)
    assert star(spark, paths) == star(spark, pipeline.publish_gold(spark, fresh, f"{base}/fresh_gold"))
    rebuilt = texts(pipeline.merge_current_state(spark, f"{base}/fresh", f"{base}/fresh_state"))
    assert texts(state) == rebuilt
    assert texts(pipeline.merge_current_state(spark, f"{base}/silver", f"{base}/state")) == rebuilt


def test_withdrawn_last_date_stays_out_of_the_state(spark):
    base = scratch_path(spark, "withdrawn")
    pipeline.publish_silver(spark, feed_rows(spark, ROWS), f"{base}/silver")
    pipeline.merge_current_state(spark, f"{base}/silver", f"{base}/state", dates_per_merge=1)
    pipeline.publish_silver(spark, feed_rows(spark, ROWS[:-1]), f"{base}/silver")
    back = texts(pipeline.merge_current_state(spark, f"{base}/silver", f"{base}/state", refreshed=["2024-01-04"]))
    assert back == texts(pipeline.merge_current_state(spark, f"{base}/silver", f"{base}/state"))
    assert back == texts(pipeline.merge_current_state(spark, f"{base}/silver", f"{base}/other"))


def test_gold_by_date_equals_gold_at_once(spark):
    base = scratch_path(spark, "by_date")
    silver = pipeline.publish_silver(spark, feed_rows(spark, ROWS), f"{base}/silver")
    whole = star(spark, pipeline.publish_gold(spark, silver, f"{base}/whole"))
    for day in ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-02"]:
        paths = pipeline.publish_gold_day(spark, silver, f"{base}/daily", day)
    assert star(spark, paths) == whole
    report = [tuple(r)[1:] for r in shortages.publishing_report(silver).orderBy("export_date").collect()]
    # On the 3rd A and B count as resolved and C is new; on the 4th C is resolved.
    assert report == [(1, 0, 1, 1, 1, 1), (1, 1, 1, 1, 2, 2), (1, 2, 1, 1, 3, 3), (1, 1, 0, 0, 3, 3)]


def test_publishing_report_reads_silver_once(spark, capsys):
    day = dt.date(2024, 1, 1)
    rows = [
        (day, "A", "1", "M", "Active"), (day, "A", "1", "M", "Active"), (day, "A", None, None, "Active"), (day, None, None, "N", None),
        (dt.date(2024, 1, 2), "A", None, "M", "Unheard"), (dt.date(2024, 1, 2), "a", "1", "", "Resolved"),
        (None, "B", "2", "O", "Active"), (None, "A", "1", None, "Active"),
    ]
    silver = spark.createDataFrame(rows, "export_date date, drug_name string, ndc string, manufacturer_name string, status string")
    report = shortages.publishing_report(silver)
    # Rows without a date count as facts or rejects, but their names are new on no date.
    assert [tuple(r)[1:] for r in report.orderBy("export_date").collect()] == [(1, 1, 0, 0, 0, 0), (2, 2, 3, 3, 3, 3), (1, 1, 1, 1, 4, 4)]
    assert shortages.publishing_report(silver.limit(0)).isEmpty()
    report.explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 1


def test_bronze_documents_become_silver(spark):
    # Documents made up for the test.
    one = '{"results": [{"drug_name": "Test Drug", "manufacturer_name": "Test Manufacturer", "status": "Active"}]}'
    stored = spark.createDataFrame(
        [("shortages", dt.date(2024, 1, 1), "a", "x.json", one), ("shortages", dt.date(2024, 1, 2), "b", "y.json", one + "{}"),
         ("shortages", dt.date(2024, 1, 3), "c", "z.json", one), ("applications", dt.date(2024, 1, 3), "d", "z.json", one)],
        "dataset string, export_date date, archive string, member string, content string",
    )
    silver = pipeline.silver_for_dates(landing.bronze_shortage_feed(stored)).orderBy("export_date")
    rows = silver.select("shortage_id", F.col("export_date").cast("string"), "change_type", "ndc", "first_reported_date").collect()
    key = "f352e9aa58335df53ed1582154187f61"
    assert [tuple(r) for r in rows] == [(key, "2024-01-01", "new", None, None), (key, "2024-01-03", "new", None, None)]


@pytest.mark.parametrize("lost", ["dim_drug", "dim_drug_next", "dim_manufacturer"])
def test_dimensions_outlive_a_stopped_run(spark, sf001, tmp_path, lost):
    silver = pipeline.publish_silver(spark, read_table(spark, sf001, "shortage_feed"), str(tmp_path / "silver"), ["2024-03-01", "2024-03-02", "2024-03-03"])
    days = sorted(r[0] for r in silver.select("export_date").distinct().collect())
    for day in days[:-1]:
        paths = pipeline.publish_gold_day(spark, silver, str(tmp_path / "daily"), day)
    # As if the run had been stopped while it replaced this table.
    spark.createDataFrame([], spark.read.parquet(f"{tmp_path}/daily/{lost}").schema).write.mode("overwrite").parquet(f"{tmp_path}/daily/{lost}")
    pipeline.publish_gold_day(spark, silver, str(tmp_path / "daily"), days[-1])
    whole = pipeline.publish_gold(spark, silver, str(tmp_path / "whole"))
    for name in ("dim_drug", "dim_manufacturer", "fact_shortages"):
        assert rows_of_spark(spark.read.parquet(paths[name])) == rows_of_spark(spark.read.parquet(whole[name]))
