"""Change detection, keys, star schema and pipeline properties on small hand-built feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dayfold.operators import changes, star
from dayfold.operators.keys import drug_key, record_key
from dayfold.plans import pipeline, shortages
from dayfold.session import scratch_path
from dayfold.sources.tables import FEED_SCHEMA

D = dt.date


def feed_rows(spark, rows):
    """Feed rows from (export_date, drug, manufacturer, ndc, status, reason, treatments, first_reported)."""
    full = [
        (e, "f.json", d, n, m, s, r, t, fr, None, None, dt.datetime(2024, 1, 1))
        for e, d, m, n, s, r, t, fr in rows
    ]
    return spark.createDataFrame(full, FEED_SCHEMA)


def silver_of(spark, rows):
    out = changes.silver_from_feed(feed_rows(spark, rows)).select(
        "export_date", "drug_name", "manufacturer_name", "ndc", "status", "change_type"
    )
    return sorted(out.collect(), key=lambda r: (r["export_date"], r["drug_name"] or "", r["manufacturer_name"] or ""))


def test_drugs_take_apart_each_list_of_treatments_once(spark):
    lists = F.from_json(F.lit('[["b", "a"], ["a", null], [], null]'), "array<array<string>>")
    days = spark.range(50).selectExpr("'D' AS drug_name", "CAST(NULL AS string) AS ndc", "CAST(id % 4 AS int) AS i")
    silver = days.withColumn("related_treatments", F.element_at(lists, F.col("i") + 1))
    drugs = star.dim_drug(silver)
    assert [tuple(r)[:3] for r in drugs.collect()] == [("D", None, ["a", "b"])]
    assert "Aggregate" in drugs._jdf.queryExecution().optimizedPlan().toString().partition("Generate explode")[2]


def test_record_key_matches_published_example(spark):
    df = spark.createDataFrame([("Test Drug", "Test Manufacturer", None)], "d string, m string, n string")
    assert df.select(record_key("d", "m", "n")).first()[0] == "f352e9aa58335df53ed1582154187f61"


def test_case_variants_share_a_key_but_not_a_drug_id(spark):
    df = spark.createDataFrame([("Aspirin", "Acme", "1-2-3"), ("ASPIRIN", "ACME", "1-2-3")], "d string, m string, n string")
    keys = df.select(record_key("d", "m", "n").alias("k"), drug_key("d", "n").alias("j")).collect()
    assert keys[0]["k"] == keys[1]["k"]
    assert keys[0]["j"] != keys[1]["j"]


def test_only_reason_change_is_unchanged(spark):
    rows = silver_of(spark, [
        ("2024-01-01", "A", "M", "1", "Active", "r1", ["x"], "2023-01-01"),
        ("2024-01-02", "A", "M", "1", "Active", "r2", ["x"], "2023-01-01"),
    ])
    assert [r["change_type"] for r in rows] == ["new", "unchanged"]


def test_status_from_null_is_updated(spark):
    rows = silver_of(spark, [
        ("2024-01-01", "A", "M", "1", None, "r", [], "2023-01-01"),
        ("2024-01-02", "A", "M", "1", "Active", "r", [], "2023-01-01"),
    ])
    assert [r["change_type"] for r in rows] == ["new", "updated"]


def test_return_after_gap_is_new_again(spark):
    rows = silver_of(spark, [
        ("2024-01-01", "A", "M", "1", "Active", "r", [], "2023-01-01"),
        ("2024-01-02", "B", "M", "2", "Active", "r", [], "2023-01-01"),
        ("2024-01-03", "B", "M", "2", "Active", "r", [], "2023-01-01"),
        ("2024-01-04", "A", "M", "1", "Active", "r", [], "2023-01-01"),
    ])
    a = [(r["export_date"], r["change_type"]) for r in rows if r["drug_name"] == "A"]
    assert a == [(D(2024, 1, 1), "new"), (D(2024, 1, 2), "resolved"), (D(2024, 1, 4), "new")]


def test_skipped_day_is_a_first_load(spark):
    rows = silver_of(spark, [
        ("2024-01-01", "A", "M", "1", "Active", "r", [], "2023-01-01"),
        ("2024-01-03", "A", "M", "1", "Active", "r", [], "2023-01-01"),
    ])
    assert [(r["export_date"], r["change_type"]) for r in rows] == [(D(2024, 1, 1), "new"), (D(2024, 1, 3), "new")]


def test_repeated_key_in_one_export_gives_one_row(spark):
    rows = silver_of(spark, [
        ("2024-01-01", "A", "M", "1", "Active", "r", [], "2023-01-01"),
        ("2024-01-01", "A", "M", "1", "Resolved", "r", [], "2023-02-01"),
        ("2024-01-01", "A", "M", "1", "Active", "r", [], None),
    ])
    assert len(rows) == 1 and rows[0]["status"] == "Resolved"


def test_snapshot_against_itself_is_unchanged(spark):
    f = feed_rows(spark, [
        ("2024-01-01", "A", "M", "1", "Active", "r", [], "2023-01-01"),
        ("2024-01-01", "B", "M", None, None, "r", [], "2023-01-01"),
    ])
    snap = changes.dedup_snapshot(changes.keyed_records(f))
    kinds = {r["change_type"] for r in changes.change_between(snap, snap).collect()}
    assert kinds == {"unchanged"}


def test_resolved_status_still_present_is_current(spark):
    f = feed_rows(spark, [
        ("2024-01-01", "A", "M", "1", "Active", "r", [], "2023-01-01"),
        ("2024-01-02", "A", "M", "1", "Resolved", "r", [], "2023-01-01"),
    ])
    fact = star.fact_shortages(changes.silver_from_feed(f)).orderBy("last_updated_date").collect()
    assert [r["is_current"] for r in fact] == [True, True]
    assert [r["status_id"] for r in fact] == [1, 2]


def test_one_drug_two_manufacturers(spark):
    f = feed_rows(spark, [
        ("2024-01-01", "A", "M1", "1", "Active", "r", ["t2", "t1"], "2023-01-01"),
        ("2024-01-01", "A", "M2", "1", "Active", "r", ["t3", None], "2023-01-01"),
    ])
    silver = changes.silver_from_feed(f)
    dims = star.dim_drug(silver).collect()
    assert len(dims) == 1 and dims[0]["related_treatments"] == ["t1", "t2", "t3"]
    assert star.fact_shortages(silver).count() == 2


def test_rejects_and_facts_partition_silver(spark):
    f = feed_rows(spark, [
        ("2024-01-01", "A", "M", None, "Active", "r", [], "2023-01-01"),
        ("2024-01-01", "B", "M", "2", "Currently in Shortage", "r", [], "2023-01-01"),
        ("2024-01-01", None, None, "3", None, "r", [], "2023-01-01"),
        ("2024-01-01", "C", "M", "4", "Active", "r", [], "2023-01-01"),
    ])
    silver = changes.silver_from_feed(f)
    reasons = sorted(r["reason"] for r in star.fact_rejects(silver).collect())
    assert reasons == ["null_drug_name", "null_ndc", "unknown_status"]
    assert star.fact_shortages(silver).count() + len(reasons) == silver.count()


def test_unparseable_dates_are_null(spark):
    f = feed_rows(spark, [
        ("2024-01-01", "A", "M", "1", "Active", "r", [], t) for t in ["03/05/2024", "", "TBD", " 2024-01-01", "2024-02-30"]
    ])
    parsed = changes.keyed_records(f).select("first_reported_date").collect()
    assert all(r[0] is None for r in parsed)


def test_rerun_of_a_date_changes_nothing(spark):
    f = feed_rows(spark, [
        ("2024-01-01", "A", "M", "1", "Active", "r", [], "2023-01-01"),
        ("2024-01-02", "A", "M", "1", "Resolved", "r", [], "2023-01-01"),
        ("2024-01-02", "B", "M", "2", "Active", "r", [], "2023-01-01"),
    ])
    root = scratch_path(spark, "silver_rerun")
    pipeline.publish_silver(spark, f, root)
    def rows():
        return sorted(tuple("" if v is None else str(v) for v in r) for r in pipeline.read_silver(spark, root).collect())

    before = rows()
    pipeline.publish_silver(spark, f, root, ["2024-01-02"])
    after = rows()
    assert before == after
    assert pipeline.read_silver_partition(spark, root, "2024-01-01").count() == 1


def test_daily_incremental_matches_set_based(spark):
    f = feed_rows(spark, [
        ("2024-01-01", "A", "M", "1", "Active", "r", [], "2023-01-01"),
        ("2024-01-01", "B", "M", "2", "Active", "r", [], "2023-01-01"),
        ("2024-01-02", "A", "M", "1", "Resolved", "r", [], "2023-01-01"),
        ("2024-01-03", "A", "M", "1", "Resolved", "r", [], "2023-01-01"),
        ("2024-01-03", "B", "M", "2", None, "r", [], "2023-01-01"),
        ("2024-01-05", "B", "M", "2", None, "r", [], "2023-01-01"),
    ])
    daily = scratch_path(spark, "silver_daily")
    for d in ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-05"]:
        pipeline.append_silver_day(spark, f, daily, d)
    batch = scratch_path(spark, "silver_batch")
    pipeline.publish_silver(spark, f, batch)
    def rows(root):
        return sorted((tuple("" if v is None else str(v) for v in r) for r in pipeline.read_silver(spark, root).collect()))

    assert rows(daily) == rows(batch)


def test_current_state_resumes_to_the_same_table(spark):
    f = feed_rows(spark, [
        ("2024-01-01", "A", "M", "1", "Active", "r", [], "2023-01-01"),
        ("2024-01-02", "A", "M", "1", "Resolved", "r", [], "2023-01-01"),
        ("2024-01-02", "B", "M", "2", "Active", "r", [], "2023-01-01"),
        ("2024-01-03", "B", "M", "2", "Active", "r", [], "2023-01-01"),
    ])
    base = scratch_path(spark, "state")
    pipeline.publish_silver(spark, f, f"{base}/silver")
    def rows(df):
        return sorted(df.collect(), key=lambda r: r["shortage_id"])

    one_go = rows(pipeline.merge_current_state(spark, f"{base}/silver", f"{base}/a"))
    stepwise = rows(pipeline.merge_current_state(spark, f"{base}/silver", f"{base}/b", dates_per_merge=1))
    again = rows(pipeline.merge_current_state(spark, f"{base}/silver", f"{base}/b"))
    assert one_go == stepwise == again
    a = [r for r in one_go if r["drug_name"] == "A"][0]
    assert (a["last_change_type"], a["is_open"], a["first_seen_date"]) == ("resolved", False, D(2024, 1, 1))


@pytest.mark.parametrize("compare", [("status",), ("status", "shortage_reason")])
def test_compared_columns_are_a_parameter(spark, compare):
    f = feed_rows(spark, [
        ("2024-01-01", "A", "M", "1", "Active", "r1", [], "2023-01-01"),
        ("2024-01-02", "A", "M", "1", "Active", "r2", [], "2023-01-01"),
    ])
    snap = changes.dedup_snapshot(changes.keyed_records(f))
    out = changes.silver_history(snap, compare=compare).where(F.col("export_date") == D(2024, 1, 2)).first()
    assert out["change_type"] == ("unchanged" if compare == ("status",) else "updated")


def test_status_moves_with_copies_gaps_and_missing_values(spark, monkeypatch):
    rows = [
        ("2024-01-01", "A", "M", "1", "Active", "r", [], "2023-01-01"),
        ("2024-01-01", "A", "M", "1", "Resolved", "r", [], "2022-01-01"),  # the later first report wins
        ("2024-01-02", "A", "M", "1", None, "r", [], "2023-01-01"),
        ("2024-01-02", "A", "M", "1", "Active", "r", [], None),
        ("2024-01-04", "A", "M", "1", "Active", "r", [], "2023-01-01"),  # after a day without it
        ("soon", "B", None, None, "Unheard", None, None, None),
        ("2024-01-01", "B", None, None, None, None, None, None),
        ("2024-01-02", "b", None, None, "x", None, None, None),
        ("2024-01-02", "b", None, None, "X", None, None, None),
        ("2024-01-03", "B", None, None, "X", None, None, None),
        ("2024-01-03", "B", None, None, "X", None, None, None),
    ]
    monkeypatch.setattr(shortages, "feed", lambda *_: feed_rows(spark, rows))
    assert {tuple(r) for r in shortages.status_transitions(spark, "").collect()} == {("Active", None, 1), (None, "x", 1), ("x", "X", 1)}
