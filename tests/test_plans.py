"""Physical-plan properties: native expressions only, filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from dayfold.plans import landing, pipeline, retail, shortages, staff


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "query",
    [
        shortages.manufacturer_daily_changes,
        shortages.shortage_record_keys,
        shortages.drug_dimension,
        shortages.shortage_status_history,
        landing.landed_shortage_records,
        landing.manifest_record_reconciliation,
        staff.salary_ranks,
        retail.order_text_formatting,
        retail.order_calendar_parts,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_in_the_plan(spark, sf001, capsys, query):
    plan = plan_of(query(spark, sf001), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_silver_partition_read_prunes_dates(spark, sf001, capsys):
    plan = plan_of(shortages.silver_partition_read(spark, sf001, "2024-03-15"), capsys)
    assert "PartitionFilters: [isnotnull(export_date" in plan and "2024-03-15" in plan


def test_pair_of_dates_is_filtered_in_the_scan(spark, sf001, capsys):
    plan = plan_of(shortages.change_detection_pair(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(export_date), EqualTo(export_date,2024-03-01)]" in plan


def test_projection_reads_only_needed_columns(spark, sf001, capsys):
    plan = plan_of(staff.employee_directory(spark, sf001), capsys)
    assert "ReadSchema: struct<employee_id:bigint,name:string,email:string>" in plan


def test_filters_reach_the_scan(spark, sf001, capsys):
    plan = plan_of(staff.salary_range(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(salary), GreaterThanOrEqual(salary,50000.00), LessThanOrEqual(salary,100000.00)]" in plan


def test_copies_collapse_before_the_shuffle(spark, sf001, capsys):
    plan = plan_of(shortages.silver(spark, sf001), capsys)
    head = plan.split("\n\n")[0]
    assert "WindowGroupLimit" in head
    assert "row_number(), 1, Partial" in plan


def test_whole_records_are_shuffled_only_to_drop_copies(spark, sf001, capsys):
    blocks = [b for b in plan_of(shortages.silver(spark, sf001), capsys).split("\n\n") if ") Exchange\n" in b and "shortage_reason" in b]
    assert len(blocks) == 2  # of the same rows, so that the second one is reused


def test_status_moves_shuffle_only_keys_dates_and_statuses(spark, sf001, capsys):
    blocks = plan_of(shortages.status_transitions(spark, sf001), capsys).split("\n\n")
    assert len([b for b in blocks if ") Scan parquet" in b]) == 1
    shuffled = [b for b in blocks if ") Exchange\n" in b]
    assert shuffled and not [b for b in shuffled if "drug_name" in b or "shortage_reason" in b]


def test_stored_dates_reach_the_star_without_a_shuffle(spark, sf001, tmp_path, monkeypatch):
    stored = pipeline.publish_silver(spark, shortages.feed(spark, sf001), f"{tmp_path}/silver")
    asked, write = [], pipeline.replace_days
    monkeypatch.setattr(pipeline, "replace_days", lambda *a, **k: (asked.append(k["gathered"]), write(*a, **k)))
    pipeline.publish_gold(spark, stored, f"{tmp_path}/stored")
    pipeline.publish_gold(spark, shortages.silver(spark, sf001), f"{tmp_path}/computed")
    assert asked == [True, True, False, False]


def test_versions_are_grouped_by_hashes(spark, sf001, capsys):
    plan = plan_of(shortages.repeated_export_keys(spark, sf001), capsys)
    assert not [line for line in plan.splitlines() if line.startswith("Keys") and "shortage_reason" in line]


def test_each_day_reads_its_own_export_only(spark, sf001, monkeypatch):
    read, append = [], pipeline.append_silver_day
    monkeypatch.setattr(pipeline, "append_silver_day", lambda s, feed, *a: (read.append(feed), append(s, feed, *a)))
    assert shortages.silver_replayed_daily(spark, sf001).count() and all("/export_date=" in f for f in read[0].inputFiles())


def test_silver_is_gathered_by_date_without_its_keys(spark, sf001, capsys):
    silver = pipeline.silver_for_dates(shortages.feed(spark, sf001))
    gathered = [b for b in plan_of(silver, capsys).split("\n\n") if "REBALANCE_PARTITIONS_BY_COL" in b]
    assert gathered and not [b for b in gathered if "shortage_id" in b]
    assert silver.where("shortage_id IS NULL OR length(shortage_id) <> 32").isEmpty()


def test_one_stored_date_reaches_the_star_without_a_shuffle(spark, sf001, tmp_path, monkeypatch):
    stored = pipeline.publish_silver(spark, shortages.feed(spark, sf001), f"{tmp_path}/silver")
    asked, write = [], pipeline.replace_days
    monkeypatch.setattr(pipeline, "replace_days", lambda *a, **k: (asked.append(k.get("gathered")), write(*a, **k)))
    pipeline.publish_gold_day(spark, stored, f"{tmp_path}/gold", "2024-03-02")
    assert asked == [True, True]
