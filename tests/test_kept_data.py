"""Nothing is lost: long values, earlier loads, other people's tables, empty days and corrected text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dayfold.functions import dates, numeric, strings
from dayfold.operators.rewrite import update_where
from dayfold.plans import pipeline, retail, shortages, staff, tables
from dayfold.plans.maintenance import row_fingerprint
from dayfold.session import scratch_path
from dayfold.sources import landed
from dayfold.sources.tables import read_table

LANDED = "file_id long, dataset string, export_date string, archive string, member string, body string, landed_at timestamp_ntz"


def _file(number: int, day: str, body: str | None) -> tuple:
    return number, "shortages", day, "a.zip", f"{number}.json", body, dt.datetime(2024, 1, 1)


def test_second_load_keeps_the_first(spark):
    base = scratch_path(spark, "loads")
    good = '{"results": [{"drug_name": "x"}]}'
    first = spark.createDataFrame([_file(1, "2024-01-01", good), _file(2, "2024-01-01", "no json")], LANDED)
    second = spark.createDataFrame([_file(1, "2024-01-01", good), _file(3, "2024-01-02", good), _file(4, "2024-01-02", None)], LANDED)
    for day in (first, second, second):
        landed.load_and_quarantine(day, f"{base}/records", f"{base}/quarantine")
    assert sorted(r.file_id for r in spark.read.parquet(f"{base}/records").collect()) == [1, 3]
    assert sorted(r.file_id for r in spark.read.parquet(f"{base}/quarantine").collect()) == [2, 4]


def test_every_body_is_one_object_or_unreadable(spark):
    # Bodies made up for the test, most of them deliberately broken.
    bodies = {
        '{"results": []}': True, ' {"meta": {}, "results": [{"drug_name": "x"}]}\n': True, "{}": True, '{"results": []} x': False,
        '{"results": []}{"results": []}': False, "{'results': []}": False, '{"results": [{"drug_name": "a\nb"}]}': False,
        "[]": False, "": False, '{"results": [': False, '{"results": []}, {"results": []}': False,
    }
    df = spark.createDataFrame([(b,) for b in [*bodies, None]], "body string")
    got = {r.body: r.ok for r in df.select("body", landed.is_readable("body").alias("ok")).collect()}
    assert got == {**bodies, None: False}


def test_existing_table_survives_the_view(spark, sf001):
    spark.sql("CREATE DATABASE IF NOT EXISTS retail_db")
    spark.sql("CREATE TABLE IF NOT EXISTS retail_db.retail_orders AS SELECT 1 AS mine")
    tables.retail_database_views(spark, sf001).collect()
    assert [r.mine for r in spark.table("retail_db.retail_orders").collect()] == [1]


def test_view_follows_appended_orders(spark, sf001):
    base = scratch_path(spark, "orders")
    pending = read_table(spark, sf001, "retail_orders").where("order_status = 'PENDING'").limit(3)
    pending.write.parquet(f"{base}/retail_orders.parquet")
    assert tables.retail_database_views(spark, base).count() == 3
    pending.write.mode("append").parquet(f"{base}/retail_orders.parquet")
    assert spark.table("retail_db.open_orders").count() == 6


def test_long_values_stay_whole(spark):
    base = scratch_path(spark, "long")
    people = ("employee_id long, name string, email string, salary decimal(12,2), department_id long, manager_id long, "
              "bonus decimal(10,2), join_date date")
    rows = [(10**15 + 7, "n" * 40, "a@b.c", None, 12345678, None, None, None), (1, "Ann", None, None, None, None, None, None)]
    spark.createDataFrame(rows, people).write.parquet(f"{base}/employees.parquet")
    lines = {r.employee_id: r.line for r in staff.staff_fixed_width_export(spark, base).collect()}
    assert str(10**15 + 7) in lines[10**15 + 7] and "n" * 40 in lines[10**15 + 7] and "12345678" in lines[10**15 + 7]
    assert len({len(x) for x in lines.values()}) == 1
    one = spark.createDataFrame([("1234567",), ("12",), (None,)], "s string")
    assert [r[0] for r in one.select(strings.pad_left("s", 5)).collect()] == ["1234567", "00012", None]


def test_sample_does_not_depend_on_file_splits(spark, sf01):
    def drawn(size: str) -> list:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        return sorted(map(str, retail.random_order_sample(spark, sf01).collect()))

    try:
        assert drawn("16k") == drawn("128m") != []
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_day_without_export_resolves_nothing(spark, sf001):
    feed, root = read_table(spark, sf001, "shortage_feed"), scratch_path(spark, "silver")
    pipeline.append_silver_day(spark, feed, root, "2024-03-09")
    pipeline.append_silver_day(spark, feed, root, "2024-03-10")
    assert [str(r[0]) for r in pipeline.read_silver(spark, root).select("export_date").distinct().collect()] == ["2024-03-09"]


def test_open_ages_read_the_last_export_only(spark, sf001):
    plan = shortages.open_shortage_age(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(export_date,2024-04-09)" in plan


def test_small_functions(spark):
    row = spark.createDataFrame([("Hello", 8.0, "2024-01-01\n")], "s string, x double, d string").select(
        strings.substring("s", -3, 2), numeric.safe_log("x", 1), numeric.safe_log("x", 2), dates.iso_date("d")).first()
    assert row[0] == "ll" and row[1] is None and abs(row[2] - 3) < 1e-12 and row[3] is None
    money = spark.sql("SELECT CAST(1 AS DECIMAL(10,2)) AS m")
    assert update_where(money, {"m": F.lit("2")}).schema == money.schema


def test_fingerprint_sees_missing_list_elements(spark):
    a, b = (spark.sql(f"SELECT array({x}) AS l") for x in ("'x', NULL", "'x'"))
    assert row_fingerprint(a).first() != row_fingerprint(b).first()


def test_empty_text_survives_text_tables(spark):
    base = scratch_path(spark, "text")
    kinds = "order_id long, order_date timestamp_ntz, customer_id long, order_status string, order_total decimal(10,2)"
    at = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(1, at, 1, "", None), (2, at, 1, None, None)], kinds).write.parquet(f"{base}/retail_orders.parquet")
    db = tables.work_database(spark, "text_check")
    tables.create_text_tables(spark, db)
    spark.read.parquet(f"{base}/retail_orders.parquet").createOrReplaceTempView("text_check_orders")
    spark.sql(f"INSERT INTO {db}.orders SELECT * FROM text_check_orders")
    spark.catalog.dropTempView("text_check_orders")
    assert {r.order_id: r.order_status for r in tables.read_text_orders(spark, db).collect()} == {1: "", 2: None}
