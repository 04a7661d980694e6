"""Laws of the jobs whose output is not fixed row by row."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dayfold.plans import accounts, landing, maintenance, orders, retail, staff, tables
from dayfold.sources.landed import readable
from tests.conftest import data_sets
from tests.oracle import duckdb_for


def test_random_sample_is_seeded_bounded_and_unchanged_rows(spark, sf01):
    n = retail.orders(spark, sf01).count()
    first = retail.random_order_sample(spark, sf01)
    rows = first.collect()
    assert abs(len(rows) - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1
    assert all(0 <= r["draw"] < 0.1 for r in rows)
    again = retail.random_order_sample(spark, sf01).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again), key=repr)
    originals = retail.orders(spark, sf01)
    assert first.drop("draw").exceptAll(originals).count() == 0


def test_audit_stamps_are_shared_and_sane(spark, sf001):
    before = dt.datetime.now()
    rows = maintenance.audit_stamped_load(spark, sf001).collect()
    after = dt.datetime.now()
    stamps = {(r["loaded_by"], r["database_name"], r["engine_version"], r["loaded_at"]) for r in rows}
    assert len(rows) == 30 and len(stamps) == 1
    user, db, version, at = stamps.pop()
    assert user and db and version
    assert before - dt.timedelta(seconds=5) <= at <= after + dt.timedelta(seconds=5)
    assert all(r["load_date"] == at.date() for r in rows)
    assert all(abs((at - dt.datetime.combine(at.date(), dt.time())) - r["load_time"]) < dt.timedelta(seconds=1)
               for r in rows)


def test_backup_copies_are_identical(spark):
    for folder in data_sets():
        out = maintenance.verified_backup(spark, folder).collect()
        assert len(out) == 10
        assert all(r["identical"] and r["source_rows"] == r["copied_rows"] for r in out)


def test_fingerprint_tells_null_positions_apart(spark):
    a = spark.createDataFrame([("x", None)], "p string, q string")
    b = spark.createDataFrame([(None, "x")], "p string, q string")
    assert maintenance.row_fingerprint(a).first() != maintenance.row_fingerprint(b).first()


def test_staff_evolution_leaves_only_the_renamed_table(spark, sf001):
    out = tables.staff_table_evolution(spark, sf001)
    assert out.columns == ["ID", "Name", "Salary", "JoinDate"]
    db = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("staff_ddl_")][-1]
    names = {t.name for t in spark.catalog.listTables(db)}
    assert names == {"staff_v2"}


def test_text_tables_read_back_equal(spark, sf001):
    items = tables.retail_text_tables(spark, sf001)
    assert items.exceptAll(retail.items(spark, sf001)).count() == 0
    assert retail.items(spark, sf001).exceptAll(items).count() == 0
    db = [t for t in spark.catalog.listDatabases() if t.name.startswith("retail_text_")][-1].name
    orders = tables.read_text_orders(spark, db)
    assert orders.exceptAll(retail.orders(spark, sf001)).count() == 0
    assert retail.orders(spark, sf001).exceptAll(orders).count() == 0


def test_view_follows_the_table(spark, sf001):
    out = tables.retail_database_views(spark, sf001)
    assert spark.catalog.currentDatabase() == "retail_db"
    assert {r["order_status"] for r in out.collect()} <= {"PENDING", "PENDING_PAYMENT"}


def test_saved_lookup_is_repeatable(spark, sf001):
    a = sorted(map(tuple, tables.parameterized_order_lookup(spark, sf001).collect()))
    b = sorted(map(tuple, tables.parameterized_order_lookup(spark, sf001).collect()))
    assert a == b


def test_flatten_keeps_every_record(spark):
    for folder in data_sets():
        flat = landing.landed_json_flatten(spark, folder)
        shortages = landing.landed_shortage_records(spark, folder).count()
        applications = landing.application_records(spark, folder).count()
        assert flat.count() == shortages + applications
        assert "labeling.brand_name" in flat.columns and "drug_name" in flat.columns


def test_unreadable_plus_readable_plus_directories_is_everything(spark):
    for folder in data_sets():
        con = duckdb_for(folder)
        total = con.sql("SELECT count(*) FROM landed_files").fetchall()[0][0]
        dirs = con.sql("SELECT count(*) FROM landed_files WHERE member LIKE '%/'").fetchall()[0][0]
        bad = landing.unreadable_documents(spark, folder).count()
        good = readable(landing.landed_files(spark, folder)).count()
        assert good + bad + dirs == total


def test_transfers_conserve_money_between_known_balances(spark):
    # Made-up accounts and transfers for the test.
    accts = spark.createDataFrame(
        [(1, "a", "100.00", dt.date(2024, 1, 1)), (2, "b", "-5.00", dt.date(2024, 1, 1)),
         (3, "c", None, dt.date(2024, 1, 1))],
        "account_id long, holder_name string, balance string, opened_date date",
    ).withColumn("balance", F.col("balance").cast("decimal(12,2)"))
    ts = dt.datetime(2024, 3, 1)
    trans = spark.createDataFrame(
        [(1, 1, 2, "30.00", ts), (1, 1, 2, "30.00", ts), (2, 2, 1, "10.00", ts), (3, 1, 1, "5.00", ts),
         (4, 1, 9, "5.00", ts), (5, 2, 1, None, ts), (6, 2, 1, "-1.00", ts), (7, 3, 1, "7.00", ts)],
        "transfer_id long, from_account long, to_account long, amount string, requested_at timestamp_ntz",
    ).withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    balances, rejects = accounts.apply_transfers(accts, trans)
    got = {r["account_id"]: r["balance_after"] for r in balances.collect()}
    assert got == {1: Decimal("87.00"), 2: Decimal("15.00"), 3: None}
    assert sorted((r["transfer_id"], r["reason"]) for r in rejects.collect()) == [
        (3, "same_account"), (4, "unknown_to_account"), (5, "missing_amount"), (6, "non_positive_amount")]


def test_quality_rules_are_a_list(spark, sf001):
    rules = dict(retail.QUALITY_RULES)
    rules.pop("order_pk")
    rules["order_total_not_null"] = (("retail_orders",), lambda o: o.agg(
        F.count_if(F.col("order_total").isNull()).alias("violating_rows")))
    out = {r["rule_name"]: r["violating_rows"] for r in retail.quality_report(spark, sf001, rules).collect()}
    assert "order_pk" not in out and "order_total_not_null" in out
    con = duckdb_for(sf001)
    assert out["order_total_not_null"] == con.sql(
        "SELECT count(*) FROM retail_orders WHERE order_total IS NULL").fetchall()[0][0]


def test_paging_arguments_are_checked(spark, sf001):
    with pytest.raises(ValueError):
        orders.order_page(spark, sf001, page=0)
    with pytest.raises(ValueError):
        staff.top_paid_employees(spark, sf001, n=0)
    last = orders.order_page(spark, sf001, page=10**6, size=50)
    assert last.count() == 0
