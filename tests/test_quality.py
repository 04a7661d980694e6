"""Constraint checks on small hand-built tables, NULL and repeat rules included."""

from __future__ import annotations

from pyspark.sql import functions as F

from dayfold.operators import quality


def test_primary_key_reports_null_and_repeated_keys(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")], "id long, v string"
    )
    got = {r["id"]: (r["occurrences"], r["identical_copies"]) for r in quality.check_primary_key(df, "id").collect()}
    assert got == {1: (2, True), 2: (2, False), None: (1, True)}


def test_unique_exempts_nulls(spark):
    df = spark.createDataFrame([(1, "x@a"), (2, "x@a"), (2, "x@a"), (3, None), (4, None), (5, "X@a")],
                               "id long, email string")
    got = {r["email"]: (r["rows"], r["ids"]) for r in quality.check_unique(df, "email", "id").collect()}
    assert got == {"x@a": (3, 2)}


def test_not_null_one_row_per_missing_column(spark):
    df = spark.createDataFrame([(1, None, None), (2, "n", 5), (2, "", None)], "id long, name string, s int")
    got = sorted((r["id"], r["column_name"]) for r in quality.check_not_null(df, "id", ["name", "s"]).collect())
    assert got == [(1, "name"), (1, "s"), (2, "s")]


def test_foreign_key_ignores_null_children(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99), (3, 99)], "id long, fk long")
    parent = spark.createDataFrame([(10,), (10,), (20,)], "pk long")
    got = sorted(r["id"] for r in quality.check_foreign_key(child, "fk", parent, "pk").collect())
    assert got == [3, 3]


def test_condition_lets_null_pass(spark):
    df = spark.createDataFrame([(1, 5), (2, 0), (3, None), (4, -1)], "id long, q int")
    got = sorted(r["id"] for r in quality.check_condition(df, F.col("q") > 0).collect())
    assert got == [2, 4]


def test_rule_counts_in_one_pass(spark):
    df = spark.createDataFrame([(1, 5, None), (2, 0, "x"), (3, None, None)], "id long, q int, n string")
    got = {r["rule_name"]: r["violating_rows"] for r in quality.count_violations(
        df, {"q_positive": F.col("q") > 0, "n_present": F.col("n").isNotNull()}).collect()}
    assert got == {"q_positive": 1, "n_present": 2}


def test_repeated_key_rows_count_every_copy(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "k long")
    assert quality.repeated_key_rows(df, "k").first()["violating_rows"] == 4
    assert quality.repeated_key_rows(df, "k", null_violates=False).first()["violating_rows"] == 3
