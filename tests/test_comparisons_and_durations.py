"""Comparisons with all or any value of a subquery, durations and Sunday-first weeks."""

from __future__ import annotations

import operator

import pytest
from pyspark.sql import functions as F

from dayfold.functions import dates
from dayfold.operators import relational

XS = [None, 1, 2, 3]
CASES = [
    ("greater_than", operator.gt, ["all", "any"]), ("less_than", operator.lt, ["all", "any"]),
    ("at_least", operator.ge, ["all", "any"]), ("at_most", operator.le, ["all", "any"]),
    ("equal_to", operator.eq, ["all"]), ("different_from", operator.ne, ["any"]),
]


def expected(x, values, compare, kind):
    found = [None if x is None or v is None else compare(x, v) for v in values]
    decisive = kind == "any"
    if decisive in found:
        return decisive
    return None if None in found else not decisive


@pytest.mark.parametrize("values", [[], [None], [2], [2, 2], [1, 3], [2, None], [1, 3, None]])
def test_quantified_comparisons(spark, values):
    rows = spark.createDataFrame([(x,) for x in XS], "x int")
    joined = relational.with_summary(rows, spark.createDataFrame([(v,) for v in values], "v int"), "v")
    wanted = {f"{name}_{kind}": (compare, kind) for name, compare, kinds in CASES for kind in kinds}
    for row in joined.select("x", *[getattr(relational, n)(F.col("x")).alias(n) for n in wanted]).collect():
        for name, (compare, kind) in wanted.items():
            assert row[name] == expected(row["x"], values, compare, kind), (name, row["x"], values)


def test_parts_of_durations(spark):
    rows = spark.createDataFrame([(93784,), (-93784,), (59,), (None,)], "n int").select(dates.sec_to_time("n").alias("d"))
    parts = [dates.duration_hour("d"), dates.duration_minute("d"), dates.duration_second("d"), dates.duration_text("d")]
    assert [tuple(r) for r in rows.select(*parts).collect()][:3] == [
        (26, 3, 4, "26:03:04"), (26, 3, 4, "-26:03:04"), (0, 0, 59, "00:00:59")]


def test_sunday_first_yearweek(spark):
    days = ["1987-01-01", "2023-01-01", "2023-01-07", "2023-01-08", "2024-12-31"]
    rows = spark.createDataFrame([(d,) for d in days], "d string").select(dates.sunday_yearweek(F.to_date("d")))
    assert [r[0] for r in rows.collect()] == [198652, 202301, 202301, 202302, 202452]
