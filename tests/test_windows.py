"""Distributed whole-table windows against a brute-force ranking, with a hot value and NULLs."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dayfold.operators import windows


def brute_ranks(values, descending=True):
    present = [v for v in values if v is not None]
    order = sorted(set(present), reverse=descending)
    out = []
    for v in values:
        if v is None:
            before = len(present)
            dense_before = len(order)
        else:
            before = sum(1 for x in present if (x > v if descending else x < v))
            dense_before = sum(1 for x in order if (x > v if descending else x < v))
        out.append((before + 1, dense_before + 1))
    return out


def make_rows():
    rng = random.Random(7)
    vals = [Decimal(1000)] * 300 + [Decimal(rng.randint(1, 50) * 100) for _ in range(560)] + [None] * 40
    rng.shuffle(vals)
    return [(i, v) for i, v in enumerate(vals)]


def test_value_ranks_match_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "id int, v decimal(12,2)")
    got = {r["id"]: (r["rank"], r["dense_rank"]) for r in windows.value_ranks(df, "v", num_partitions=5).collect()}
    want = dict(zip([i for i, _ in rows], brute_ranks([v for _, v in rows])))
    assert got == want


def test_running_total_shares_ties(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "id int, v decimal(12,2)")
    out = windows.value_ranks(df, "v", descending=False, nulls_last=False, rank=None, dense_rank=None,
                              running_total="rt", num_partitions=4).collect()
    present = [v for _, v in rows if v is not None]
    for r in out:
        want = None if r["v"] is None else sum(x for x in present if x <= r["v"])
        assert r["rt"] == want


def test_small_example_from_the_notes(spark):
    df = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "id int, v int")
    out = windows.value_ranks(df, "v", descending=False, running_total="rt").orderBy("id").collect()
    assert [r["rt"] for r in out] == [20, 20, 40]
    assert [r["rank"] for r in out] == [1, 1, 3]
    assert [r["dense_rank"] for r in out] == [1, 1, 2]


def test_global_row_number_is_a_permutation_in_order(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "id int, v decimal(12,2)")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    out = windows.global_row_number(df, order, num_partitions=6).collect()
    by_number = sorted(out, key=lambda r: r["row_number"])
    assert [r["row_number"] for r in by_number] == list(range(1, len(rows) + 1))
    expect = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [r["id"] for r in by_number] == [i for i, _ in expect]


def test_no_single_partition_window_over_detail_rows(spark):
    df = spark.range(1000).withColumn("v", (F.col("id") % 7).cast("int"))
    plan = windows.value_ranks(df, "v")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan or plan.count("SinglePartition") <= 1


def test_identical_copies_spread_over_ranges(spark):
    rows = [(1, 5)] * 600 + [(2, 7)] * 10
    df = spark.createDataFrame(rows, "id int, v int")
    out = windows.global_row_number(df, [F.col("v").desc(), F.col("id").asc()], num_partitions=4)
    numbers = sorted(r["row_number"] for r in out.collect())
    assert numbers == list(range(1, 611))
    firsts = sorted((r["row_number"], r["v"]) for r in out.collect())[:10]
    assert all(v == 7 for _, v in firsts)


def test_rows_are_numbered_where_they_lie(spark, monkeypatch):
    """The numbered rows went through one shuffle, by range, and no window."""
    plans = []
    cut = windows.cut_lineage
    monkeypatch.setattr(windows, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    out = windows.global_row_number(spark.range(500), [F.col("id").desc()], num_partitions=4)
    assert {r["id"]: r["row_number"] for r in out.collect()} == {i: 500 - i for i in range(500)}
    assert plans[0].count("Exchange") == plans[0].count("Exchange rangepartitioning") == 1
    assert "Window" not in plans[0]


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("nulls_last", [True, False])
def test_rank_in_every_order(spark, descending, nulls_last):
    vals = [3, 1, None, 3, 2, None, 1, 1]
    df = spark.createDataFrame(list(enumerate(vals)), "id int, v int")
    out = windows.value_ranks(df, "v", descending=descending, nulls_last=nulls_last, num_partitions=3).collect()
    got = {r["id"]: (r["rank"], r["dense_rank"]) for r in out}

    def sort_key(v):
        null_rank = 1 if nulls_last else -1
        if v is None:
            return (null_rank, 0)
        return (0, -v if descending else v)

    keys = [sort_key(v) for v in vals]
    distinct = sorted(set(keys))
    want = {i: (1 + sum(1 for k in keys if k < keys[i]), 1 + sum(1 for k in distinct if k < keys[i]))
            for i in range(len(vals))}
    assert got == want
