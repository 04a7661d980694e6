"""Cleaning, paging, sampling and relating orders."""

from __future__ import annotations

import math
import os

import pytest

from dayfold.operators.sampling import weighted_sample
from dayfold.plans import orders, retail
from tests.conftest import data_sets
from tests.oracle import assert_same_rows, duckdb_for, rows_of_spark

FOLDERS = pytest.mark.parametrize("folder", data_sets(), ids=os.path.basename)


@FOLDERS
@pytest.mark.parametrize("query,sql", [
    ("clean_retail_orders", orders.CLEAN_RETAIL_ORDERS_SQL), ("products_bought_together", orders.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("order_page", orders.ORDER_PAGE_SQL)], ids=lambda x: x if len(x) < 40 else "")
def test_matches_reference_sql(spark, folder, query, sql):
    assert_same_rows(getattr(orders, query)(spark, folder), duckdb_for(folder), sql)


@FOLDERS
def test_contradictory_orders_are_set_aside(spark, folder):
    rows = retail.orders(spark, folder)
    aside = {r.order_id for r in orders.contradictory_orders(rows).collect()}
    clean = {r.order_id for r in orders.clean_retail_orders(spark, folder).collect()}
    assert not aside & clean and aside | clean == {r.order_id for r in rows.collect()}


def test_pages_make_up_the_whole(spark, sf001):
    rows = retail.orders(spark, sf001)
    index = orders.orders_per_day(rows)
    total = sum(n for _, n in index)
    size = total // 4 + 1
    pages = [r for p in range(1, 6) for r in orders.page_of_orders(rows, index, p, size).collect()]
    assert [r.position for r in pages] == list(range(1, total + 1))
    assert [(r.order_date, r.order_id) for r in pages] == sorted((r.order_date, r.order_id) for r in rows.collect())


def test_a_deep_page_reads_only_its_own_days(spark, sf001, capsys):
    rows = retail.orders(spark, sf001)
    index = orders.orders_per_day(rows)
    middle = len(index) // 2
    before = sum(n for _, n in index[:middle])
    page = orders.page_of_orders(rows, index, before + 1, 1)  # the one row that comes first on that day
    capsys.readouterr()
    page.explain("formatted")
    plan = capsys.readouterr().out
    assert f"GreaterThanOrEqual(order_date,{index[middle][0]}T00:00), LessThan(order_date,{index[middle + 1][0]}T00:00)" in plan
    assert [r.position for r in page.collect()] == [before + 1]


@FOLDERS
def test_value_weighted_sample(spark, folder):
    population = [tuple(r) for r in retail.orders(spark, folder).where("order_total > 0").distinct().collect()]
    total = float(sum(r[-1] for r in population))
    for n in (50, 500, len(population) + 1):
        got = orders.value_weighted_order_sample(spark, folder, n).collect()
        rows = {tuple(r)[:-1] for r in got}
        assert len(got) == len(rows) == min(n, len(population)) and rows <= set(population)
        floors = {r.represented_value for r in got if r.represented_value > float(r.order_total)}
        assert len(floors) == (n < len(population))
        assert abs(sum(r.represented_value for r in got) - total) <= 5 / math.sqrt(n - 1) * total


def test_a_sample_depends_on_rows_and_seed_alone(spark):
    rows = spark.range(3000).selectExpr("id", "CAST(id % 50 + 1 AS double) AS w")
    first = rows_of_spark(weighted_sample(rows, "w", 100, 1, "stands_for"))
    assert first == rows_of_spark(weighted_sample(rows.repartition(7).orderBy("w"), "w", 100, 1, "stands_for"))
    assert first != rows_of_spark(weighted_sample(rows, "w", 100, 2, "stands_for"))
