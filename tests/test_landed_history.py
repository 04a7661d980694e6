"""Listings in force, and backups that copy only what changed."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from dayfold.operators.asof import latest_before
from dayfold.plans import landing, maintenance
from dayfold.sources import bronze
from tests.conftest import data_sets
from tests.oracle import assert_same_rows, duckdb_for

FOLDERS = pytest.mark.parametrize("folder", data_sets(), ids=os.path.basename)


@FOLDERS
def test_superseded_landings(spark, folder):
    assert_same_rows(landing.superseded_landings(spark, folder), duckdb_for(folder), landing.SUPERSEDED_LANDINGS_SQL)


@FOLDERS
def test_incremental_backup(spark, folder):
    assert_same_rows(maintenance.incremental_backup(spark, folder), duckdb_for(folder), maintenance.INCREMENTAL_BACKUP_SQL)


def test_latest_event_in_groups_of_any_size(spark):
    rng = random.Random(7)
    groups = ["hot"] * 20 + ["a", "b", None]
    rows = [(i, rng.choice(groups), rng.choice([None, *range(40)]), "own") for i in range(600)] + [(1000 + i, "hot", 7, "own") for i in range(200)]
    events = [(rng.choice([*groups, "c"]), rng.choice([None, *range(0, 40, 3)]), i, f"e{i}") for i in range(60)]
    found = latest_before(spark.createDataFrame(rows, "id int, g string, t int, name string"),
                          spark.createDataFrame(events, "g string, t int, n int, found string"), "g", "t", "t", "n", ["found"], num_partitions=6)

    def latest(g, t):
        seen = [(at, n, name) for group, at, n, name in events if None not in (g, t, at) and group == g and at <= t]
        return max(seen)[2] if seen else None

    assert Counter(map(tuple, found.collect())) == Counter((*r, latest(r[1], r[2])) for r in rows)


def test_a_backup_leaves_equal_partitions_alone(spark, tmp_path):
    day = dt.date(2024, 3, 1)
    rows = [("x", f"m{i}", None if i == 1 else "text", "shortages", day + dt.timedelta(days=i % 3)) for i in range(9)]

    def back_up(rows: list[tuple]) -> dict:
        store = spark.createDataFrame(rows, bronze.BRONZE_SCHEMA)
        found = maintenance.back_up_partitions(spark, store, str(tmp_path / "backup"), bronze.BRONZE_SCHEMA).collect()
        assert all(r.identical for r in found)
        return {r.export_date.day: (r.state, r.members, r.copied_members) for r in found}

    def files() -> dict:
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "backup").glob("*/*/*.parquet")}

    assert back_up(rows) == {d: ("new", 3, 3) for d in (1, 2, 3)}
    before = files()
    changed = [*rows[:-1], ("x", "m8", "another text", *rows[-1][3:]), ("x", "m9", None, "shortages", day + dt.timedelta(days=9))]
    assert back_up(changed) == {1: ("unchanged", 3, 0), 2: ("unchanged", 3, 0), 3: ("changed", 3, 3), 10: ("new", 1, 1)}
    assert {p for p in before if "03-03" not in str(p)} <= {p for p, t in files().items() if before.get(p) == t}
    assert {s for s, *_ in back_up(changed).values()} == {"unchanged"}
