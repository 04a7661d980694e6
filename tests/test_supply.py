"""Supply reports against reference SQL and brute force."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from dayfold.operators.matching import best_pairs_first
from dayfold.operators.spelling import close_pairs
from dayfold.plans import shortages, supply
from dayfold.sources.summaries import SpanSummaries
from tests.conftest import data_sets
from tests.oracle import assert_same_rows, duckdb_for

FOLDERS = pytest.mark.parametrize("folder", data_sets(), ids=os.path.basename)


@FOLDERS
@pytest.mark.parametrize("query", ["drug_supply_gaps", "name_typo_pairs", "drugs_short_by_span"])
def test_matches_reference_sql(spark, folder, query):
    assert_same_rows(getattr(supply, query)(spark, folder), duckdb_for(folder), getattr(supply, f"{query.upper()}_SQL"))


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


@FOLDERS
def test_renamed_shortages(spark, folder):
    silver = [r for r in shortages.silver(spark, folder).collect() if r.first_reported_date and r.change_type in ("resolved", "new")]

    def parts(r) -> list[str | None]:
        names = [None if v is None else v.strip(" ").lower() for v in (r.drug_name, r.manufacturer_name, r.ndc)]
        return [*names[:2], names[2] and names[2].replace("-", "")]

    possible = []
    by_day = {}
    for r in silver:
        by_day.setdefault((r.export_date, r.first_reported_date), ([], []))[r.change_type == "new"].append((r.shortage_id, parts(r)))
    for (day, _), (old, new) in by_day.items():
        for a, x in old:
            for b, y in new:
                if sum(p is not None and p == q for p, q in zip(x, y, strict=True)) >= 2:
                    changed = tuple(n for n, p, q in zip(supply.NAME_PARTS, x, y, strict=True) if p != q)
                    possible.append((day, sum(distance(p or "", q or "") for p, q in zip(x, y, strict=True)), a, b, changed))
    want, used = set(), set()
    for day, d, a, b, changed in sorted(possible):
        if not used & {(day, "old", a), (day, "new", b)}:
            used |= {(day, "old", a), (day, "new", b)}
            want.add((day, a, b, changed, d))
    assert {(r.export_date, r.old_shortage_id, r.new_shortage_id, tuple(r.changed), r.distance) for r in supply.renamed_shortages(spark, folder).collect()} == want


def test_best_pairs_first_on_dense_pairs(spark):
    rng = random.Random(4)
    pairs = [(a, b, rng.randrange(6)) for a in range(25) for b in range(20) if rng.random() < 0.4]
    want, rows, columns = set(), set(), set()
    for d, a, b in sorted((d, a, b) for a, b, d in pairs):
        if a not in rows and b not in columns:
            rows.add(a)
            columns.add(b)
            want.add((a, b, d))
    frame = spark.createDataFrame(pairs, "a int, b int, d int")
    assert {tuple(r) for r in best_pairs_first(frame, ["a"], ["b"], ["d", "a", "b"]).collect()} == want
    assert best_pairs_first(frame.limit(0), ["a"], ["b"], ["d", "a", "b"]).count() == 0


def test_close_pairs_lose_none(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("abé", k=rng.randrange(0, 7))) for _ in range(150)}
    names |= {"acetaminophen", "acetaminofen", "acetominofen", "cetaminophenn", "acetaminophen x"}
    rows = [(n, g) for n in names for g in (1, 2) if g == 1 or rng.random() < 0.3]
    got = {(r.g, r.a, r.b, r.errors) for r in close_pairs(spark.createDataFrame(rows, "name string, g int"), "name", ["g"]).collect()}
    assert got == {(g, a, b, distance(a, b)) for a, g in rows for b, h in rows if g == h and a < b and distance(a, b) <= 2}


def test_remainders_of_names_are_never_broadcast(spark):
    names = spark.createDataFrame([("acetaminophen", 1), ("acetaminofen", 1)], "name string, g int")
    plan = close_pairs(names, "name", ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_new_day_leaves_other_summaries(spark, tmp_path):
    rows = [(dt.date(2024, 3, d), f"drug {n}", None if n == 3 else n) for d in (1, 2, 4) for n in range(d, 6)] + [(dt.date(2024, 3, 3), None, 1)]
    feed = spark.createDataFrame(rows, "day date, name string, code int")
    summaries = SpanSummaries(spark, str(tmp_path), "day", {"names": ["name"], "codes": ["name", "code"]})
    summaries.add(feed.where("day <> '2024-03-02'"))

    def stored() -> dict[str, int]:
        return {str(p): p.stat().st_mtime_ns for p in tmp_path.glob("days/day=*/*.parquet")}

    before = stored()
    summaries.add(feed.where("day = '2024-03-02'"))
    assert before.items() <= stored().items() and len(stored()) > len(before)
    want = {(a, b, len({r[0] for r in rows if a <= r[0] <= b}), len({r[1] for r in rows if a <= r[0] <= b and r[1]}),
             len({r[1:] for r in rows if a <= r[0] <= b and None not in r})) for a, *_ in rows for b, *_ in rows if a <= b}
    assert {tuple(r) for r in summaries.every_span().collect()} == want


@FOLDERS
def test_duration_curve(spark, folder):
    rows = [tuple(r) for r in shortages.shortage_episodes(spark, folder).select("episode_start", "episode_end", "exports").collect()]
    days = [r[0] for r in duckdb_for(folder).sql("SELECT DISTINCT CAST(export_date AS DATE) FROM shortage_feed").fetchall()]
    rows, share, want = [r for r in rows if r[0] > min(days)], 1.0, []
    for length in sorted({n for *_, n in rows}):
        ended = sum(n == length and end < max(days) for _, end, n in rows)
        at_risk = sum(n >= length for *_, n in rows)
        if ended:
            share *= 1 - ended / at_risk
            want.append((length, ended, at_risk, pytest.approx(share)))
    assert sorted(tuple(r) for r in supply.shortage_duration_curve(spark, folder).collect()) == want
