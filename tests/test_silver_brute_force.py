"""Silver change detection against a plain-Python implementation on random feeds.

The feeds are made up for the test: few drugs, manufacturers and ndcs so keys
repeat within an export, NULL parts, case variants, date texts in several
layouts, and calendar gaps between exports.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re

import pytest

from dayfold.operators import changes
from dayfold.sources.tables import FEED_SCHEMA

DATES = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-05", "2024-01-06", "2024-01-08"]


def random_feed(seed: int, n: int = 90):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append((
            rng.choice(DATES),
            "f.json",
            rng.choice(["Aspirin", "ASPIRIN", "Ibuprofen", None]),
            rng.choice(["1-2-3", "123", None]),
            rng.choice(["Acme", "ACME", "Beta Labs", None]),
            rng.choice(["Active", "Resolved", "active", None, "Discontinued"]),
            rng.choice(["r1", "r2", None]),
            rng.choice([["t1"], ["t2", "t1"], [], None]),
            rng.choice(["2023-01-05", "2023-02-01", "01/05/2023", "TBD", "", None, "2023-02-30"]),
            rng.choice(["2024-06-01", None]),
            rng.choice(["2024-02-01", None]),
            dt.datetime(2024, 1, 1),
        ))
    return rows


def parse(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def key(drug, maker, ndc):
    raw = "_".join("None" if x is None else x for x in (drug, maker, ndc)).lower()
    return hashlib.md5(raw.encode("utf-8")).hexdigest()


def rank(v):
    return (0,) if v is None else (1, tuple(v) if isinstance(v, list) else v)


def brute_silver(rows):
    snap = {}
    for (e, _, drug, ndc, maker, status, reason, treat, first, est, act, _) in rows:
        rec = {
            "drug_name": drug, "ndc": ndc, "manufacturer_name": maker, "status": status,
            "shortage_reason": reason, "related_treatments": treat, "first_reported_date": parse(first),
            "estimated_resolution_date": parse(est), "actual_resolution_date": parse(act),
        }
        order = tuple(rank(rec[c]) for c in changes.DEDUP_ORDER)
        k = (dt.date.fromisoformat(e), key(drug, maker, ndc))
        if k not in snap or order > snap[k][0]:
            snap[k] = (order, rec)
    by_day: dict = {}
    for (d, sid), (_, rec) in snap.items():
        by_day.setdefault(d, {})[sid] = rec
    out = set()
    for d, today in by_day.items():
        before = by_day.get(d - dt.timedelta(days=1), {})
        for sid, rec in today.items():
            if sid not in before:
                kind = "new"
            elif rec["status"] != before[sid]["status"]:
                kind = "updated"
            else:
                kind = "unchanged"
            out.add((d, sid, rec["status"], rec["manufacturer_name"], kind))
        for sid, rec in before.items():
            if sid not in today:
                out.add((d, sid, rec["status"], rec["manufacturer_name"], "resolved"))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_silver_matches_brute_force(spark, seed):
    rows = random_feed(seed)
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    collected = changes.silver_from_feed(feed).collect()
    got = {
        (r["export_date"], r["shortage_id"], r["status"], r["manufacturer_name"], r["change_type"])
        for r in collected
    }
    assert len(got) == len(collected)
    assert got == brute_silver(rows)
