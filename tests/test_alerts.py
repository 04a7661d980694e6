"""Arrival reports: the decision for one archive, and reports across restarts of the stream."""

from __future__ import annotations

import datetime as dt

from dayfold.sources.tables import LANDED_FILES_SCHEMA, MANIFEST_SCHEMA
from dayfold.streaming import alerts


def test_what_is_reported_when():
    assert alerts.report(100, 3, 50, []) == ("overdue", 150, 0)
    assert alerts.report(100, None, 50, [(120, 4), (151, 1)]) == ("unknown", 150, 4)
    assert alerts.report(100, 0, 50, [(101, 4)]) == ("complete", 100, 0)
    assert alerts.report(100, 3, 50, [(90, 2), (95, 2), (101, 9)]) == ("complete", 100, 4)
    assert alerts.report(100, 3, 50, [(150, 1), (120, 2), (150, 5), (151, 1)]) == ("complete", 150, 8)
    assert alerts.report(100, 9, 50, [(150, 8), (151, 1)]) == ("overdue", 150, 8)


def test_reports_survive_restarts(spark, tmp_path):
    noon = dt.datetime(2024, 3, 1, 12)
    hour = dt.timedelta(hours=1)

    def arrive(inbox: str, schema, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / inbox))

    def listing(number: int, file: str | None, total: int | None, at: dt.datetime) -> tuple:
        return number, "drug", "shortages", "2024-03-01", file, total, at

    def member(number: int, archive: str, name: str, records: int, at: dt.datetime) -> tuple:
        return number, "shortages", "2024-03-01", archive, name, '{"results": [%s]}' % ", ".join(["{}"] * records), at

    def run() -> dict[int, tuple]:
        folders = [str(tmp_path / name) for name in ("listings", "landed", "reports", "checkpoint")]
        alerts.report_arrivals(spark, *folders, limit_hours=24)
        found = alerts.read_reports(spark, folders[2]).collect()
        assert len({r.listing_id for r in found}) == len(found)
        return {r.listing_id: tuple(r)[1:] for r in found}

    arrive("listings", MANIFEST_SCHEMA, [listing(1, "a", 3, noon), listing(2, "b", 2, noon)])
    arrive("landed", LANDED_FILES_SCHEMA, [member(1, "a", "x", 2, noon + hour), member(2, "a", "x", 2, noon + 2 * hour), member(3, "b", "y", 1, noon)])
    assert run() == {}
    # One record comes late, but no more than allowed; the repeated member doesn't count again.
    arrive("landed", LANDED_FILES_SCHEMA, [member(4, "a", "z", 1, noon + 3 * hour), member(5, "c", "w", 1, noon + 5 * hour)])
    first = {1: ("a", "complete", noon + 3 * hour, 3)}
    assert run() == first == run()
    arrive("listings", MANIFEST_SCHEMA, [listing(3, None, None, noon + 50 * hour)])
    arrive("landed", LANDED_FILES_SCHEMA, [member(6, "b", "v", 5, noon + 25 * hour)])
    assert run() == first | {2: ("b", "overdue", noon + 24 * hour, 1)}
