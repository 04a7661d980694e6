"""Packed archives, from their members to the star."""

from __future__ import annotations

import io
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dayfold.functions.dates import duration_text
from dayfold.operators.hierarchy import all_pairs_below
from dayfold.operators.windows import grouped_prefix_sums
from dayfold.plans import exports, pipeline
from dayfold.plans.landing import bronze_shortage_feed
from dayfold.session import scratch_path
from dayfold.sources import bronze, landed
from dayfold.sources.archives import unpack_archives
from dayfold.sources.tables import read_table
from tests.conftest import data_sets


def zipped(*members: tuple[str, bytes]) -> bytes:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, body in members:
            archive.writestr(name, body)
    return data.getvalue()


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_damaged_archives_are_reported_and_the_others_load(spark):
    # Made-up archives for the test, some deliberately damaged.
    good = zipped(("a/", b""), ("a/É 1.json", "{\r\n\"é\": 1}".encode()), ("empty", b""), ("twice", b"old"), ("twice", b"new"))
    flipped = bytearray(zipped(("x", b"some text that is long enough to be damaged"), ("y", b"fine")))
    flipped[40] ^= 0xFF
    given = [(1, good), (2, good[:-30]), (3, b"<html>error</html>"), (4, None), (5, zipped()), (6, bytes(flipped)), (7, b"")]
    got = unpack_archives(spark.createDataFrame(given, "archive_id long, content binary")).collect()
    assert {r["archive_id"] for r in got if r["member"] is None} == {2, 3, 4, 6, 7}
    assert sorted(tuple(r) for r in got if r["member"] is not None) == [
        (1, "a/", None, None), (1, "a/É 1.json", "{\r\n\"é\": 1}", 11), (1, "empty", "", 0), (1, "twice", "new", 3)]


@pytest.mark.parametrize("folder", data_sets(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_members_equal_those_read_one_archive_at_a_time(spark, folder):
    want = Counter()
    for row in read_table(spark, folder, "export_archives").collect():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"] or b""))
            bodies = {n: None if n.endswith("/") else archive.read(n) for n in archive.namelist()}
        except zipfile.BadZipFile:
            continue
        want.update((row["archive_id"], n, None if b is None else b.decode(), None if b is None else len(b)) for n, b in bodies.items())
    got = exports.landed_archive_members(spark, folder).select("archive_id", "member", "body", "size_bytes").collect()
    assert want and Counter(tuple(r) for r in got) == want


def test_archived_exports_give_the_same_star_day_by_day(spark, sf001):
    fact = exports.archived_exports_to_star(spark, sf001)
    members = exports.unpacked_exports(spark, sf001, scratch_path(spark, "test")).where("dataset = 'shortages'")
    feed = bronze_shortage_feed(bronze.latest_copies(landed.files(members), "archive_id")).cache()
    base = scratch_path(spark, "test")
    for (day,) in feed.select("export_date").distinct().orderBy("export_date").collect():
        pipeline.append_silver_day(spark, feed, f"{base}/silver", day)
    silver = pipeline.read_silver(spark, f"{base}/silver")
    paths = pipeline.publish_gold(spark, silver, f"{base}/gold")
    rows = Counter(tuple(r) for r in fact.collect())
    assert rows and rows == Counter(tuple(r) for r in pipeline.read_fact(spark, paths["fact_shortages"]).collect())
    assert sum(rows.values()) + spark.read.parquet(paths["fact_rejects"]).count() == silver.count()


def test_sums_within_a_group_that_fills_several_partitions(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 2 == 0, F.col("id") % 5).alias("g"), "id")
    got = grouped_prefix_sums(rows, ["g"], [F.col("id").asc()], {"n": F.lit(1), "total": "id"}, 6).collect()
    seen: dict = {}
    for r in sorted(got, key=lambda r: r["id"]):
        n, total = seen.get(r["g"], (0, 0))
        seen[r["g"]] = n + 1, total + r["id"]
        assert (r["n"], r["total"]) == seen[r["g"]]
    assert len(got) == 3000


def test_reports_over_a_long_line_and_a_loop(spark):
    steps = [(i + 1, i) for i in range(40)] + [(101, 102), (102, 103), (103, 101)]
    got = {(r["below"], r["above"]): r["levels"] for r in all_pairs_below(spark.createDataFrame(steps, "below long, above long")).collect()}
    line = {(b, a): b - a for a in range(41) for b in range(a + 1, 41)}
    loop = {(101, 102): 1, (102, 103): 1, (103, 101): 1, (101, 103): 2, (102, 101): 2, (103, 102): 2}
    assert got == line | loop


def test_short_negative_durations_keep_their_sign(spark):
    row = spark.sql("SELECT INTERVAL '-0.5' SECOND AS a, INTERVAL '2 00:05:07.9' DAY TO SECOND AS b, -INTERVAL '7.9' SECOND AS c")
    assert tuple(row.select(*[duration_text(c) for c in "abc"]).first()) == ("-00:00:00", "48:05:07", "-00:00:07")
