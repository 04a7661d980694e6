"""Reporting each listed archive once while its files keep arriving: complete, or overdue.

Listings and landed files are read as streams.  What is known of an archive is
its state: the listings not reported yet, and the records of every member.  A
timer goes off once nothing earlier can arrive any more, which is when the
watermark has passed the moment in question.  So a report is final, and files
that come up to ``lateness`` behind others still count at their own time.

Progress and state live in the checkpoint and results in a file sink, so a
restart repeats no report and misses none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from dayfold.sources.landed import files, is_readable, record_count
from dayfold.sources.tables import LANDED_FILES_SCHEMA, MANIFEST_SCHEMA

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Moments are microseconds since 1970.
REPORT = "listing_id long, file string, state string, reported_at long, records long"


class Report(NamedTuple):
    state: str
    reported_at: int
    records: int


def report(listed_at: int, total: int | None, limit: int, landed: list[tuple[int, int]]) -> Report:
    """What is to be said of a listing, given the moments and numbers of records that landed."""
    deadline, records = listed_at + limit, 0
    moments = sorted([(listed_at, 0), *((max(at, listed_at), n) for at, n in landed)])
    for at, together in groupby(moments, key=itemgetter(0)):
        if at > deadline:
            break
        records += sum(n for _, n in together)
        if total is not None and records >= total:
            return Report("complete", at, records)
    return Report("unknown" if total is None else "overdue", deadline, records)


class ArrivalReports(StatefulProcessor):
    """Keeps the open listings and the landed members of one archive."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getMapState("open", "listing_id long", "listed_at long, total long")
        self.members = handle.getMapState("members", "member string", "at long, file_id long, records long")

    def _reports(self) -> dict[int, Report]:
        landed = [(at, n) for _, (at, _, n) in self.members.iterator()]
        return {key[0]: report(at, total, self.limit, landed) for key, (at, total) in list(self.open.iterator())}

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for r in batch.itertuples(index=False):
                if pd.notna(r.listing_id):
                    self.open.updateValue((int(r.listing_id),), (int(r.moment), None if pd.isna(r.total) else int(r.total)))
                elif pd.notna(r.file_id):
                    new = (int(r.moment), int(r.file_id), int(r.records))
                    known = self.members.getValue((r.member,)) if self.members.containsKey((r.member,)) else None
                    if known is None or new[:2] < tuple(known)[:2]:
                        self.members.updateValue((r.member,), new)
        if key[0] is not None:
            for found in self._reports().values():
                self.handle.registerTimer(math.ceil(found.reported_at / 1000))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = expiredTimerInfo.getExpiryTimeInMs()
        done = [(listing, key[0], *found) for listing, found in self._reports().items() if math.ceil(found.reported_at / 1000) <= now]
        for listing, *_ in done:
            self.open.removeKey((listing,))
        if done:
            yield pd.DataFrame(done, columns=["listing_id", "file", "state", "reported_at", "records"])

    def close(self) -> None:
        pass


def _moment(column: str) -> tuple:
    at = F.col(column).cast("timestamp")
    return at.alias("event_time"), F.unix_micros(at).alias("moment")


def report_arrivals(spark: SparkSession, listings: str, landed: str, reports: str, checkpoint: str, limit_hours: float = 24,
                    lateness: str = "1 hour") -> None:
    """Report the archives that are due among those in the folder ``listings``; returns when both inboxes are drained.

    An archive is complete once ``total_records`` records have landed in its
    readable members, each counted at its first landing.  After
    ``limit_hours`` it is overdue, or unknown if no total was given.  Reports
    wait until something later than their moment has arrived; a listing
    without ``file`` serves to tell the time when nothing else comes.
    Sessions need a time zone without daylight saving, such as UTC.
    """
    listed = spark.readStream.schema(MANIFEST_SCHEMA).parquet(listings).select(
        "file", "listing_id", F.col("total_records").alias("total"), F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("long").alias("records"), *_moment("listed_at"))
    members = files(spark.readStream.schema(LANDED_FILES_SCHEMA).parquet(landed)).where(is_readable("body")).select(
        F.col("archive").alias("file"), F.lit(None).cast("long").alias("listing_id"), F.lit(None).cast("long").alias("total"),
        "member", "file_id", record_count("body").cast("long").alias("records"), *_moment("landed_at"))
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # the only store with timers
    try:
        query = (
            listed.unionByName(members).withWatermark("event_time", lateness).groupBy("file")
            .transformWithStateInPandas(ArrivalReports(int(limit_hours * 3_600_000_000)), REPORT, "Append", "EventTime")
            .writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(reports)
        )
        query.awaitTermination()
    finally:
        spark.conf.set(_PROVIDER, before)


def read_reports(spark: SparkSession, reports: str) -> DataFrame:
    """The reports made so far."""
    return spark.read.schema(REPORT).parquet(reports).withColumn("reported_at", F.timestamp_micros("reported_at").cast("timestamp_ntz"))
