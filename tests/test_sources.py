"""File sources: zip archives, manifest documents and envelope files, on made-up inputs."""

from __future__ import annotations

import json
import os
import tempfile
import zipfile

import pyarrow.parquet as pq
import pytest

from dayfold.sources import archives, landed
from dayfold.sources.sinks import read_parquet_or_none, write_partitions


def test_archive_members_one_row_per_member(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    # Made-up archive for the test: two JSON members, one directory, one text note.
    with zipfile.ZipFile(os.path.join(folder, "a.json.zip"), "w") as zf:
        zf.writestr("part-1/", "")
        zf.writestr("part-1/one.json", json.dumps({"results": [{"drug_name": "X"}]}))
        zf.writestr("two.json", "{\n  \"results\": []\n}")
        zf.writestr("README.txt", "notes")
    rows = archives.archive_members(spark, folder).collect()
    by_member = {r["member"]: r for r in rows}
    assert set(by_member) == {"part-1/", "part-1/one.json", "two.json", "README.txt"}
    assert by_member["part-1/"]["body"] is None
    assert by_member["README.txt"]["body"] == "notes"
    files = landed.files(archives.archive_members(spark, folder).withColumnRenamed("archive", "a"))
    assert files.count() == 3


def test_manifest_document_flattens_to_archives(spark):
    folder = tempfile.mkdtemp(prefix="manifest-")
    # Made-up manifest for the test.
    doc = {"results": {"drug": {
        "shortages": {"export_date": "2024-03-01", "total_records": 5,
                      "partitions": [{"file": "https://example.invalid/s1.zip"}, {"file": "https://example.invalid/s2.zip"}]},
        "applications": {"export_date": "2024-03-02", "partitions": [{"file": "https://example.invalid/a1.zip"}]},
    }}}
    with open(os.path.join(folder, "manifest.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    rows = sorted(tuple(r) for r in archives.read_manifest(spark, folder).collect())
    assert rows == [
        ("drug", "applications", "2024-03-02", None, "https://example.invalid/a1.zip"),
        ("drug", "shortages", "2024-03-01", 5, "https://example.invalid/s1.zip"),
        ("drug", "shortages", "2024-03-01", 5, "https://example.invalid/s2.zip"),
    ]


def test_envelope_files_skip_and_report_unreadable(spark):
    folder = tempfile.mkdtemp(prefix="envelopes-")
    os.makedirs(os.path.join(folder, "shortages", "export_date=2024-03-01"))
    base = os.path.join(folder, "shortages", "export_date=2024-03-01")
    # Made-up envelopes for the test: an indented one, a compact one and a truncated one.
    with open(os.path.join(base, "a.json"), "w") as fh:
        json.dump({"meta": {}, "results": [{"drug_name": "A"}, {"drug_name": "B", "ndc": "1-2-3"}]}, fh, indent=2)
    with open(os.path.join(base, "b.json"), "w") as fh:
        fh.write(json.dumps({"results": [{"status": "Active"}]}))
    with open(os.path.join(base, "c.json"), "w") as fh:
        fh.write('{"results": [{"drug_name": "C"')
    with open(os.path.join(base, "notes.txt"), "w") as fh:
        fh.write("not an envelope")
    records, bad = landed.read_envelope_files(spark, folder, landed.SHORTAGE_RECORD)
    got = sorted((r["record"]["drug_name"] or "", r["record_index"]) for r in records.collect())
    assert got == [("", 0), ("A", 0), ("B", 1)]
    assert [os.path.basename(r["file_path"]) for r in bad.collect()] == ["c.json"]


def test_only_absence_reads_as_nothing(spark):
    folder = tempfile.mkdtemp(prefix="absent-")
    assert read_parquet_or_none(spark, os.path.join(folder, "missing")) is None
    broken = os.path.join(folder, "broken")
    os.makedirs(broken)
    # Made-up corrupt file for the test: not Parquet at all.
    with open(os.path.join(broken, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception):
        read_parquet_or_none(spark, broken).collect()
