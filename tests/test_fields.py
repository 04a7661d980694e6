"""The inventory of JSON fields against walking through the parsed documents."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from dayfold.plans import landing
from dayfold.sources import fields
from dayfold.sources.tables import read_table
from tests.conftest import data_sets

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def inventory(documents: dict[int, object]) -> dict[tuple[str, str], tuple[int, int]]:
    found = defaultdict(list)

    def walk(key: int, path: str, value: object) -> None:
        inside = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [
            (f"{path}[]", v) for v in value] if isinstance(value, list) else []
        for where, v in inside:
            found[where, KINDS.get(type(v), "number")].append(key)
            walk(key, where, v)

    for key, document in documents.items():
        walk(key, "", document)
    return {k: (len(v), len(set(v))) for k, v in found.items()}


# Made-up documents.
BODIES = ['{"a": [1, null, {"b": "x"}]}', '{"a": {"B ": true, "b.c": 1.5}, "": "", "é": 12345678901234567890123456789012345678901234}', "{}",
          '{"deep": ' + '[{"x": ' * 15 + "1" + "}]" * 15 + ', "a": [[], [[2, "2"]], {}]}', '{"a": "1", "z": false}']
UNREADABLE = ['{"a": 1', "[1]", "text", '{"a": 1} {"b": 2}', None]


def test_every_field_is_found(spark):
    rows = [(i, f"m{i}", b) for i, b in enumerate(BODIES + UNREADABLE)] + [(99, "folder/", '{"no": 1}')]
    documents = fields.parse_documents(spark.createDataFrame(rows, "file_id long, member string, body string"))
    got = {(r.path, r.type): (r["values"], r.documents) for r in fields.field_counts(documents, "file_id").collect()}
    assert got == inventory({i: json.loads(b) for i, b in enumerate(BODIES)})
    assert {r.file_id for r in documents.where("document IS NULL").collect()} == {i + len(BODIES) for i in range(len(UNREADABLE))}


def test_a_repeated_key_counts_once(spark):
    documents = fields.parse_documents(spark.createDataFrame([(1, "m", '{"a": 1, "a": 2}')], "file_id long, member string, body string"))
    assert [tuple(r) for r in fields.field_counts(documents, "file_id").collect()] == [("a", "number", 1, 1)]


def test_files_at_any_depth(spark, tmp_path):
    for i, body in enumerate(b for b in BODIES + UNREADABLE if b):
        folder = tmp_path.joinpath(*"abcdefgh"[:i])
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{i}.json").write_text(body)
    found, unread = fields.file_fields(spark, str(tmp_path))
    assert {(r.path, r.type): (r["values"], r.documents) for r in found.collect()} == inventory({i: json.loads(b) for i, b in enumerate(BODIES)})
    assert {r.file_path[-6:] for r in unread.collect()} == {f"{i}.json" for i in range(5, 9)}


def test_unusual_texts_are_counted(spark):
    # Made-up documents: a byte that isn't UTF-8, half a character in a name, a number beyond a double, 900 levels.
    bodies = [b'{"a": "\xe9", "\xe9": 1}', b'{"\\ud800": null}', b'{"a": 1e999}', b'{"a": ' + b"[" * 900 + b"]" * 900 + b"}"]
    rows = spark.createDataFrame([(None, "m", b) for b in bodies], "file_id long, member string, body binary")
    documents = fields.parse_documents(rows.withColumn("body", rows.body.cast("string")))
    want = {("a", "string"): (1, 1), ("\ufffd", "number"): (1, 1), ("?", "null"): (1, 1), ("a", "number"): (1, 1)}
    want |= {("a" + "[]" * i, "array"): (1, 1) for i in range(900)}
    for key in ("file_id", None):
        got = fields.field_counts(documents, key).collect()
        assert {(r.path, r.type): (r["values"], r.documents) for r in got} == want


def test_only_totals_of_files_are_shuffled(spark, tmp_path):
    # Made-up documents.
    for i in range(20):
        (tmp_path / f"{i}.json").write_text(json.dumps({"rows": [{"n": n, "t": "x"} for n in range(500)]}))
    found, _ = fields.file_fields(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(path") == plan.count("Exchange") == 1 and "ExistingRDD" not in plan
    assert {(r.path, r.type, r["values"], r.documents) for r in found.collect()} == {
        ("rows", "array", 20, 20), ("rows[]", "object", 10000, 20), ("rows[].n", "number", 10000, 20), ("rows[].t", "string", 10000, 20)}


def test_small_files_share_tasks(spark, tmp_path):
    for i in range(60):  # made-up documents
        (tmp_path / f"{i}.json").write_text('{"n": 1}' if i % 2 else "{")
    cost, most = "spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes"
    before = {name: spark.conf.get(name) for name in (cost, most)}
    try:
        spark.conf.set(most, spark.conf.get(cost))  # so that each file is a partition
        found, unread = fields.file_fields(spark, str(tmp_path))
        assert unread.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert [tuple(r) for r in found.collect()] == [("n", "number", 30, 30)] and unread.count() == 30
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("folder", data_sets(), ids=os.path.basename)
def test_landed_documents(spark, folder):
    unread = {r.file_id for r in landing.unreadable_documents(spark, folder).collect()}
    rows = [r for r in read_table(spark, folder, "landed_files").collect() if not r.member.endswith("/") and r.file_id not in unread]
    want = {(d, *k): v for d in {r.dataset for r in rows}
            for k, v in inventory({r.file_id: json.loads(r.body) for r in rows if r.dataset == d}).items()}
    got = landing.landed_field_inventory(spark, folder)
    assert got.columns == ["dataset", "path", "type", "values", "documents"]
    assert {(r.dataset, r.path, r.type): (r["values"], r.documents) for r in got.collect()} == want
