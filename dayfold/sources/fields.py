"""An inventory of all fields that occur in JSON documents, whatever they are called.

Explicit schemas pass over fields that they don't name.  Here a document is
whatever parses as a ``VARIANT``.  Its fields are counted where it is read, all
values of a path at once: most documents repeat a few paths many times, and a
row for each value would cost far more than reading the text.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold.sources.landed import files, is_readable, read_documents

#: Documents whose counts are passed on together.
_SLICE = 100
_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def _repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Expressions built meanwhile keep the last value of a repeated key instead of failing."""
    before = spark.conf.get(_REPEATED_KEYS)
    spark.conf.set(_REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(_REPEATED_KEYS, before)


def parse_documents(landed: DataFrame, body: str = "body") -> DataFrame:
    """File members with their document as ``VARIANT`` column ``document``, NULL if it can't be read."""
    with _repeated_keys_allowed(landed.sparkSession):
        parsed = F.when(is_readable(body), F.try_parse_json(body))
        return files(landed).withColumn("document", parsed)


def _paths(document: dict) -> Counter[tuple[str, str]]:
    """How many values each path and type has in a parsed document, at any depth."""
    found, unopened = Counter(), [("", [document])]
    while unopened:
        path, values = unopened.pop()
        inside = defaultdict(list)
        for value in values:
            if type(value) is dict:
                for name, v in value.items():
                    inside[f"{path}.{name}" if path else name].append(v)
            elif type(value) is list and value:
                inside[f"{path}[]"] += value
        for where, held in inside.items():
            types = Counter(map(type, held))
            for kind, n in types.items():
                found[where, _KINDS.get(kind, "number")] += n
            if dict in types or list in types:
                unopened.append((where, held))
    return found


def _count(keys: Sequence[str]):
    """The paths and types of each document, beside its ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _SLICE):
                part = batch.slice(at, _SLICE)
                rows, paths, types, values = [], [], [], []
                for row, body in enumerate(part.column("body")):
                    for (path, kind), n in _paths(json.loads(body.as_py().decode(errors="replace"))).items():
                        rows.append(row)
                        paths.append(path.encode(errors="replace"))  # an escape can name half a character
                        types.append(kind)
                        values.append(n)
                counted = [pa.array(paths, pa.binary()).cast(pa.string()), pa.array(types, pa.string()), pa.array(values, pa.int64())]
                kept = [part.column(k).take(pa.array(rows, pa.int64())) for k in keys]
                yield pa.RecordBatch.from_arrays([*kept, *counted], names=[*keys, "path", "type", "values"])

    return run


def field_counts(documents: DataFrame, key: str | None, by: Sequence[str] = ()) -> DataFrame:
    """Every path and type in the documents of each ``key``, with its number of ``values`` and ``documents``.

    ``documents`` come from :func:`parse_documents`, with their text in column
    ``body``.  Rows of one ``key`` count as one document; without a key, each
    row is a document of its own, and only totals are shuffled.  A path joins the keys of objects by ``.``;
    elements of an array have its path and ``[]``.  Types are object, array,
    string, number, boolean and null.  Counts are kept for each combination of
    the columns ``by``.
    """
    keys = [*by] if key is None else [key, *by]
    kinds = T.StructType([documents.schema[k] for k in keys]).add("path", "string").add("type", "string").add("values", "long")
    texts = documents.where("document IS NOT NULL").select(*keys, F.col("body").cast("binary").alias("body"))
    found = texts.mapInArrow(_count(keys), kinds)
    if key is not None:
        found = found.groupBy(*keys, "path", "type").agg(F.sum("values").alias("values"))
    return found.groupBy(*by, "path", "type").agg(F.sum("values").alias("values"), F.count(F.lit(1)).alias("documents"))


def file_fields(spark: SparkSession, path: str, glob: str = "*.json") -> tuple[DataFrame, DataFrame]:
    """The fields of all JSON files below a folder, at any depth, and the files that can't be read."""
    # Spark gives a task few small files, and starting it takes longer than reading them.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    documents = parse_documents(read_documents(spark, path, glob).coalesce(tasks))
    return field_counts(documents, None), documents.where("document IS NULL").select(F.col("member").alias("file_path"))
