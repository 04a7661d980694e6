"""Export archives and the export manifest as Spark sources.

* :func:`unpack_archives` unzips archives held in a binary column on the
  executors, one output row per member.  An archive can't be split, so it is
  one task's work; members are passed on a few at a time.  Member names are
  data, never used as paths.
* :func:`archive_members` does so for zip files in a folder.
* :func:`read_manifest` reads the export service's manifest document
  (``results[product][endpoint]`` with an export date, a declared record
  count and a list of archive files) into one row per listed archive.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What reading a damaged zip file may raise, by where the damage is.
_DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, NotImplementedError, RuntimeError)
_BATCH_BYTES = 8 << 20


def _intact(data: bytes | None) -> zipfile.ZipFile | None:
    """The archive, or None unless every member can be read and matches its checksum."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(data or b""))
        return archive if archive.testzip() is None else None
    except _DAMAGED:
        return None


def _members(data: bytes | None) -> Iterator[tuple[str | None, str | None, int | None]]:
    """(name, text, bytes) of each member; of a repeated name, the later one."""
    archive = _intact(data)
    if archive is None:
        yield None, None, None
        return
    for name, info in {i.filename: i for i in archive.infolist()}.items():
        raw = None if name.endswith("/") else archive.read(info)
        yield name, raw if raw is None else raw.decode("utf-8", errors="replace"), raw if raw is None else len(raw)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = batch.drop_columns(["content"])

        def rows(i: int, held: list[tuple]) -> pa.RecordBatch:
            names, texts, sizes = zip(*held, strict=True)
            own = rest.take(pa.array([i] * len(held)))
            return pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(names, pa.string()), pa.array(texts, pa.string()), pa.array(sizes, pa.int64())],
                names=[*own.schema.names, "member", "body", "size_bytes"],
            )

        for i, data in enumerate(batch.column("content")):
            held, size = [], 0
            for member in _members(data.as_py()):
                held.append(member)
                size += member[2] or 0
                if size >= _BATCH_BYTES:
                    yield rows(i, held)
                    held, size = [], 0
            if held:
                yield rows(i, held)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """One row per member of the zip archives in column ``content``, which the result lacks.

    Adds ``member``, its text ``body`` and its ``size_bytes``; both are NULL for
    a directory.  An archive that is NULL, damaged or no zip file gives a single
    row with a NULL ``member``; one without members gives none.
    """
    kept = T.StructType([f for f in archives.schema.fields if f.name != "content"])
    return archives.mapInArrow(_unpack, kept.add("member", "string").add("body", "string").add("size_bytes", "long"))


def archive_members(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """The members of every zip archive below ``path``, as :func:`unpack_archives` gives them; ``archive`` is its path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return unpack_archives(files.select(F.col("path").alias("archive"), "content"))


MANIFEST_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            "results",
            T.MapType(
                T.StringType(),
                T.MapType(
                    T.StringType(),
                    T.StructType(
                        [
                            T.StructField("export_date", T.StringType()),
                            T.StructField("total_records", T.LongType()),
                            T.StructField(
                                "partitions",
                                T.ArrayType(T.StructType([T.StructField("file", T.StringType())])),
                            ),
                        ]
                    ),
                ),
            ),
        )
    ]
)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Manifest documents -> one row per (product, endpoint, archive file)."""
    doc = spark.read.schema(MANIFEST_DOCUMENT_SCHEMA).option("multiLine", "true").json(path)
    products = doc.select(F.explode("results").alias("product", "endpoints"))
    endpoints = products.select("product", F.explode("endpoints").alias("endpoint", "node"))
    return endpoints.select(
        "product",
        "endpoint",
        F.col("node.export_date").alias("export_date"),
        F.col("node.total_records").alias("total_records"),
        F.explode("node.partitions.file").alias("file"),
    )
