"""Writing pages to WARC archives in page order, and reading them back.

Pages are range-partitioned by id at cut points that depend on the ids alone,
so the same pages always give the same files.  A task writes its shard in
order and begins a new file once the current one reaches a compressed size.
Files get temporary names that no other attempt uses.  The manifest, written
by Spark in one commit, decides which attempts count; only then do files get
their final names.  A lost executor leaves at most unlisted temporary files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import IO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.sampling import about
from dayfold.session import cut_lineage, scratch_path
from dayfold.sources.tables import read_table

_DATE = "2024-01-01T00:00:00Z"
_MANIFEST = "name string, staged string, records long, bytes long"


def _member(kind: str, page: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{page}>"), ("WARC-Date", _DATE), *headers,
             ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def _base32(sha1: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def _page_headers(url: str | None, sha1: str) -> list[tuple[str, str]]:
    """The headers regenerated for a page; characters that would break a line are escaped."""
    safe = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    return [*([("WARC-Target-URI", safe)] if safe else []), ("WARC-Payload-Digest", f"sha1:{_base32(sha1)}"),
            ("Content-Type", "application/http; msgtype=response")]


def _http(size: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()


def _responses(cuts: np.ndarray):
    """Each page as a compressed response record, with the shard it belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch, out = whole.slice(at, 500), []
                for page, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
                    payload = (html or "").encode()
                    sha1 = hashlib.sha1(payload).hexdigest()
                    block = _http(len(payload)) + payload
                    out.append((_member("response", str(page), _page_headers(url, sha1), block), sha1, len(payload)))
                records, sums, sizes = zip(*out, strict=True)
                shard = np.searchsorted(cuts, batch.column("page_id").fill_null(-(1 << 63)).to_numpy(), "right")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(shard, pa.int32()), pa.array(sums),
                     pa.array(sizes, pa.int64()), pa.array(records, pa.binary())],
                    names=["page_id", "url", "shard", "sha1", "size", "record"])

    return run


class _Files:
    """The files of one shard: a new one whenever the current reaches ``roll`` compressed bytes."""

    def __init__(self, root: str, shard: int, roll: int):
        self.fs, self.root = fs.FileSystem.from_uri(root)
        self.shard, self.roll, self.count, self.out = shard, roll, 0, None

    def write(self, record: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{self.count:05d}.warc.gz"
            self.staged = f"staged/{uuid.uuid4().hex}.warc.gz"
            self.out, self.records, self.bytes = self.fs.open_output_stream(f"{self.root}/{self.staged}", compression=None), 0, 0
            info = _member("warcinfo", self.name, [("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")
            self.out.write(info)
            self.bytes += len(info)
        self.out.write(record)
        self.records += 1
        self.bytes += len(record)
        if self.bytes >= self.roll:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            yield self.name, self.staged, self.records, self.bytes
            self.out, self.count = None, self.count + 1


def _manifest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("name", pa.string()), ("staged", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(kinds)],
                                      names=[n for n, _ in kinds])


def _write(root: str, roll: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = None
        for batch in batches:
            done = []
            for row in (r for at in range(0, len(batch), 500) for r in batch.slice(at, 500).to_pylist()):
                if files is None or files.shard != row["shard"]:
                    done += files.close() if files else []
                    files = _Files(root, row["shard"], roll)
                record = row["record"]
                if record is None:
                    headers = [*_page_headers(row["url"], row["sha1"]), ("WARC-Refers-To", f"<urn:page:{row['first_id']}>"),
                               ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
                    record = _member("revisit", str(row["page_id"]), headers, _http(row["size"]))
                done += files.write(record)
            yield _manifest_rows(done)
        yield _manifest_rows(list(files.close()) if files else [])

    return run


def _publish(root: str):
    """Give listed files their final names; a repeated attempt finds that already done."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for row in batch.to_pylist():
                staged, final = f"{base}/{row['staged']}", f"{base}/{row['name']}"
                if store.get_file_info(staged).type != fs.FileType.NotFound:
                    store.move(staged, final)
                elif store.get_file_info(final).type == fs.FileType.NotFound:
                    raise FileNotFoundError(final)
            yield batch

    return run


#: Shuffle partitions at most; larger inputs get larger shards, whose files still roll by size.
_MOST_SHARDS = 10_000


def _cut_points(ids: DataFrame, shards: int, sample: int = 20_000) -> np.ndarray:
    """Ids that divide all into shards, by a sample: the same for the same ids."""
    chosen = about(ids.where("page_id IS NOT NULL"), sample, "page_id").toPandas()
    ordered = np.sort(chosen["page_id"].to_numpy(np.int64))
    return np.unique(ordered[np.arange(1, shards) * len(ordered) // shards]) if len(ordered) else ordered


def write_archives(pages: DataFrame, root: str, revisit_from: int = 0, shard_bytes: int = 64 << 20,
                   roll: int = 16 << 20) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC records below ``root``; return the manifest.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the smallest page_id is a response and the others revisit it.  A NULL
    html is an empty payload; a NULL or empty url gives no target header.
    Every row gives a record; rows that repeat a page_id and payload get the
    same one.  ``root`` must be a new folder on storage that all machines share.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    payload = F.coalesce("html", F.lit(""))
    sums = cut_lineage(rows.select("page_id", F.sha1(payload.cast("binary")).alias("sha1"), F.octet_length(payload).cast("long").alias("size")))
    total = sums.agg(F.sum("size")).first()[0] or 0
    shards = min(max(1, -(-total // shard_bytes)), _MOST_SHARDS)
    first = sums.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.max("size").alias("size"))
    shared = first.where((F.col("n") > 1) & (F.col("size") >= revisit_from)).select("sha1", "first_id")
    revisits = (sums.join(shared, "sha1").where("page_id <> first_id OR page_id IS NULL")
                .select(F.col("page_id").alias("_page"), F.col("sha1").alias("_sha1"), "first_id").distinct())

    store, base = fs.FileSystem.from_uri(root)
    store.create_dir(f"{base}/staged")
    kinds = "page_id long, url string, shard int, sha1 string, size long, record binary"
    records = rows.mapInArrow(_responses(_cut_points(sums.select("page_id"), shards)), kinds)
    typed = records.join(
        revisits, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("sha1") == F.col("_sha1")), "left"
    ).select("page_id", "url", "shard", "sha1", "size", "first_id",
             F.when(F.col("first_id").isNull(), F.col("record")).alias("record"))
    ordered = typed.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "page_id", "sha1")
    ordered.mapInArrow(_write(root, roll), _MANIFEST).write.parquet(f"{root}/staged_manifest")
    staged = spark.read.parquet(f"{root}/staged_manifest")
    staged.mapInArrow(_publish(root), _MANIFEST).write.parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest")


def _fields(source: IO[bytes]) -> dict[str, str]:
    """Header lines up to the empty one, after the line that names the protocol."""
    out = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        out[name] = value
    return out


def read_records(source: IO[bytes]) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of every page record of an uncompressed stream.

    A response whose payload doesn't fit its digest raises an error.
    """
    while source.readline():
        head = _fields(source)
        block = source.read(int(head["Content-Length"]))
        source.read(4)
        if head["WARC-Type"] == "warcinfo":
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
        if head["WARC-Type"] == "response":
            found = _base32(hashlib.sha1(payload).hexdigest())
            if head["WARC-Payload-Digest"] != f"sha1:{found}":
                raise ValueError(f"{head['WARC-Record-ID']}: payload and digest differ")
        yield head, fields, payload


def _page_of(urn: str | None) -> int | None:
    page = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return None if page in ("", "None") else int(page)


def _read(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
                names=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

        for name in (n for batch in batches for n in batch.column("name").to_pylist()):
            rows: list[tuple] = []
            with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                for head, http, payload in read_records(source):
                    kind = head["WARC-Type"]
                    rows.append((_page_of(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), int(http["Content-Length"]),
                                 head["WARC-Payload-Digest"].removeprefix("sha1:"), kind, _page_of(head.get("WARC-Refers-To")),
                                 payload if kind == "response" else None))
                    if len(rows) == 200:
                        yield packed(rows)
                        rows = []
            yield packed(rows)

    return run


def read_archives(manifest: DataFrame, root: str) -> DataFrame:
    """One row per page record of the files that a manifest lists.

    ``payload_bytes`` is the full payload's size, for revisits too; their
    ``payload`` is NULL and ``refers_to`` names the page that has it.
    """
    kinds = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, payload binary")
    files = manifest.select("name")
    return files.repartition(max(1, files.count()), "name").mapInArrow(_read(root), kinds)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all crawled pages to archives and list the records read back from them."""
    root = scratch_path(spark, "archives")
    manifest = write_archives(read_table(spark, folder, "pages"), root)
    return read_archives(manifest, root).drop("payload", "url")
