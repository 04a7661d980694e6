"""Shuffling very many small records as packed arrays.

A record of a few numbers costs several times its size as a Spark row.  Here a
task sends each of the shuffle's partitions one row with the arrays of all the
records meant for it, every few million records.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partition_count(spark: SparkSession) -> int:
    """Partitions of a packed shuffle: as many as the session gives any other."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


#: Groups of documents for each partition.
_HOMES = 3
#: Bytes of text that one task holds at a time.
_HOME_BYTES = 16 << 20


def text_partitions(docs: DataFrame, home_bytes: int = _HOME_BYTES) -> int:
    """Partitions for work on the texts of ``docs``: the session's number, and more where the texts need more groups."""
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return max(partition_count(docs.sparkSession), -(-total // (_HOMES * home_bytes)))


def spread(hashes: np.ndarray, parts: int) -> np.ndarray:
    """A number below ``parts`` for each 64-bit hash, growing with the hash."""
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def squeezed(data: bytes) -> bytes:
    """Compressed bytes behind their length; text gets smaller than by the compression of a shuffle."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def restored(data: pa.Buffer) -> pa.Buffer:
    """What :func:`squeezed` compressed."""
    return pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes(), "little"), "zstd")


class Packer:
    """Gathers arrays of records and their partitions; gives packed rows once there are enough."""

    def __init__(self, names: Sequence[str], flush_at: int = 1_000_000):
        self.names, self.flush_at = ["part", *names], flush_at
        self.held: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def hold(self, part: np.ndarray, *columns: np.ndarray) -> None:
        self.held.append((part, *columns))
        self.size += len(part)

    def add(self, part: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.hold(part, *columns)
        if self.size >= self.flush_at:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            part, *columns = (np.concatenate(x) for x in zip(*self.held, strict=True))
            order = np.argsort(part, kind="stable")
            part = part[order]
            cuts = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]])
            packed = [[c[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for c in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts[:-1]], pa.int32()), *[pa.array(c, pa.binary()) for c in packed]], names=self.names
            )
        self.held, self.size = [], 0


def deal(packed: DataFrame, parts: int) -> DataFrame:
    """Send every packed row to its partition."""
    return packed.repartitionById(parts, packed["part"])


def unpack(batches: Iterator[pa.RecordBatch], **kinds: type) -> dict[str, np.ndarray]:
    """All records of a partition: each named column as one array."""
    held: dict[str, list[np.ndarray]] = {name: [] for name in kinds}
    for batch in batches:
        for name, kind in kinds.items():
            held[name] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name)]
    return {name: np.concatenate(x) if x else np.zeros(0, kinds[name]) for name, x in held.items()}


#: Bytes of a hash that are sent to be counted.  Hashes that agree in them and
#: in their partition count as one, which is rare and the same for everyone.
_SENT = 4
HASHES = "part int, home int, hashes binary"


def homes(docs: DataFrame, parts: int, no_id: int) -> DataFrame:
    """(doc_id, text, home): documents dealt into groups that later steps find again.

    A NULL text becomes empty and a NULL doc_id ``no_id``.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(no_id))
    return docs.select(doc_id.alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.pmod(F.xxhash64(doc_id), F.lit(_HOMES * parts)).cast("int").alias("home"))


def home_texts(table: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Ids and texts of one home, in an order that depends on nothing else."""
    table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    text = pa.concat_arrays(table.column("text").cast(pa.large_string()).chunks or [pa.array([], pa.large_string())])
    return table.column("doc_id").to_numpy(), text


def ask_counts(home: int, hashes: list[np.ndarray], parts: int) -> pa.Table:
    """Rows that take a home's hashes to the partitions that count them."""
    packer = Packer(["hashes"])
    for own in hashes:
        packer.hold(spread(own, parts), own.view(np.uint8).reshape(-1, 8)[:, :_SENT])
    rows = pa.Table.from_batches(list(packer.flush()), pa.schema([("part", pa.int32()), ("hashes", pa.binary())]))
    return rows.append_column("home", pa.array([home] * len(rows), pa.int32())).select(["part", "home", "hashes"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(p, h, x.as_buffer()) for batch in batches for p, h, x in zip(
        batch.column("part").to_pylist(), batch.column("home").to_pylist(), batch.column("hashes"), strict=True)]
    if not rows:
        return
    sent = np.concatenate([np.frombuffer(x, np.uint8) for *_, x in rows]).reshape(-1, _SENT)
    hashes = np.zeros((len(sent), 8), np.uint8)
    hashes[:, :_SENT] = sent
    hashes = hashes.view(np.uint64).ravel()
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(new, len(ordered)))
    found = np.empty(len(hashes), np.uint8)
    found[order] = np.repeat(np.log2(counts).astype(np.uint8), counts)
    cuts = np.cumsum([len(x) // _SENT for *_, x in rows])
    yield pa.RecordBatch.from_arrays(
        [pa.array([p for p, *_ in rows], pa.int32()), pa.array([h for _, h, _ in rows], pa.int32()),
         pa.array([f.tobytes() for f in np.split(found, cuts[:-1])], pa.binary())], names=["part", "home", "counts"])


def count_hashes(asked: DataFrame, parts: int) -> DataFrame:
    """(part, home, counts): for each hash of a row, the binary logarithm of its number, rounded down."""
    return deal(asked, parts).mapInArrow(_count, "part int, home int, counts binary")


class Counts:
    """The counts that came back to a home, handed out in the order in which it asked."""

    def __init__(self, replies: pa.Table):
        self.of = {p: np.frombuffer(x.as_buffer(), np.uint8)
                   for p, x in zip(replies.column("part").to_pylist(), replies.column("counts"), strict=True)}
        self.parts, self.used = max(self.of, default=0) + 1, dict.fromkeys(self.of, 0)

    def take(self, part: np.ndarray) -> np.ndarray:
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(self.parts + 1))
        out = np.empty(len(part), np.uint8)
        for p in np.flatnonzero(np.diff(bounds)):
            own = order[bounds[p] : bounds[p + 1]]
            out[own] = self.of[p][self.used[p] : self.used[p] + len(own)]
            self.used[p] += len(own)
        return out
