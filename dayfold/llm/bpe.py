"""Byte-level BPE encoding and decoding of whole documents.

A long text is cut into overlapping chunks that separate tasks pre-tokenise
without knowing where the previous chunk's last pre-token ends.  From the
first place in the overlap where both chunks begin a pre-token they agree on
everything that follows, because the split pattern never looks back.  There
the chunks are stitched.  Short texts are one chunk.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.sources.tables import read_table

#: How the rank files' vocabularies split a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> bytes:
    """A rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


@lru_cache(maxsize=2)
def _tokens(ranks: bytes) -> dict[int, bytes]:
    return {int(r): base64.b64decode(t) for t, r in (line.split() for line in ranks.splitlines() if line)}


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate(arrays).astype(np.int32) if arrays else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _encode_whole(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_to_numpy
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = [encode(t or "", disallowed_special=()) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(ids)], names=["doc_id", "ids"])

    return run


def _encode_chunks(ranks: bytes, chunk: int):
    """Pre-tokens of each chunk: where they begin in the document, and their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, split = _encoding(ranks).encode_ordinary, regex.compile(PATTERN)
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                text, before = row.column("piece")[0].as_py(), row.column("i")[0].as_py() * chunk
                found = [(m.start() + before, encode(m.group())) for m in split.finditer(text)]
                yield pa.RecordBatch.from_arrays(
                    [row.column("doc_id"), row.column("digest"), row.column("i"),
                     _lists([np.array([s for s, _ in found])]), _lists([np.array([len(x) for _, x in found])]),
                     _lists([np.array([t for _, x in found for t in x])])],
                    names=["doc_id", "digest", "i", "starts", "counts", "ids"],
                )

    return run


def stitch(chunks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray | None:
    """Ids of a text from its overlapping chunks' (starts, counts, ids), in order.

    None if two chunks have no common pre-token start where they overlap.
    """
    out, start = [], 0
    for i, (starts, counts, ids) in enumerate(chunks):
        stop = None
        if i + 1 < len(chunks):
            common = np.intersect1d(starts[starts >= start], chunks[i + 1][0])
            if not len(common):
                return None
            stop = common[0]
        ends = np.concatenate([[0], np.cumsum(counts)])
        a = np.searchsorted(starts, start)
        b = len(starts) if stop is None else np.searchsorted(starts, stop)
        out.append(ids[ends[a] : ends[b]])
        start = stop
    return np.concatenate(out)


def _join_chunks(ranks: bytes, chunk: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("i")
        rows = [tuple(np.array(row[c]) for c in ("starts", "counts", "ids")) for row in table.to_pylist()]
        place = table.column("i").to_numpy()
        copies = int(np.count_nonzero(place == 0))  # rows with equal id and text come together
        rows = [rows[k] for k in range(0, len(rows), copies)]
        ids = stitch(rows)
        if ids is None:  # a pre-token longer than the overlap: put the text together again
            pieces = [b"".join(map(_tokens(ranks).__getitem__, r[2].tolist())).decode() for r in rows]
            text = "".join(p[:chunk] for p in pieces[:-1]) + pieces[-1]
            ids = np.array(_encoding(ranks).encode_ordinary(text))
        return pa.table({"doc_id": table.column("doc_id").combine_chunks()[:1].take(pa.array([0] * copies)),
                         "ids": _lists([ids] * copies)})

    return run


def encode_documents(docs: DataFrame, ranks: bytes, chunk: int = 50_000, overlap: int = 2_000) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text, as one ordinary text without special tokens.

    Texts of over ``chunk`` code points are encoded in chunks that overlap by
    ``overlap``.  A NULL or empty text has no ids.  Every row gives one row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = F.length("text")
    short = texts.where(F.coalesce(size <= chunk, F.lit(True)))
    whole = short.mapInArrow(_encode_whole(ranks), "doc_id long, ids array<int>")
    pieces = (
        texts.where(size > chunk)
        .select("doc_id", "text", F.sha2("text", 256).alias("digest"),
                F.explode(F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int"))).alias("i"))
        .select("doc_id", "digest", "i", F.substring("text", F.col("i") * chunk + 1, F.lit(chunk + overlap)).alias("piece"))
    )
    kinds = "doc_id long, digest string, i int, starts array<int>, counts array<int>, ids array<int>"
    long = (
        pieces.repartition("doc_id", "i")
        .mapInArrow(_encode_chunks(ranks, chunk), kinds)
        .groupBy("doc_id", "digest")
        .applyInArrow(_join_chunks(ranks, chunk), "doc_id long, ids array<int>")
    )
    return whole.unionByName(long)


def _decode(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(ranks).__getitem__
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = [b"".join(map(token, ids or [])) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=[*part.schema.names, "decoded"])

    return run


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for."""
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(_decode(ranks), "doc_id long, ids array<int>, decoded binary")


def _ranks(tokenizer_dir: str | None) -> bytes:
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = _ranks(tokenizer_dir)
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids) of every row of ``docs``."""
    encoded = encode_documents(docs, _ranks(tokenizer_dir))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
