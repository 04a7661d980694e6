"""Exact search for the vectors with the highest inner products, in three phases.

The dimensions are divided into lists, each of which gives a vector a partial
score.  A vector whose scores all lie under ``cutoff / lists`` can't reach
``cutoff`` in total, which leaves few vectors to score in full:

1. Every list names its best vectors for each query.  Their full scores give
   a safe cutoff: the k-th best of them.
2. The cutoffs go to all blocks, and each list collects the vectors that reach
   its share of them.
3. The collected vectors' remaining scores are resolved exactly, and the best
   k of all blocks are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.llm.packed import partition_count
from dayfold.session import cut_lineage
from dayfold.sources.tables import read_table

_BLOCK = "ids binary, vectors binary, width int"


def _blocks(size: int):
    """Pack rows of equal width into blocks of up to ``size`` vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([ids.tobytes()], pa.binary()), pa.array([vectors.tobytes()], pa.binary()),
                 pa.array([vectors.shape[1]], pa.int32())], names=["ids", "vectors", "width"],
            )

        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            ids, widths = batch.column("vec_id").to_numpy(), batch.column("width").to_numpy()
            flat = batch.column("vector").flatten().to_numpy()
            begins = np.cumsum(widths) - widths
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                own = held.setdefault(int(width), [])
                own.append((ids[at], flat[begins[at][:, None] + np.arange(width)]))
                if sum(len(x) for x, _ in own) >= size:
                    all_ids, vectors = (np.concatenate(x) for x in zip(*own, strict=True))
                    whole = len(all_ids) // size * size
                    yield from (block(all_ids[a : a + size], vectors[a : a + size]) for a in range(0, whole, size))
                    held[int(width)] = [(all_ids[whole:], vectors[whole:])]
        for own in held.values():
            all_ids, vectors = (np.concatenate(x) for x in zip(*own, strict=True))
            if len(all_ids):
                yield block(all_ids, vectors)

    return run


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact in 64 bits."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < 2.0**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's k highest scores, ties to the smaller id."""
    by_id = np.argsort(ids, kind="stable")
    k = min(k, len(ids))
    ordered = scores[:, by_id]
    if k < len(ids):  # the k-th best score decides; of its ties, the first by id
        kth = np.partition(ordered, len(ids) - k, axis=1)[:, len(ids) - k, None]
        above, equal = ordered > kth, ordered == kth
        taken = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
        return by_id[np.nonzero(taken)[1].reshape(len(scores), k)]
    return np.tile(by_id, (len(scores), 1))


def _search(k: int, lists: int, last: bool):
    """Candidates of each pair of a query block and a vector block: (query_id, vec_id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest = np.iinfo(np.int64).min
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                q_ids, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                queries = np.frombuffer(row["q_vectors"], np.int64).reshape(len(q_ids), width)
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), width)
                own = q_ids[:, None] == ids[None, :]
                total = np.zeros(own.shape, np.int64)
                wanted = np.zeros(own.shape, bool)
                cutoff = np.frombuffer(row["cutoffs"], np.int64)[:, None] if last else None
                for dims in np.array_split(np.arange(width), lists):
                    part = _products(queries[:, dims], vectors[:, dims])
                    total += part
                    if last:  # a sum can reach the cutoff only if some part reaches its share
                        wanted |= part >= -(-cutoff // lists)
                    else:
                        np.put_along_axis(wanted, _best(np.where(own, lowest, part), ids, k), True, axis=1)
                if last:
                    wanted &= total >= cutoff
                wanted &= ~own
                scores = np.where(wanted, total, lowest)
                at = _best(scores, ids, k)
                keep = np.take_along_axis(wanted, at, axis=1)
                q = np.repeat(np.arange(len(q_ids)), keep.sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[q]), pa.array(ids[at[keep]]), pa.array(total[q, at[keep]])],
                    names=["query_id", "vec_id", "score"],
                )

    return run


def _with_cutoffs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query block's cutoffs, in the order of its ids."""
    lowest = np.iinfo(np.int64).min // 4
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            known = {x["query_id"]: x["cutoff"] for x in row["known"] or []}
            out.append(np.array([known.get(q, lowest) for q in np.frombuffer(row["q_ids"], np.int64).tolist()]).tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.binary())],
                                         names=[*batch.schema.names[:-1], "cutoffs"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, lists: int = 2, block: int = 2048,
                 query_block: int = 512) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best vectors for every query.

    Both frames have ``vec_id`` and ``vector``, an array of whole numbers; a
    query's own vec_id is no candidate for it, and only vectors of the same
    length are compared.  Ties go to the smaller vec_id.  Repeated rows with
    one vec_id are separate candidates, but one query.  Every query block is copied to all
    tasks' places and meets each vector block once; no block holds more than
    the given numbers of rows.
    """
    places = partition_count(vectors.sparkSession)
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def packed(rows: DataFrame, size: int) -> DataFrame:
        return rows.select("vec_id", "vector", F.size("vector").alias("width")).mapInArrow(_blocks(size), _BLOCK)

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def pairs(asked: DataFrame) -> DataFrame:
        return blocks.join(asked.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(places - 1)))), ["place", "width"])

    asked = cut_lineage(packed(queries, query_block).select(
        F.monotonically_increasing_id().alias("q_block"), F.col("ids").alias("q_ids"),
        F.col("vectors").alias("q_vectors"), "width"))
    place = F.pmod(F.xxhash64("ids"), F.lit(places)).cast("int")
    blocks = cut_lineage(packed(vectors, block).withColumn("place", place))
    found = "query_id long, vec_id long, score long"

    first = ranked(pairs(asked).mapInArrow(_search(k, lists, False), found))
    cutoffs = first.groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count(F.lit(1)).alias("n"))
    of_block = asked.select("q_block", "q_ids").mapInArrow(_ids_of_blocks, "q_block long, query_id long")
    known = of_block.join(cutoffs.where(F.col("n") >= k), "query_id").groupBy("q_block").agg(
        F.collect_list(F.struct("query_id", "cutoff")).alias("known")
    )
    kinds = "q_block long, q_ids binary, q_vectors binary, width int, cutoffs binary"
    again = asked.join(known, "q_block", "left").mapInArrow(_with_cutoffs, kinds)
    last = pairs(again).mapInArrow(_search(k, lists, True), found)
    return ranked(last).select("query_id", "rank", "vec_id", "score")


def _ids_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, ids in zip(batch.column("q_block").to_pylist(), batch.column("q_ids").to_pylist(), strict=True):
            ids = np.frombuffer(ids, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids), pa.int64()), pa.array(ids)],
                                             names=["q_block", "query_id"])


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector): components times ``scale``, rounded down.

    Vectors that are NULL or hold a NULL, infinite or not-a-number component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
