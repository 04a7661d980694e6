"""Whitening embeddings: uncorrelated components of equal variance, from exact covariances.

Entries are first put on a grid of whole numbers.  The squares of the centred
values are then summed for every dimension and for the sum of every two
dimensions, in whole numbers, so neither the number of rows nor their order
costs precision.  Half of what the variance of a sum has over the variances of
its parts is the covariance of the two.  The covariances are put together on
the driver, whose eigenvectors are the components; their number depends on the
length of the vectors alone.

Vectors take no part if they are missing, have another length than most, or hold
an entry that is missing, not finite or beyond 2**62 on the grid.  Components
without variance can't be scaled and are left out, so equal vectors, or a single
one, give no rows.  Rows that share an id are treated like others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.sources.tables import read_table

#: Rows that are worked on at a time.
_ROWS = 2048


class Grid(NamedTuple):
    """How entries become whole numbers: ``floor(scale * entry) + offset``."""

    width: int
    scale: int = 64
    offset: int = 1_000_000

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Ids and entries of the vectors that take part."""
        for batch in batches:
            fits = pc.fill_null(pc.equal(pc.list_value_length(batch.column("embedding")), self.width), False)
            ids, vectors = batch.column("vec_id").filter(fits), batch.column("embedding").filter(fits)
            entries = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * self.scale).reshape(-1, self.width)
            whole = (np.abs(entries) <= 2.0**62).all(axis=1)  # false for what isn't a number
            ids, entries = ids.filter(pa.array(whole)), entries[whole].astype(np.int64) + self.offset
            for a in range(0, len(ids), _ROWS):
                yield ids[a : a + _ROWS], entries[a : a + _ROWS]


def _exact(values: np.ndarray, largest: float) -> np.ndarray:
    """The values in a type that holds whole numbers up to ``largest``."""
    return values if largest < 2.0**62 else values.astype(object)


def _size(values: np.ndarray) -> float:
    return max(abs(float(values.max(initial=0))), abs(float(values.min(initial=0))))


def _totals(vectors: DataFrame, parts: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, int]]]) -> dict[int, int]:
    """Sums of numbered whole numbers over all tasks, of any size: their high and low 64 bits are summed apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, totals = zip(*parts(batches), strict=True)
        kind = pa.decimal128(38, 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells, pa.int32()), pa.array([t >> 64 for t in totals], pa.int64()).cast(kind),
             pa.array([t & (1 << 64) - 1 for t in totals], pa.uint64()).cast(kind)], names=["cell", "high", "low"])

    rows = vectors.mapInArrow(run, "cell int, high decimal(38,0), low decimal(38,0)").groupBy("cell").agg(
        F.sum("high").cast("decimal(38,0)").alias("high"), F.sum("low").cast("decimal(38,0)").alias("low"))
    return {r.cell: (int(r.high) << 64) + int(r.low) for r in rows.collect()}


def column_sums(vectors: DataFrame, grid: Grid) -> tuple[int, list[int]]:
    """Number of vectors, and the sum of each dimension."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        n, sums = 0, np.zeros(grid.width, object)
        for _, x in grid.blocks(batches):
            n, sums = n + len(x), sums + _exact(x, _size(x) * len(x)).sum(axis=0).astype(object)
        yield from enumerate([n, *map(int, sums)])

    found = _totals(vectors, parts)
    return found.get(0, 0), [found.get(k + 1, 0) for k in range(grid.width)]


def squared_sums(vectors: DataFrame, grid: Grid, centre: np.ndarray) -> dict[tuple[int, int], int]:
    """For each two dimensions, the sum of the squares of their two values' sum; a dimension is also paired with itself."""
    pairs = [(i, j) for i in range(grid.width) for j in range(i, grid.width)]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        totals = np.zeros(len(pairs), object)
        for _, x in grid.blocks(batches):
            y = _exact(x, _size(x) + _size(centre)) - centre
            y = _exact(y, (2 * _size(y)) ** 2 * len(y))
            sums = [np.square(y[:, i:] + y[:, i : i + 1]).sum(axis=0) for i in range(grid.width)]
            totals += np.concatenate(sums).astype(object)
        yield from enumerate(map(int, totals))

    found = _totals(vectors, parts)
    return {pair: found.get(k, 0) for k, pair in enumerate(pairs)}


def covariances(n: int, rest: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariances by polarisation, each rounded once.

    ``squares`` are of values centred to the nearest whole number; ``rest`` is
    what these values still sum to, by which the squares are put right.
    """
    def spread(i: int, j: int) -> int:  # n * n times the variance of the sum of two dimensions
        return n * squares[i, j] - (rest[i] + rest[j]) ** 2

    out = np.zeros((len(rest), len(rest)))
    for i, j in squares:
        # The sum of a dimension with itself has four times its variance.
        out[i, j] = out[j, i] = (4 * spread(i, j) - spread(i, i) - spread(j, j)) / (8 * n * n)
    return out


class Whitening(NamedTuple):
    """What turns vectors into components, and what was measured on the way."""

    grid: Grid
    n: int
    centre: np.ndarray
    rest: list[int]
    axes: np.ndarray
    explained: np.ndarray

    def components(self, x: np.ndarray) -> np.ndarray:
        y = (_exact(x, _size(x) + _size(self.centre)) - self.centre).astype(np.float64)
        return (y - np.array([r / self.n for r in self.rest])) @ self.axes

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of ``(n * entry - sum)`` squared; None beyond 64 bits."""
        y = _exact(x, _size(x) + _size(self.centre)) - self.centre
        largest = (self.n * (_size(y) + 1)) ** 2 * self.grid.width
        away = _exact(y, largest) * self.n - np.array(self.rest, np.int64 if largest < 2.0**62 else object)
        return [int(d) if d < 1 << 63 else None for d in np.square(away).sum(axis=1)]


def fit(vectors: DataFrame, most: int = 32, scale: int = 64, offset: int = 1_000_000) -> Whitening | None:
    """Fit to all ``vectors`` (vec_id, embedding); None if no vector takes part."""
    widths = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("width")).count()
    common = widths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    grid = Grid(common.width, scale, offset)
    n, sums = column_sums(vectors, grid)
    if not n:
        return None
    whole = [(2 * s + n) // (2 * n) for s in sums]
    centre, rest = np.array(whole, np.int64), [s - n * c for s, c in zip(sums, whole, strict=True)]
    matrix = covariances(n, rest, squared_sums(vectors, grid, centre))
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1], axes[:, ::-1]
    kept = np.flatnonzero(values > values[0] * grid.width * 16 * np.finfo(float).eps)[:most]
    return Whitening(grid, n, centre, rest, axes[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(matrix))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most in any entry."""
    k = len(fitted.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for _, x in fitted.grid.blocks(batches):
            w = fitted.components(x)
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "total"])

    sums = vectors.mapInArrow(run, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    found = np.zeros((k + 1) * k)
    for r in sums.collect():
        found[r.cell] = r.total / fitted.n
    products, mean = found.reshape(k + 1, k)[:k], found[-k:]
    return float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """One row for each vector of ``vectors`` (vec_id, embedding) and component, up to ``most`` components.

    ``deviation`` is the vector's squared distance from the mean times the
    square of ``n``, NULL beyond 64 bits; ``explained`` is the component's share
    of all variance.  Components are numbered from 1 by falling variance.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    fitted = fit(vectors, most)
    if fitted is None or not len(fitted.explained):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    k, error = len(fitted.explained), identity_error(vectors, fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in fitted.grid.blocks(batches):
            each = np.repeat(np.arange(len(ids)), k)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(ids))),
                 pa.array(np.full(len(each), fitted.n)), pa.array(fitted.deviations(x), pa.int64()).take(pa.array(each)),
                 pa.array(fitted.components(x).ravel()), pa.array(np.tile(fitted.explained, len(ids))),
                 pa.array(np.full(len(each), error))], names=[f.split()[0] for f in WHITENED.split(", ")])

    return vectors.mapInArrow(run, WHITENED)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten the embeddings of a folder."""
    return whiten(read_table(spark, folder, "embeddings"))
