"""Array arithmetic on the UTF-8 bytes of many texts at once.

An Arrow string column already holds its texts as one run of bytes.  These
helpers find words, lines and n-grams in that run with whole-array steps, a
bounded slice of rows at a time, so memory stays small whatever the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: One random 64-bit value for each byte.
_BYTE = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_blocks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column: (first row, bytes, offsets of the rows in them and the end).

    A slice ends before it passes ``max_bytes``, but holds one row at least.
    NULL counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, n)
        own = offsets[row : end + 1]
        yield row, data[own[0] : own[-1]], own - own[0]
        row = end


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class SpanHasher:
    """64-bit hashes of any spans of one run of bytes, after a single pass over it."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_table(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs of other than ASCII white space), and each text's first word.

    The third array has one more entry, the number of words, so text i holds
    the words ``first[i]`` to ``first[i + 1]``.
    """
    inside = ~SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def word_ngrams(words: np.ndarray, first: np.ndarray, n: int,
                short: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words, the first word of each, and where each text's runs begin.

    With ``short``, a text of fewer words (but one at least) gives one hash of
    all its words; without, it gives none.
    """
    counts = np.diff(first)
    total = len(words)
    rolled = np.zeros(total, np.uint64)
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    for i in range(min(n, total)):
        rolled[: total - i] += words[i:] * factors[i]
    grams = np.maximum(counts - n + 1, 0)
    if short:
        few = np.flatnonzero((counts > 0) & (counts < n))
        for t in few:
            own = words[first[t] : first[t + 1]]
            rolled[first[t]] = (own * factors[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        grams[few] = 1
    bounds = np.zeros(len(first), np.int64)
    np.cumsum(grams, out=bounds[1:])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], grams)
    return mix(rolled[at]), at, bounds
