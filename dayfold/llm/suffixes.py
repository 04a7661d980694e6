"""Removing passages that an earlier document already holds, to the byte.

Every byte covered by a string of ``length`` bytes that also starts in a
document with a smaller id is removed.  Sorting all suffixes of a corpus would
move each byte ``length`` times, so the suffix order is built over few of them:

1. Each window of ``length`` bytes names one of its positions by the least hash
   of the bytes there, or one a fixed step before it if that is far into the
   window.  Equal windows name the same position, so only suffixes at named
   positions need comparing, about one in eleven, and all windows that name one
   have most of their bytes in common.
2. Suffixes whose common bytes occur once only are dropped, by hash alone.  As
   these are many bytes, chance repeats stay rare however large the corpus is.
3. The rest are range-partitioned by their leading bytes, at cut points taken
   from a sample.  Each partition sorts its suffixes by multikey quicksort and
   compares neighbours.  A cut point never parts suffixes with equal leading
   bytes, so no window has its match across a boundary.  Windows around leading
   bytes that very many documents share are compared one by one, each sent by
   all its bytes, so a common beginning doesn't fill one partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.packed import (
    HASHES, Counts, Packer, ask_counts, count_hashes, deal, home_texts, homes, restored, spread, squeezed,
    text_partitions, unpack,
)
from dayfold.llm.sampling import about
from dayfold.llm.textbytes import SpanHasher, mix, text_blocks
from dayfold.sources.tables import read_table

_NO_ID = (1 << 63) - 1
#: Bytes by whose hash a window names a position.
_GRAM = 20
#: From 2 to this power suffixes with equal leading bytes on, their windows are compared one by one.
_HOT = 12
_PACKED = "part int, home int, strings binary, ids binary, at binary, first binary, count binary"


class Layout:
    """Sizes that follow from the window length: up to ``reach`` windows name a position and share ``lead`` bytes from it on."""

    def __init__(self, length: int):
        if not _GRAM + 1 <= length <= _GRAM + 32:
            raise ValueError(f"length must be {_GRAM + 1} to {_GRAM + 32} bytes")
        self.length, self.grams = length, length - _GRAM + 1
        self.reach = -(-self.grams // 2)
        self.lead = length - self.reach + 1
        self.width = length + self.reach - 1


def named_suffixes(data: np.ndarray, offsets: np.ndarray, layout: Layout) -> tuple[np.ndarray, ...]:
    """Named positions, hashes of the bytes there, and the first and last window that names each."""
    windows = len(data) - layout.length + 1
    if windows <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64))
    at, hasher = np.arange(len(data) - _GRAM + 1), SpanHasher(data)
    hashes = hasher(at, at + _GRAM)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    size = 1
    while size < layout.grams:
        step = min(size, layout.grams - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    named = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.zeros(len(data) + 1, np.int64)
    long = np.diff(offsets) >= layout.length
    np.add.at(whole, offsets[:-1][long], 1)
    np.subtract.at(whole, offsets[1:][long] - layout.length + 1, 1)
    inside = np.flatnonzero(np.cumsum(whole)[:windows])
    named = named[inside]
    named -= np.where(named - inside >= layout.reach, layout.reach, 0)
    new = np.ones(len(inside), bool)
    new[1:] = (named[1:] != named[:-1]) | (inside[1:] != inside[:-1] + 1)
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(inside)) - 1
    position = named[begins] if len(begins) else np.zeros(0, np.int64)
    return position, hasher(position, position + layout.lead), inside[begins], inside[ends] if len(begins) else np.zeros(0, np.int64)


def multikey_sort(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of 8-byte characters; also mark each row that differs from the one before.

    Multikey quicksort, level by level: rows are ordered by one character, and
    only those still tied are ordered by the next.
    """
    order = np.argsort(words[:, 0], kind="stable")
    first = words[order, 0]
    new = np.ones(len(order), bool)
    new[1:] = first[1:] != first[:-1]
    for depth in range(1, words.shape[1]):
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        rows, group = order[at], np.cumsum(new[at])
        char = words[rows, depth]
        by = np.lexsort((char, group))
        order[at], char = rows[by], char[by]
        new[at[1:]] |= char[1:] != char[:-1]
    return order, new


def _characters(strings: np.ndarray) -> np.ndarray:
    """Rows of bytes as rows of 8-byte characters that sort like the bytes."""
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    return padded.view(">u8").astype(np.uint64)


def _suffix_blocks(text: pa.Array, layout: Layout) -> Iterator[tuple]:
    """For each slice of the texts: first row, bytes before it, its bytes and offsets, and its named suffixes."""
    base = 0
    for row, data, offsets in text_blocks(text):
        yield row, base, data, offsets, named_suffixes(data, offsets, layout)
        base += len(data)


def _hashes(layout: Layout, parts: int):
    def run(table: pa.Table) -> pa.Table:
        _, text = home_texts(table)
        return ask_counts(table.column("home")[0].as_py(), [x[-1][1] for x in _suffix_blocks(text, layout)], parts)

    return run


def _strings(layout: Layout, parts: int, cuts: np.ndarray):
    """Send each repeated suffix, with the bytes of the windows that name it, to its range."""

    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        schema = pa.schema([("part", pa.int32()), ("home", pa.int32()),
                            *[(c, pa.binary()) for c in ("strings", "ids", "at", "first", "count")]])
        if not len(table) or not len(replies):
            return schema.empty_table()
        home = table.column("home")[0].as_py()
        ids, text = home_texts(table)
        counts = Counts(replies)
        found = []
        for row, base, data, offsets, (named, hashes, first, last) in _suffix_blocks(text, layout):
            times = counts.take(spread(hashes, parts))
            once, hot = np.flatnonzero((times > 0) & (times < _HOT)), np.flatnonzero(times >= _HOT)
            each = last[hot] - first[hot] + 1
            single = np.repeat(first[hot] - np.cumsum(each) + each, each) + np.arange(each.sum())
            named = np.concatenate([named[once], single])
            first, last = np.concatenate([first[once], single]), np.concatenate([last[once], single])
            doc = ids[row + np.searchsorted(offsets, first, "right") - 1]
            sums = SpanHasher(data)(first, last + layout.length) + mix((named - first).astype(np.uint64))
            left = layout.reach - 1
            padded = np.concatenate([np.zeros(left, np.uint8), data, np.zeros(layout.length, np.uint8)])
            found.append((padded, named, first, last, doc, sums, base, np.arange(len(named)) >= len(once)))
        sums = np.concatenate([x[5] for x in found])
        docs = np.concatenate([x[4] for x in found])
        _, earliest, same = np.unique(sums, return_index=True, return_inverse=True)
        known = docs > docs[earliest[same]]  # an earlier document of this group has all these windows
        packer, done = Packer(schema.names[2:]), []
        columns = np.arange(layout.width)
        at = 0
        for padded, named, first, last, doc, own_sums, base, alone in found:
            gone = known[at : at + len(named)]
            at += len(named)
            done.append(((base + first)[gone], (last - first + 1)[gone]))
            named, first, last, doc, own_sums, alone = (x[~gone] for x in (named, first, last, doc, own_sums, alone))
            strings = padded[named[:, None] + columns]
            from_, to = first - named + layout.reach - 1, last - named + layout.reach - 1 + layout.length
            strings[(columns < from_[:, None]) | (columns >= to[:, None])] = 0
            lead = np.ascontiguousarray(strings[:, layout.reach - 1 : layout.length]).view(f"S{layout.lead}")
            part = np.where(alone, spread(own_sums, parts), np.searchsorted(cuts, lead.ravel(), "right"))
            packer.hold(part, strings, doc, (base + first).astype(np.int64), from_.astype(np.uint8),
                        (last - first + 1).astype(np.uint8))
        rows = [b.set_column(1, "strings", pa.array([squeezed(x.as_buffer()) for x in b.column("strings")], pa.binary())) for b in packer.flush()]
        starts, counts = (np.concatenate(x) for x in zip(*done, strict=True))
        own = pa.RecordBatch.from_arrays(
            [pa.array([home % parts], pa.int32()), *[pa.array([x], pa.binary()) for x in (
                b"", b"", starts.astype(np.int64).tobytes(), b"", counts.astype(np.uint8).tobytes())]],
            names=["part", *schema.names[2:]])
        out = pa.Table.from_batches([*rows, own])
        return out.append_column("home", pa.array([home] * len(out), pa.int32())).select(schema.names)

    return run


def earlier_windows(strings: np.ndarray, ids: np.ndarray, first: np.ndarray, count: np.ndarray,
                    layout: Layout) -> np.ndarray:
    """For each suffix, a bit for each of its windows that a document with a smaller id holds too."""
    left = layout.reach - 1
    ranges = np.stack([first, count], axis=1)
    order, new = multikey_sort(_characters(np.concatenate([strings[:, left:], strings[:, :left], ranges], axis=1)))
    kind = np.cumsum(new) - 1
    begins = np.flatnonzero(new)
    least = np.minimum.reduceat(ids[order], begins)
    sample = order[begins]  # one suffix of each kind of equal ones
    lead = strings[sample, left : left + layout.lead]
    begin = np.concatenate([[True], (lead[1:] != lead[:-1]).any(axis=1)])
    group = np.cumsum(begin) - 1
    several = np.bincount(group)[group] > 1
    bits = np.zeros(len(sample), np.uint64)
    todo = np.flatnonzero(several)
    ends = np.cumsum(count[sample[todo]].astype(np.int64))
    at = 0
    while at < len(todo):  # whole groups of equal leading bytes, some hundred thousand windows at a time
        stop = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 300_000, "right"))
        stop = min(max(stop, at + 1), len(todo))
        while stop < len(todo) and group[todo[stop]] == group[todo[stop - 1]]:
            stop += 1
        own = todo[at:stop]
        each = count[sample[own]].astype(np.int64)
        row = np.repeat(np.arange(len(own)), each)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
        columns = (first[sample[own]][row] + nth)[:, None] + np.arange(layout.length)
        ordered, differs = multikey_sort(_characters(strings[sample[own]][row[:, None], columns]))
        starts = np.flatnonzero(differs)
        ids_here = least[own][row[ordered]]
        lowest = np.repeat(np.minimum.reduceat(ids_here, starts), np.diff(np.append(starts, len(ordered))))
        hit = ordered[ids_here > lowest]
        np.bitwise_or.at(bits, own[row[hit]], np.uint64(1) << nth[hit].astype(np.uint64))
        at = stop
    out = np.empty(len(ids), np.uint64)
    every = (np.uint64(1) << count[order].astype(np.uint64)) - np.uint64(1)
    out[order] = np.where(ids[order] > least[kind], every, bits[kind])
    return out


def _compare(layout: Layout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["home", "at", "bits"]
        homes, sizes, held = [], [], []
        for batch in batches:
            for home, strings, at, count in zip(batch.column("home").to_pylist(), batch.column("strings"),
                                                batch.column("at"), batch.column("count"), strict=True):
                n = len(np.frombuffer(count.as_buffer(), np.uint8))
                if not len(strings.as_buffer()):  # settled where it was found
                    every = (np.uint64(1) << np.frombuffer(count.as_buffer(), np.uint8).astype(np.uint64)) - np.uint64(1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([home], pa.int32()), pa.array([at.as_py()], pa.binary()),
                         pa.array([every.tobytes()], pa.binary())], names=names)
                    n = 0
                homes.append(home)
                sizes.append(n)
            held.append(batch.filter(pc.not_equal(pc.binary_length(batch.column("strings")), 0)))
        got = unpack(held, ids=np.int64, at=np.int64, first=np.uint8, count=np.uint8)
        if not len(got["ids"]):
            return
        strings = np.concatenate([np.frombuffer(restored(x.as_buffer()), np.uint8) for batch in held for x in batch.column("strings")])
        bits = earlier_windows(strings.reshape(-1, layout.width), got["ids"], got["first"], got["count"], layout)
        ends = np.cumsum(sizes)
        for home, n, end in zip(homes, sizes, ends, strict=True):
            some = np.flatnonzero(bits[end - n : end]) + end - n
            if len(some):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([home], pa.int32()), pa.array([got["at"][some].tobytes()], pa.binary()),
                     pa.array([bits[some].tobytes()], pa.binary())], names=names)

    return run


def _cut(layout: Layout):
    def run(table: pa.Table, hits: pa.Table) -> pa.Table:
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                            ("n_spans", pa.int64()), ("kept", pa.binary())])
        if not len(table):
            return schema.empty_table()
        ids, text = home_texts(table)
        got = unpack(hits.to_batches(), at=np.int64, bits=np.uint64)
        starts = [got["at"][(got["bits"] >> np.uint64(i)) & np.uint64(1) > 0] + i for i in range(layout.reach)]
        starts = np.unique(np.concatenate(starts))
        out, base = [], 0
        for _, data, offsets in text_blocks(text):
            own = starts[np.searchsorted(starts, base) : np.searchsorted(starts, base + len(data))] - base
            base += len(data)
            cover = np.zeros(len(data) + 1, np.int32)
            cover[own] += 1
            cover[own + layout.length] -= 1
            gone = np.cumsum(cover[:-1]) > 0
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                cut = gone[a:b]
                spans = int(np.count_nonzero(cut[1:] & ~cut[:-1])) + int(len(cut) > 0 and cut[0])
                out.append((b - a, np.count_nonzero(cut), spans, (data[a:b][~cut] if spans else data[a:b]).tobytes()))
        return pa.table([pa.array(ids), *[pa.array(x) for x in zip(*out, strict=True)]], names=schema.names).cast(schema)

    return run


def _cut_points(texts: DataFrame, parts: int, layout: Layout, sample: int) -> np.ndarray:
    """Leading bytes that divide a sample of the named suffixes evenly."""
    rows = about(texts, sample, "doc_id").select(F.substring("text", 1, 2000).alias("text")).toArrow()
    found = [np.zeros(0, f"S{layout.lead}")]
    for data, named in ((d, s[0]) for _, _, d, _, s in _suffix_blocks(rows.column("text").combine_chunks(), layout)):
        found.append(np.ascontiguousarray(data[named[:, None] + np.arange(layout.lead)]).view(f"S{layout.lead}").ravel())
    ordered = np.sort(np.concatenate(found))
    return np.unique(ordered[np.arange(1, parts) * len(ordered) // parts]) if len(ordered) else ordered


def repeated_suffixes(texts: DataFrame, layout: Layout, parts: int, sample: int) -> DataFrame:
    """The suffixes that may repeat others, packed for the partition that compares them."""
    cuts, grouped = _cut_points(texts, parts, layout, sample), texts.groupBy("home")
    counts = count_hashes(grouped.applyInArrow(_hashes(layout, parts), HASHES), parts)
    return grouped.cogroup(counts.groupBy("home")).applyInArrow(_strings(layout, parts, cuts), _PACKED)


def remove_repeated_passages(docs: DataFrame, length: int = 50, sample: int = 4000) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document.

    ``kept`` holds the bytes of the text left after removing all strings of
    ``length`` bytes that also start in a document with a smaller doc_id;
    ``n_spans`` counts the maximal removed runs.  Matches are judged on the
    texts as given and never cross documents.  A NULL text is empty; rows
    without a doc_id come after all others; rows that share a doc_id don't
    remove each other's text.  ``sample`` texts, by their beginnings, only
    place the cut points between partitions.
    """
    layout, parts = Layout(length), text_partitions(docs)
    texts = homes(docs, parts, _NO_ID)
    grouped = texts.groupBy("home")
    hits = deal(repeated_suffixes(texts, layout, parts, sample), parts).mapInArrow(_compare(layout), "home int, at binary, bits binary")
    cut = grouped.cogroup(hits.groupBy("home")).applyInArrow(
        _cut(layout), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
