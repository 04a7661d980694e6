"""Joining texts whose sets of word n-grams are similar, and the groups they form.

Similarity is intersection over union.  The join loses no link:

1. Texts with equal sets become one node, so copies cost nothing later.
2. The n-grams of a set are ordered from the rarest to the most common.  Two
   similar sets share one among the first few of both, so nodes that share
   such an n-gram join a candidate group.  Texts that only have a common
   passage in common never meet: their rare n-grams differ.
3. Inside a candidate group, n-grams are ordered anew by how many of its sets
   hold them.  How many of its rarest ones a set shares with another bounds
   their overlap, so that among thousands of edited copies of one text few
   pairs are compared in full.  Sets already linked aren't compared again.
4. Links found in all groups are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.components import connected_components
from dayfold.llm.packed import (
    HASHES, Counts, Packer, ask_counts, count_hashes, deal, home_texts, homes, spread, text_partitions, unpack,
)
from dayfold.llm.textbytes import LOWER, SpanHasher, mix, text_blocks, word_ngrams, word_spans
from dayfold.session import cut_lineage
from dayfold.sources.tables import read_table


def ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams of lower-cased words."""
    for _, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets)
        grams, _, bounds = word_ngrams(SpanHasher(data)(starts, ends), first, n, short=True)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(grams[a:b])


def set_node(grams: np.ndarray) -> int | None:
    """One number for a whole set; None for the empty one."""
    if not len(grams):
        return None
    total = mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _nodes_of(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes = [], []
            for grams in ngram_sets(batch.column("text"), n):
                sizes.append(len(grams))
                nodes.append(set_node(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                names=["doc_id", "n_shingles", "node"],
            )

    return run


def _home_sets(table: pa.Table, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """The distinct sets of a home and their nodes."""
    seen = set()
    for grams in ngram_sets(home_texts(table)[1], n):
        node = set_node(grams)
        if node is not None and node not in seen:
            seen.add(node)
            yield node, grams


def _hashes(n: int, parts: int):
    def run(table: pa.Table) -> pa.Table:
        return ask_counts(table.column("home")[0].as_py(), [g for _, g in _home_sets(table, n)], parts)

    return run


def rare_first(grams: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams of which any similar set has one among its own: the rarest few, if others have them at all."""
    few = len(grams) - -(-percent * len(grams) // 100) + 1
    chosen = np.lexsort((grams, counts))[:few]
    return grams[chosen[counts[chosen] > 0]]


def _keys(n: int, percent: int, parts: int):
    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        schema = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("nodes", pa.binary())])
        counts, packer = Counts(replies), Packer(["keys", "nodes"])
        for node, grams in _home_sets(table, n) if len(replies) else ():
            keys = rare_first(grams, counts.take(spread(grams, parts)), percent)
            packer.hold(spread(keys, parts), keys, np.full(len(keys), node))
        return pa.Table.from_batches(list(packer.flush()), schema)

    return run


def _root(parent: dict, x: int) -> int:
    while (up := parent.get(x, x)) != x:
        parent[x] = parent.get(up, up)
        x = up
    return x


def _edges_of_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few edges that connect all nodes with a common key."""
    held = unpack(batches, keys=np.uint64, nodes=np.int64)
    order = np.argsort(held["keys"], kind="stable")
    keys, nodes = held["keys"][order], held["nodes"][order]
    pairs = np.flatnonzero((keys[1:] == keys[:-1]) & (nodes[1:] != nodes[:-1]))
    edges = np.unique(np.sort(np.stack([nodes[pairs], nodes[pairs + 1]], axis=1), axis=1), axis=0)
    parent: dict[int, int] = {}
    for u, v in edges.tolist():
        a, b = _root(parent, u), _root(parent, v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    linked = [(x, _root(parent, x)) for x in parent]
    yield pa.RecordBatch.from_arrays(
        [pa.array([x for x, _ in linked], pa.int64()), pa.array([y for _, y in linked], pa.int64())], names=["u", "v"]
    )


def link_sets(sets: list[np.ndarray], percent: int) -> list[list[int]]:
    """Groups of the sets connected by a similarity of ``percent`` or more, as positions.

    Each set looks among the smaller ones for those that share enough of its
    locally rarest n-grams; only these are compared with it in full.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, ids, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rarest = np.argsort(counts, kind="stable")
    rank = np.empty(len(counts), np.int32)
    rank[rarest] = np.arange(len(counts))
    keys = np.repeat(np.arange(len(sets)), sizes) * len(counts) + rank[ids]
    keys.sort()  # by set, then from its rarest n-gram on
    own = np.split((keys % len(counts)).astype(np.int32), starts[1:-1])
    first = np.concatenate([[0], np.cumsum(counts[rarest])])
    holders, filled = np.empty(starts[-1], np.int32), first[:-1].copy()  # the sets so far that hold an n-gram
    marked, group = np.zeros(len(counts), bool), np.arange(len(sets))
    for x, grams in enumerate(own):
        size = len(grams)
        few = size - -(-percent * size // 100) + 1
        shared = np.bincount(np.concatenate([holders[first[g] : filled[g]] for g in grams[:few]]), minlength=x)
        holders[filled[grams]] = x
        filled[grams] += 1
        needed = percent * (size + sizes[:x])
        near = np.flatnonzero((shared > 0) & (100 * sizes[:x] >= percent * size) & ((100 + percent) * (shared + size - few) >= needed))
        later = starts[near + 1] - np.searchsorted(keys, near * len(counts) + grams[few - 1], "right")
        near = near[(100 + percent) * (shared[near] + later) >= needed[near]]
        near = near[np.argsort(-shared[near], kind="stable")]
        marked[grams] = True
        step = 1
        while len(near):
            tried, near = near[:step], near[step:]
            common = np.array([np.count_nonzero(marked[own[y]]) for y in tried])
            for g in np.unique(group[tried[(100 + percent) * common >= needed[tried]]]):
                if group[x] == x:
                    group[x] = g
                else:
                    group[group == g] = group[x]
            near = near[group[near] != group[x]]
            step = min(4 * step, 256)
        marked[grams] = False
    by_group = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[by_group])) + 1
    return [x.tolist() for x in np.split(order[by_group], cuts)]


def _verify(n: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        sets = [s for chunk in table.column("text").chunks for s in ngram_sets(chunk, n)]
        u, v = [], []
        for group in link_sets(sets, percent):
            least = min(nodes[i] for i in group)
            u += [nodes[i] for i in group]
            v += [least] * len(group)
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, task_grams: int = 20_000_000,
                   task_sets: int = 10_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents link when their sets of ``n``-word shingles have an
    intersection of at least ``percent`` % of their union; ``component_id`` is
    the smallest doc_id reachable by links, the document itself included.
    Words are runs of other than ASCII white space, A-Z lower-cased.  A text
    of fewer than ``n`` words has all its words as its one shingle; without
    words, or NULL, it has none and links with nothing.

    A candidate group of over ``task_grams`` shingles or ``task_sets`` sets is
    dealt out to several tasks as pairs of blocks, so that no pair of its
    members is missed.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = text_partitions(texts)
    sets = cut_lineage(texts.mapInArrow(_nodes_of(n), "doc_id long, n_shingles long, node long"))
    nodes = sets.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size")
    )

    grouped = homes(texts, parts, -1).groupBy("home")
    counts = count_hashes(grouped.applyInArrow(_hashes(n, parts), HASHES), parts)
    keys = grouped.cogroup(counts.groupBy("home")).applyInArrow(_keys(n, percent, parts), "part int, keys binary, nodes binary")
    edges = deal(keys, parts).mapInArrow(_edges_of_keys, "u long, v long")
    candidates = connected_components(edges).join(nodes, "node")
    tasks = F.greatest(F.sum("size") / F.lit(task_grams), F.count(F.lit(1)) / F.lit(task_sets))
    sizes = candidates.groupBy("root").agg(F.ceil(tasks * 2).cast("int").alias("blocks"))
    placed = candidates.join(sizes, "root").withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (
        placed.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 OR own <> other")
        .select(F.col("first_id").alias("doc_id"), "node", "root", F.least("own", "other").alias("i"),
                F.greatest("own", "other").alias("j"))
    )
    links = (
        texts.join(placed, "doc_id")
        .groupBy("root", "i", "j")
        .applyInArrow(_verify(n, percent), "u long, v long")
    )
    linked = connected_components(links).join(nodes, "node")
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(least, "root").select("node", "component_id")
    named = nodes.join(moved, "node", "left").select(
        "node", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return sets.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85 % or more."""
    return similar_groups(read_table(spark, folder, "documents"), n=4, percent=85)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the one with the smallest doc_id."""
    others = (
        similar_groups(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("_dropped")).distinct()
    )
    return docs.join(others, docs["doc_id"] == others["_dropped"], "left_anti")
