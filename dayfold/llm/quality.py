"""Quality rules whose cutoffs follow the documents of the same language and source.

Fixed cutoffs that suit one source reject another's ordinary pages.  Here each
(language, source) group gets its own: quantile sketches of every measure are
built per group, and a document is rejected when a measure lies far outside
the group's middle half.  This holds for groups of any size, so a verdict
depends neither on other sources nor on how many documents there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.llm.textbytes import SPACE, SpanHasher, mix, text_blocks, word_ngrams, word_spans
from dayfold.session import cut_lineage
from dayfold.sources.tables import read_table

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A measure and how far from its group's middle half it may lie.

    ``slack`` is the least distance allowed from the quartiles, so that a
    group whose documents are few or all alike doesn't reject a small difference.
    """

    name: str
    value: Column
    slack: float
    low: bool = False


def adaptive_rules() -> list[Rule]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        Rule("symbols_per_word", F.col("n_symbols") / words, 0.1),
        Rule("chars_per_word", F.col("word_chars") / words, 3.0, low=True),
        Rule("dup_lines_per_word", F.col("n_dup_lines") / words, 0.05),
    ]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True for every entry that occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _block_measures(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    n = len(offsets) - 1
    starts, ends, first = word_spans(data, offsets)
    hashed = SpanHasher(data)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))

    grams, at, bounds = word_ngrams(hashed(starts, ends), first, 8, short=False)
    again = at[_repeated(grams + np.repeat(salt, np.diff(bounds)))]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.subtract.at(cover, again + 8, 1)
    repeat_words = per_text(np.cumsum(cover)[:-1] > 0, first)

    breaks = np.flatnonzero(data == 10)
    text = np.repeat(np.arange(n), np.diff(first))
    line = np.searchsorted(breaks, starts)
    new = np.ones(len(starts), bool)
    new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    text, line = text[new], line[new]
    edges = np.concatenate([[-1], breaks, [len(data)]])
    lines = hashed(np.maximum(edges[line] + 1, offsets[text]), np.minimum(edges[line + 1], offsets[text + 1]))
    lines += salt[text]
    order = np.argsort(lines)
    copies = order[1:][lines[order][1:] == lines[order][:-1]]

    return [
        np.diff(first),
        per_text(((data & 0xC0) != 0x80) & ~SPACE[data], offsets),
        per_text(_SYMBOL[data], offsets),
        np.bincount(text[copies], minlength=n),
        repeat_words,
    ]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            values = _block_measures(data, offsets)
            rest = batch.slice(row, len(offsets) - 1).drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, *[pa.array(v, pa.int64()) for v in values]], names=[*rest.schema.names, *MEASURES]
            )


def measure_texts(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per document: ``keys`` and the counts of its whole text.

    Words are runs of other than ASCII white space.  ``word_chars`` counts
    code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in 8-word windows that the text holds more
    than once.  A NULL text counts as empty.
    """
    chosen = docs.select(*keys, F.col("text").cast("string").alias("text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name != "text")
    return chosen.mapInArrow(_measure, f"{kinds}, " + ", ".join(f"{m} long" for m in MEASURES))


#: Buckets of a sketch end at the powers of this: how exact a quantile is.
_WIDTH = 1.01


def quartiles(measures: DataFrame, rules: list[Rule]) -> DataFrame:
    """(lang, source) and an array of the lower and the upper quartile for each rule, named after it.

    A sketch counts the values in buckets of fixed relative width.  Such counts
    add up to the same whatever the order and the number of tasks, so verdicts
    never change between runs.  Groups send one row for each bucket at most.
    """
    values = F.array(*[F.struct(F.lit(r.name).alias("rule"), r.value.cast("double").alias("value")) for r in rules])
    bucket = F.when(F.col("value") > 0, F.ceil(F.log(F.col("value")) / math.log(_WIDTH)).cast("int"))
    counted = measures.select("lang", "source", F.inline(values)).groupBy("lang", "source", "rule", bucket.alias("bucket")).count()
    group = Window.partitionBy("lang", "source", "rule")
    placed = counted.select("*", F.sum("count").over(group.orderBy(F.col("bucket").asc_nulls_first())).alias("upto"),
                            F.sum("count").over(group).alias("n"))
    end = F.coalesce(F.pow(F.lit(_WIDTH), F.col("bucket")), F.lit(0.0))

    def quartile(rule: Rule, k: int) -> Column:
        return F.min(F.when((F.col("rule") == rule.name) & (4 * F.col("upto") >= k * F.col("n")), end))

    return placed.groupBy("lang", "source").agg(*[F.array(quartile(r, 1), quartile(r, 3)).alias(r.name) for r in rules])


def _limits(rule: Rule, spread: float) -> list[Column]:
    low, high = F.get(rule.name, F.lit(0)), F.get(rule.name, F.lit(1))
    room = F.greatest(F.lit(spread) * (high - low), F.lit(rule.slack))
    return [(low - room).alias(f"{rule.name}_low"), (high + room).alias(f"{rule.name}_high")]


def judge(measures: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, spread: float = 3.0,
          rules: list[Rule] | None = None) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows of measures with ``lang`` and ``source``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows.  The other documents
    set the cutoffs: a measure fails beyond ``spread`` times the distance
    between the quartiles of its group (or the rule's slack, if larger).
    NULL is a language and a source like any other.
    """
    rules = rules or adaptive_rules()
    failed = (F.col("n_words") < min_words) | (
        F.lit(100) * F.col("n_repeat_words") > F.lit(max_repeat_percent) * F.col("n_words")
    )
    judged = measures.withColumn("base_failed", failed)
    cutoffs = quartiles(judged.where(~F.col("base_failed")), rules).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[c for r in rules for c in _limits(r, spread)])
    fits = F.lit(True)
    for r in rules:
        fits &= r.value <= F.col(f"{r.name}_high")
        if r.low:
            fits &= r.value >= F.col(f"{r.name}_low")
    joined = judged.join(
        cutoffs, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    return joined.select(*judged.columns, (~F.col("base_failed") & F.coalesce(fits, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, folder, "documents")
    judged = judge(cut_lineage(measure_texts(docs, ["doc_id", "lang", "source"])))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the quality rules, with all their columns.

    Rows are told apart by ``doc_id``; rows that share one are kept or
    dropped together, and kept only if each of their texts passes.
    """
    judged = judge(cut_lineage(measure_texts(docs, ["doc_id", "lang", "source"])))
    rejected = judged.where(~F.col("kept")).select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["_rejected"]), "left_anti")
