"""Dropping boilerplate lines by their template.

Lines are sorted into a tree of fixed depth, as log parsers do: first by their
number of words, then by their leading words.  Lines in one leaf are instances
of one template if they agree in all words but the variable fields, which are
words with digits: numbers, dates, times and ids.  A template needs enough
constant words with letters, so rows of tables have none, and lines that differ
in any other word are different text.  Every line is also compared word for word.  A line
goes when a document before its own already holds it or its template, and
enough documents hold that at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.sources.tables import read_table

_FIELD = r"[^\s0-9]*+[0-9][^\s]*"
_CONSTANT = r"(?<!\S)[^\s0-9]*\p{L}[^\s0-9]*+(?!\S)"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_templates(texts: DataFrame, min_docs: int, min_words: int, lead: int, passage: int, short_docs: int) -> DataFrame:
    """(doc_id, line, size, template, least) of every line with a letter or digit; ``line`` and ``template`` are hashes.

    Every line has itself as a template.  A line with variable fields has
    another one if ``min_words`` of its words and two thirds of them have letters
    and no digits.  ``least`` documents make a template boilerplate.
    """
    lines = texts.select("doc_id", F.explode(_lines(F.col("text"))).alias("text")).where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    constant = F.when(F.col("text").rlike("[0-9]"), F.regexp_count("text", F.lit(_CONSTANT)))
    counted = lines.select("doc_id", "text", constant.alias("constant"), F.size(F.split(F.trim("text"), r"\s+")).alias("n"))
    words = F.split(F.trim(F.regexp_replace("text", _FIELD, "*")), r"\s+")
    leaf = F.xxhash64("n", F.slice(words, 1, lead))
    template = F.when((F.col("constant") >= min_words) & (3 * F.col("constant") >= 2 * F.col("n")), F.xxhash64(leaf, F.slice(words, lead + 1, F.greatest(F.col("n") - lead, F.lit(0)))))
    # All templates of a document in one place: it counts once for each without another exchange.
    placed = counted.select("doc_id", F.xxhash64("text").alias("line"), F.length("text").alias("size"), "n",
                            template.alias("masked")).repartition("doc_id").distinct()
    itself = F.when(F.col("n") > passage, min(2, min_docs)).when(F.col("n") < min_words, short_docs).otherwise(min_docs)
    each = F.array(F.struct(F.col("line").alias("template"), itself.alias("least")),
                   F.struct(F.col("masked").alias("template"), F.lit(min_docs).alias("least")))
    return placed.select("doc_id", "line", "size", F.inline(each)).where("template IS NOT NULL")


def repeated_lines(docs: DataFrame, min_docs: int = 3, min_words: int = 5, lead: int = 3, passage: int = 50,
                   short_docs: int = 10) -> DataFrame:
    """(doc_id, dropped, copied, held): hashes of lines of each document that earlier ones hold.

    ``dropped`` are boilerplate, ``copied`` stand word for word in an earlier
    document, and ``held`` are those first found in the one earlier document
    that holds most.
    """
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL AND doc_id IS NOT NULL")
    lines = line_templates(texts, min_docs, min_words, lead, passage, short_docs)
    common = (
        lines.groupBy("template", "doc_id").agg(F.max("least").alias("least"))
        .groupBy("template").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_id"), F.max("least").alias("least"))
        .where("n_docs > 1").select("template", "first_id", (F.col("n_docs") >= F.col("least")).alias("often"))
    )
    later = lines.drop("least").join(common, "template").where("doc_id > first_id")
    same = F.col("template") == F.col("line")
    by_line = later.select("doc_id", "line", "size", "first_id", "often", same.alias("same")).repartition("doc_id").groupBy(
        "doc_id", "line", "size").agg(
        F.max("often").alias("often"), F.max("same").alias("same"),
        F.coalesce(F.min(F.when(F.col("same"), F.col("first_id"))), F.min("first_id")).alias("first_id"))
    by_holder = by_line.groupBy("doc_id", "first_id").agg(
        F.collect_list(F.when(F.col("often"), F.col("line"))).alias("dropped"),
        F.collect_list(F.when(F.col("same"), F.col("line"))).alias("copied"),
        F.collect_list("line").alias("held"), F.sum("size").alias("size"))
    return by_holder.groupBy("doc_id").agg(
        F.flatten(F.collect_list("dropped")).alias("dropped"), F.flatten(F.collect_list("copied")).alias("copied"),
        F.max_by("held", F.struct("size", "first_id")).alias("held")).where(F.size("dropped") > 0)


def _without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """(row, text, n_dropped_lines) and the columns of ``repeated``: ``row`` is a document, ``text`` what is left of it.

    As one value, a document's columns can't clash with others.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    joined = rows.join(repeated, F.col("row.doc_id") == F.col("doc_id"), "left")
    lines = _lines(F.col("row.text"))
    kept = F.filter(lines, lambda line: ~F.array_contains("dropped", F.xxhash64(line)))
    changed = F.col("dropped").isNotNull()
    return joined.select("row", F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("row.text")).alias("text"),
                         F.when(changed, F.size(lines) - F.size(kept)).otherwise(0).cast("long").alias("n_dropped_lines"),
                         *[c for c in repeated.columns if c != "doc_id"])


def drop_repeated_lines(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``n_dropped_lines``.

    A template counts as boilerplate from ``min_docs`` documents on; the one
    with the smallest doc_id keeps it.  A line of more than ``passage`` words
    goes from the second document on that holds it word for word, one of fewer
    than ``min_words`` once ``short_docs`` do.  Lines without a letter or digit
    always stay.  Lines end at a line feed; the others stay as they are, in
    order.  Rows that share a doc_id are one document.  A NULL text stays NULL
    and a text may become empty.  Other columns stay, whatever their names; an
    ``n_dropped_lines`` is replaced.
    """
    cut = _without_lines(docs, repeated_lines(docs, **options).select("doc_id", "dropped"))
    return cut.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_dropped_lines"],
                      "n_dropped_lines")


def keep_own_text(docs: DataFrame, copy_share: float = 0.95, **options: int) -> DataFrame:
    """``docs`` without boilerplate lines, and without documents that only repeat earlier ones.

    A document that loses lines goes if no line of its own is left, or if a
    single earlier document holds ``copy_share`` of its characters: its remains
    would no longer be recognised as a copy.  Any other keeps what is left,
    however short.  Documents that lose no line always stay.
    """
    cut = _without_lines(docs, repeated_lines(docs, **options))
    worded = F.filter(_lines(F.col("row.text")), lambda line: line.rlike(r"[\p{L}\p{N}]"))
    own = F.exists(_lines(F.col("text")), lambda line: line.rlike(r"[\p{L}\p{N}]") & ~F.array_contains("copied", F.xxhash64(line)))
    held = F.filter(worded, lambda line: F.array_contains("held", F.xxhash64(line)))
    copied = F.length(F.array_join(held, "")) >= F.lit(copy_share) * F.length(F.array_join(worded, ""))
    kept = cut.where((F.col("n_dropped_lines") == 0) | own & ~copied | F.col("text").isNull())
    return kept.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def lines_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many were dropped."""
    docs = read_table(spark, folder, "documents")
    return drop_repeated_lines(docs.select("doc_id", "text"))
