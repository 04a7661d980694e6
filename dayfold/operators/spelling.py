"""Finding texts that are a few typing errors apart, without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(text: Column, i: Column) -> Column:
    """The text without its i-th character; all of it for 0."""
    return F.when(i == 0, text).otherwise(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def shortened(text: Column) -> Column:
    """Hashes of the text and of what is left of it without one or two characters."""
    places = F.sequence(F.lit(0), F.length(text))
    # The later character goes first, so the earlier one's place doesn't change.
    return F.array_distinct(F.flatten(F.transform(places, lambda j: F.transform(
        F.sequence(F.lit(0), F.greatest(j - 1, F.lit(0))), lambda i: F.xxhash64(_without(_without(text, j), i))))))


def close_pairs(texts: DataFrame, text: str, within: list[str]) -> DataFrame:
    """(within, a, b, errors) for all pairs a < b of different ``text`` one or two errors apart that agree in ``within``.

    An error is a character inserted, deleted or replaced.  Two texts at most
    two errors apart become equal if up to two characters are taken from each,
    so only texts that share such a remainder are compared.  ``texts`` has each
    text once.  A text of n characters has about n * n / 2 remainders.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # A few texts have very many remainders: they are spread before, not after.
    sides = texts.repartition(parts, text).select(*within, F.col(text).alias("a"), F.explode(shortened(F.col(text))).alias("_rest"))
    other = sides.withColumnRenamed("a", "b")
    # Remainders take hundreds of times the room of their texts, by which Spark would judge them small enough to broadcast.
    pairs = sides.join(other.hint("merge"), [*within, "_rest"]).where("a < b").select(*within, "a", "b").distinct()
    return pairs.withColumn("errors", F.levenshtein("a", "b")).where("errors <= 2")
