"""Quantified comparisons (``x op ALL (subquery)``, ``x op ANY (subquery)``).

Spark has no ALL / ANY syntax.  The subquery is reduced to one summary row
(row count, non-NULL count, minimum, maximum) with a partial aggregation and
cross-joined as a one-row broadcast, then each predicate follows SQL's
three-valued rules exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subquery_summary(values: DataFrame, column: str) -> DataFrame:
    """One row: ``_n`` rows, ``_nn`` non-NULL values, ``_lo`` min, ``_hi`` max."""
    return values.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(column).alias("_nn"),
        F.min(column).alias("_lo"),
        F.max(column).alias("_hi"),
    )


def with_summary(df: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Attach the one-row summary of ``values.column`` to every row (a one-row broadcast)."""
    return df.crossJoin(F.broadcast(subquery_summary(values, column)))


def _holds_for_all(x: Column, broken: Column) -> Column:
    """A comparison of ``x`` with every value, given whether some value breaks it."""
    return (
        F.when(F.col("_n") == 0, F.lit(True))
        .when(broken, F.lit(False))
        .when(x.isNull() | (F.col("_nn") < F.col("_n")), F.lit(None).cast("boolean"))
        .otherwise(F.lit(True))
    )


def _holds_for_any(x: Column, met: Column) -> Column:
    """A comparison of ``x`` with at least one value, given whether some value meets it."""
    return (
        F.when(F.col("_n") == 0, F.lit(False))
        .when(met, F.lit(True))
        .when(x.isNull() | (F.col("_nn") < F.col("_n")), F.lit(None).cast("boolean"))
        .otherwise(F.lit(False))
    )


def greater_than_all(x: Column) -> Column:
    """``x > ALL (S)`` over a row carrying the summary of S."""
    return _holds_for_all(x, x <= F.col("_hi"))


def greater_than_any(x: Column) -> Column:
    """``x > ANY (S)`` over a row carrying the summary of S."""
    return _holds_for_any(x, x > F.col("_lo"))


def less_than_all(x: Column) -> Column:
    """``x < ALL (S)``."""
    return _holds_for_all(x, x >= F.col("_lo"))


def less_than_any(x: Column) -> Column:
    """``x < ANY (S)``."""
    return _holds_for_any(x, x < F.col("_hi"))


def at_least_all(x: Column) -> Column:
    """``x >= ALL (S)``."""
    return _holds_for_all(x, x < F.col("_hi"))


def at_least_any(x: Column) -> Column:
    """``x >= ANY (S)``."""
    return _holds_for_any(x, x >= F.col("_lo"))


def at_most_all(x: Column) -> Column:
    """``x <= ALL (S)``."""
    return _holds_for_all(x, x > F.col("_lo"))


def at_most_any(x: Column) -> Column:
    """``x <= ANY (S)``."""
    return _holds_for_any(x, x <= F.col("_hi"))


def equal_to_all(x: Column) -> Column:
    """``x = ALL (S)``.  ``x = ANY (S)`` is ``IN``, a semi join."""
    return _holds_for_all(x, (x != F.col("_lo")) | (x != F.col("_hi")))


def different_from_any(x: Column) -> Column:
    """``x <> ANY (S)``.  ``x <> ALL (S)`` is ``NOT IN``, an anti join."""
    return _holds_for_any(x, (x != F.col("_lo")) | (x != F.col("_hi")))
