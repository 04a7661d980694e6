"""Nested-data operators: flatten structs into dotted columns, profile columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(path: list[str]) -> str:
    return ".".join(f"`{p}`" for p in path)


def _leaves(dtype: T.DataType, path: list[str]) -> list[list[str]]:
    if isinstance(dtype, T.StructType):
        out: list[list[str]] = []
        for f in dtype.fields:
            out.extend(_leaves(f.dataType, [*path, f.name]))
        return out
    return [path]


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Replace nested struct columns by one column per leaf, named by its dotted path.

    Arrays stay whole.  The result is one ``select`` of aliased field
    accesses, so it stays inside code generation and prunes unused leaves.
    """
    cols = []
    for f in df.schema.fields:
        for path in _leaves(f.dataType, [f.name]):
            cols.append(F.col(_quote(path)).alias(sep.join(path)))
    return df.select(*cols)


def column_profile(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """One row per column: ``column_name, non_null_count, total_rows``.

    All counts come from a single aggregation pass; an empty array counts as
    a value.
    """
    names = [c for c in df.columns if c not in exclude]
    aggs = [F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(names)]
    totals = df.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null_count"))
                  for i, c in enumerate(names)])
    ).alias("p")
    return totals.select(stack, "total_rows").select("p.column_name", "p.non_null_count", "total_rows")


def explode_keep_empty(df: DataFrame, column: str) -> DataFrame:
    """Explode an array column; an empty or NULL array keeps one row with NULL."""
    return df.withColumn(column, F.explode_outer(column))


def explode_rows(df: DataFrame, column: str) -> DataFrame:
    """Explode an array column; empty and NULL arrays give no row."""
    return df.withColumn(column, F.explode(column))
