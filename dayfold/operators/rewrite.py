"""Table changes that Parquet tables do not support in place, as DataFrame rewrites.

``UPDATE``, ``DELETE``, dropping a column and changing a column's type are
expressed as one projection or filter over the old rows; the caller writes
the result to a new location (never the path the plan reads).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """UPDATE t SET c = e [WHERE p]: every assignment sees the old row; NULL p changes nothing."""
    if where is None:
        return df.withColumns({c: e.cast(df.schema[c].dataType) for c, e in assignments.items()})
    hit = F.coalesce(where, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, e.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, e in assignments.items()}
    )


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """DELETE FROM t WHERE p: rows where p is NULL stay."""
    return df.where(~F.coalesce(where, F.lit(False)))


def change_column_type(df: DataFrame, column: str, new_type: str) -> DataFrame:
    """ALTER COLUMN ... TYPE: cast in place; a value that does not fit fails the job."""
    return df.withColumn(column, F.col(column).cast(new_type))


def drop_column(df: DataFrame, column: str) -> DataFrame:
    return df.drop(column)
