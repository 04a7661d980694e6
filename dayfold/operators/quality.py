"""Constraints re-expressed as data-quality checks that return violating rows.

Parquet tables accept no PRIMARY KEY, UNIQUE, FOREIGN KEY or CHECK, so each
constraint becomes a job over existing data.  All checks are aggregations
with map-side combining or anti-joins; none collects a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, key: str, all_columns: Sequence[str] | None = None) -> DataFrame:
    """Key values that are NULL or repeated, with occurrences and whether all copies are identical."""
    cols = list(all_columns or df.columns)
    groups = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(F.struct(*cols)).alias("_versions"),
    )
    return groups.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
        key, "occurrences", (F.col("_versions") == 1).alias("identical_copies")
    )


def check_unique(df: DataFrame, column: str, id_column: str | None = None) -> DataFrame:
    """Non-NULL values used by more than one row; NULLs are exempt."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if id_column:
        aggs.append(F.count_distinct(id_column).alias("ids"))
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(*aggs).where(F.col("rows") > 1)


def check_not_null(df: DataFrame, id_column: str, columns: Sequence[str]) -> DataFrame:
    """One row per (row, NULL column): ``id_column, column_name``."""
    parts = F.explode(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    ).alias("column_name")
    return df.select(id_column, parts).where(F.col("column_name").isNotNull())


def check_foreign_key(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    parents = parent.select(F.col(pk).alias("_pk")).distinct()
    return child.where(F.col(fk).isNotNull()).join(parents, F.col(fk) == F.col("_pk"), "left_anti")


def check_condition(df: DataFrame, rule: Column) -> DataFrame:
    """Rows where ``rule`` is false; NULL passes, as a CHECK constraint does."""
    return df.where(~F.coalesce(rule, F.lit(True)))


def rule_violations(df: DataFrame, id_column: str, rules: Mapping[str, Column]) -> DataFrame:
    """One row per violated (row, rule): ``rule_name, row_id``; NULL rule results pass."""
    flags = F.explode(
        F.array(*[F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules.items()])
    ).alias("rule_name")
    return (
        df.select(F.col(id_column).alias("row_id"), flags)
        .where(F.col("rule_name").isNotNull())
        .select("rule_name", "row_id")
    )


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Violating-row counts of several row rules in one aggregation: ``rule_name, violating_rows``."""
    counts = df.agg(*[F.count_if(~F.coalesce(cond, F.lit(True))).alias(f"r{i}") for i, cond in enumerate(rules.values())])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("rule_name"), F.col(f"r{i}").alias("violating_rows"))
                  for i, name in enumerate(rules)])
    ).alias("r")
    return counts.select(stacked).select("r.rule_name", "r.violating_rows")


def repeated_key_rows(df: DataFrame, key: str, null_violates: bool = True) -> DataFrame:
    """Rows whose key is repeated (and NULL keys when ``null_violates``); every copy counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = counts.where((F.col("_n") > 1) | (F.col(key).isNull() if null_violates else F.lit(False)))
    return bad.select(F.sum("_n").alias("violating_rows"))
