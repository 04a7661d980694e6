"""Conditional, conversion and session functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def if_(cond: Column, a, b) -> Column:
    """IF(p, a, b): a when p is true, else b (NULL p gives b)."""
    return F.when(cond, a).otherwise(b)


def ifnull(x: str | Column, v) -> Column:
    return F.coalesce(_c(x), v if isinstance(v, Column) else F.lit(v))


def to_base(n: str | Column, base: int) -> Column:
    """Digits of a non-negative integer in base 2, 8 or 16 (upper case), no leading zeros."""
    v = _c(n)
    if base == 2:
        return F.bin(v)
    if base == 16:
        return F.upper(F.hex(v))
    return F.conv(v.cast("string"), 10, base)


def audit_columns() -> dict[str, Column]:
    """Who loaded rows, into which database, on which engine version, and when.

    ``loaded_at`` is evaluated once per query, so every row of a run shares it.
    """
    loaded_at = F.localtimestamp()
    return {
        "loaded_by": F.current_user(),
        "database_name": F.current_database(),
        "engine_version": F.version(),
        "loaded_at": loaded_at,
        "load_date": F.to_date(loaded_at),
        "load_time": loaded_at - F.to_date(loaded_at).cast("timestamp_ntz"),
    }
