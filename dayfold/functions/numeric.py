"""Math functions that return NULL instead of an error, NaN or infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(x: Column) -> Column:
    """NULL for NaN and infinities."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(math.inf)), x)


def sign_int(x: str | Column) -> Column:
    """SIGN as -1, 0 or 1 (Spark's ``sign`` returns a double)."""
    return F.sign(_c(x)).cast("int")


def truncate(x: str | Column, decimals: int) -> Column:
    """TRUNCATE: cut to ``decimals`` places toward zero."""
    v = _c(x)
    return F.when(v >= 0, F.floor(v, F.lit(decimals))).otherwise(F.ceil(v, F.lit(decimals)))


def int_div(a: str | Column, b: str | Column) -> Column:
    """a DIV b toward zero; NULL when b is 0."""
    return F.try_divide(_c(a), F.nullif(_c(b), F.lit(0))).cast("bigint")


def safe_sqrt(x: str | Column) -> Column:
    v = _c(x)
    return F.when(v >= 0, F.sqrt(v))


def safe_log(x: str | Column, base: float | None = None) -> Column:
    """Natural log, or log to ``base``; NULL for x <= 0 and for bases without a logarithm (1, 0, negative)."""
    v = _c(x)
    if base is not None and (base <= 0 or base == 1):
        return F.lit(None).cast("double")
    out = F.ln(v) if base is None else F.log(float(base), v)
    return F.when(v > 0, out)


def safe_log10(x: str | Column) -> Column:
    v = _c(x)
    return F.when(v > 0, F.log10(v))


def safe_log2(x: str | Column) -> Column:
    v = _c(x)
    return F.when(v > 0, F.log2(v))


def safe_asin(x: str | Column) -> Column:
    v = _c(x)
    return F.when(F.abs(v) <= 1, F.asin(v))


def safe_acos(x: str | Column) -> Column:
    v = _c(x)
    return F.when(F.abs(v) <= 1, F.acos(v))


def safe_cot(x: str | Column) -> Column:
    """COT as cos/sin; NULL at zero."""
    v = _c(x)
    return F.when(v != 0, finite(F.cos(v) / F.sin(v)))


def safe_exp(x: str | Column) -> Column:
    return finite(F.exp(_c(x)))


def safe_tan(x: str | Column) -> Column:
    return finite(F.tan(_c(x)))
