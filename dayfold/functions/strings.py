"""String functions with SQL-notebook semantics on top of Spark built-ins.

Where a familiar SQL name means something else in Spark, the helper follows
the documented meaning: ``byte_length`` counts UTF-8 bytes (Spark's
``length`` counts characters), ``field`` is a 1-based list position, and
``insert`` leaves the text unchanged when the position lies outside it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_length(c: str | Column) -> Column:
    """Length in characters."""
    return F.char_length(_c(c)).cast("int")


def byte_length(c: str | Column) -> Column:
    """LENGTH: length in UTF-8 bytes ('né' gives 3)."""
    return F.octet_length(_c(c)).cast("int")


def field(x: str | Column, *values: str) -> Column:
    """FIELD: 1-based position of x among ``values``; 0 when absent or NULL."""
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in values]), _c(x)), F.lit(0)).cast("int")


def find_in_set(x: str | Column, csv_list: str) -> Column:
    """FIND_IN_SET: position in a comma-separated list; 0 when absent, NULL for NULL."""
    return F.find_in_set(_c(x), F.lit(csv_list)).cast("int")


def format_number(x: str | Column, decimals: int) -> Column:
    """FORMAT: comma thousands separators and ``decimals`` places, halves rounded up."""
    return F.format_number(F.round(_c(x), decimals), decimals)


def insert(s: str | Column, pos: int, length: int, new: str) -> Column:
    """INSERT: replace ``length`` characters at 1-based ``pos``; unchanged when pos is outside."""
    col = _c(s)
    return F.when(
        (F.lit(pos) >= 1) & (F.char_length(col) >= F.lit(pos)),
        F.overlay(col, F.lit(new), F.lit(pos), F.lit(length)),
    ).otherwise(col)


def strcmp(a: str | Column, b: str | Column) -> Column:
    """STRCMP: -1, 0 or 1 by code-point order; NULL when either side is NULL."""
    x, y = _c(a), _c(b)
    return F.when(x < y, F.lit(-1)).when(x > y, F.lit(1)).when(x == y, F.lit(0)).cast("int")


def first_code(s: str | Column) -> Column:
    """ASCII: code of the first character, 0 for the empty text."""
    return F.ascii(_c(s)).cast("int")


def first_word(s: str | Column) -> Column:
    """Trimmed text up to its first space (all of it when there is none)."""
    return F.substring_index(F.trim(_c(s)), " ", 1)


def space(n: int | Column) -> Column:
    """SPACE: n spaces."""
    return F.repeat(F.lit(" "), n if isinstance(n, Column) else F.lit(n))


def left(s: str | Column, n: int) -> Column:
    return F.left(_c(s), F.lit(n))


def right(s: str | Column, n: int) -> Column:
    return F.right(_c(s), F.lit(n))


def substring(s: str | Column, pos: int, length: int) -> Column:
    """MID / SUBSTR / SUBSTRING: ``length`` characters from 1-based ``pos`` (0 acts as 1, negative counts from the end)."""
    return F.substring(_c(s), pos or 1, length)


def pad_left(s: str | Column, width: int, pad: str = "0") -> Column:
    """Text filled up to ``width`` characters from the left; longer text stays whole."""
    return F.lpad(_c(s), F.greatest(F.length(_c(s)), F.lit(width)), F.lit(pad))


def binary(s: str | Column) -> Column:
    """BINARY s: the UTF-8 bytes, for byte-exact (case- and accent-sensitive) comparison."""
    return _c(s).cast("binary")


def fixed_width(s: str | Column, width: int, pad: str = " ") -> Column:
    """Cut or right-pad text to exactly ``width`` characters (NULL becomes blanks)."""
    return F.rpad(F.coalesce(_c(s), F.lit("")), width, pad)
