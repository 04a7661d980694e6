"""Samples of about a given size that are the same for the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about(rows: DataFrame, wanted: int, *keys: str) -> DataFrame:
    """About ``wanted`` of the rows, or all if there are fewer, chosen by a hash of ``keys``.

    Every task picks its own, so nothing is gathered in one place.  Rows with
    equal keys are in the sample or out of it together.
    """
    total = rows.count()
    if total <= wanted:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(1 << 30)) < int((1 << 30) * wanted / total))
