"""Deterministic hash keys for shortages and the star-schema dimensions.

All keys are native ``md5`` expressions, so they stay inside whole-stage
code generation (no Python worker round trip per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_key(drug_name: str | Column = "drug_name",
               manufacturer_name: str | Column = "manufacturer_name",
               ndc: str | Column = "ndc") -> Column:
    """Shortage key: lower-case hex MD5 of ``lower(drug + '_' + manufacturer + '_' + ndc)``.

    A NULL part is written as the text ``None`` before lower-casing, so names
    differing only in letter case share a key.  Spaces are kept.
    """
    parts = [F.coalesce(_c(x), F.lit("None")) for x in (drug_name, manufacturer_name, ndc)]
    return F.md5(F.lower(F.concat_ws("_", *parts)))


def drug_key(drug_name: str | Column = "drug_name", ndc: str | Column = "ndc") -> Column:
    """Drug dimension id: MD5 of the non-NULL parts of (name, ndc) joined by ``_``; case kept."""
    return F.md5(F.concat_ws("_", _c(drug_name), _c(ndc)))


def manufacturer_key(manufacturer_name: str | Column = "manufacturer_name") -> Column:
    """Manufacturer dimension id: MD5 of the exact name; NULL for a NULL name."""
    return F.md5(_c(manufacturer_name))
