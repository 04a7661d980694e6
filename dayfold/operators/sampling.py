"""Weighted samples of an exact size, drawn where the rows are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.session import cut_lineage

#: Steps of the histogram of priorities for each doubling.
_STEPS = 64


def weighted_sample(rows: DataFrame, weight: str, n: int, seed: int, represented: str) -> DataFrame:
    """Priority sample: ``n`` of the distinct ``rows`` (all, if there are no more), with the weight that each stands for.

    A row's priority is its weight, which must be above 0, divided by a number
    between 0 and 1 that is hashed from the row and the seed.  The rows with the
    n highest priorities are the sample, and the next priority is the least
    weight that a row of it represents; the sum of these weights estimates the
    total without bias.  The same rows give the same sample, however they are
    stored.  A histogram of the priorities shows between which two powers the
    limit lies, so only rows in that narrow range are sorted.
    """
    columns = rows.columns
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11).cast("double") + 0.5) / float(1 << 53)
    drawn = rows.withColumn("_priority", F.col(weight).cast("double") / unit)
    step = F.floor(F.log2("_priority") * _STEPS)
    counts = sorted(((r["step"], r["count"]) for r in drawn.groupBy(step.alias("step")).count().collect()), reverse=True)
    above = 0
    for limit, count in counts:
        if above + count > n:
            break
        above += count
    else:
        return rows.withColumn(represented, F.col(weight).cast("double"))
    order = [F.desc("_priority"), *columns]  # the columns part equal priorities
    near = cut_lineage(drawn.where(step == limit).orderBy(*order).limit(n - above + 1))
    floor = near.agg(F.min("_priority")).first()[0]
    sample = drawn.where(step > limit).unionByName(near.orderBy(*order).limit(n - above))
    return sample.select(*columns, F.greatest(F.col(weight).cast("double"), F.lit(floor)).alias(represented))
