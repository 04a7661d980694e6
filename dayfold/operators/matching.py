"""Taking pairs so that no row is in two of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayfold.session import cut_lineage


def best_pairs_first(pairs: DataFrame, one: Sequence[str], other: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The pairs that remain if the first one in ``order`` is taken, then the next whose rows are both free, and so on.

    ``one`` and ``other`` name the columns that identify the rows of a pair, and
    ``order`` must leave no ties.  A pair that comes first for both of its rows
    is taken whatever happens elsewhere, so each round takes all such pairs at
    once and drops those that share a row with them.  That gives the same
    result as going through all pairs in order, and every round takes one at
    least; with orders that aren't made up against it, few rounds do.
    """
    taken = []
    left = cut_lineage(pairs)
    while not left.isEmpty():
        ranks = {name: F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) for name, keys in (("_one", one), ("_other", other))}
        now = cut_lineage(left.withColumns(ranks).where("_one = 1 AND _other = 1").drop("_one", "_other"))
        taken.append(now)
        left = cut_lineage(left.join(now.select(*one), list(one), "left_anti").join(now.select(*other), list(other), "left_anti")
                           .select(*pairs.columns))
    out = taken.pop() if taken else left
    for rows in taken:
        out = out.unionByName(rows)
    return out
