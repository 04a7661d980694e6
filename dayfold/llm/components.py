"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.session import cut_lineage


def _toward_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node ``u`` to the least of them and ``u``.

    ``larger``: only the neighbours above ``u`` are moved; otherwise only those
    below it, and ``u`` itself.
    """
    if larger:
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = around.groupBy("u").agg(F.min("v").alias("m"))
    moved = around.join(least, "u").withColumn("m", F.least("m", "u"))
    if larger:
        out = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))
        )
    return out.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (u, v); root is the component's least node.

    Each round moves all edges toward the least node they can see, in two
    aggregations and joins; the number of rounds grows with the logarithm of
    the longest path.  No node's neighbours are ever gathered in one place.
    Edges from a node to itself or with a NULL end are ignored.
    """
    edges = cut_lineage(edges.select("u", "v").where("u <> v").distinct())
    before = None
    while True:
        edges = cut_lineage(_toward_least(_toward_least(edges, larger=True), larger=False))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = now
