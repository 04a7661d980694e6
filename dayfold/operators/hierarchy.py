"""Sizes and depths of everything below each member of a hierarchy.

A hierarchy is a table of steps (below, above).  In a plain tree the members
below someone are counted by sums, with one row per member however deep the
tree is.  Only where members have several superiors, or lines form a loop, can
one member be reached in several ways; there the distinct pairs are built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.session import cut_lineage


def all_pairs_below(steps: DataFrame) -> DataFrame:
    """(below, above, levels): everyone's superiors at any depth, by the shortest way up.

    Each round joins the ways found so far with themselves, so the number of
    rounds grows with the logarithm of the depth.  Loops end by themselves, as
    nobody is put above themselves.
    """
    ways, known = cut_lineage(steps.select("below", "above", F.lit(1).alias("levels")).distinct()), -1
    while (found := ways.count()) != known:
        known = found
        up = ways.select(F.col("below").alias("above"), F.col("above").alias("top"), F.col("levels").alias("more"))
        longer = ways.join(up, "above").where("below <> top").select("below", F.col("top").alias("above"), (F.col("levels") + F.col("more")).alias("levels"))
        ways = cut_lineage(ways.unionByName(longer).groupBy("below", "above").agg(F.min("levels").alias("levels")))
    return ways


def _tree_totals(steps: DataFrame) -> DataFrame:
    """(id, superiors, direct, root, size, levels) of each member, following single superiors only.

    After round k, ``up`` is the superior 2^k steps above, and ``size`` and
    ``levels`` cover the members less than 2^k steps below, oneself included.
    Members with several superiors count as roots.  ``root`` is NULL on and
    below a loop: only there does ``up`` never run out.
    """
    ups = steps.groupBy(F.col("below").alias("id")).agg(F.count(F.lit(1)).alias("superiors"), F.min("above").alias("up"))
    downs = steps.groupBy(F.col("above").alias("id")).agg(F.count(F.lit(1)).alias("direct"))
    up = F.when(F.col("superiors") == 1, F.col("up"))
    members = cut_lineage(ups.join(downs, "id", "full_outer").select(
        "id", F.coalesce("superiors", F.lit(0)).alias("superiors"), F.coalesce("direct", F.lit(0)).alias("direct"), up.alias("up"),
        F.when(up.isNull(), F.col("id")).alias("root"), F.lit(1).cast("bigint").alias("size"), F.lit(0).alias("levels"),
    ))
    distance, known = 1, -1
    while (climbing := members.where("up IS NOT NULL").count()) not in (0, known):
        known = climbing
        open_ = members.where("up IS NOT NULL")
        gained = open_.groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("more"), (F.max("levels") + distance).alias("deep"))
        above = members.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("root").alias("top"))
        moved = open_.select("id", "up").join(above, "up").select("id", "next", "top")
        members = cut_lineage(members.join(moved, "id", "left").join(gained, "id", "left").select(
            "id", "superiors", "direct", F.col("next").alias("up"), F.coalesce("root", "top").alias("root"),
            (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"), F.greatest("levels", "deep").alias("levels"),
        ))
        distance *= 2
    return members.drop("up")


def totals_below(steps: DataFrame) -> DataFrame:
    """(id, direct, total, levels) for each member of ``steps`` (below, above) with someone below.

    ``direct`` counts the members one step below and ``total`` those at any
    depth, each once; ``levels`` is the most steps down to any of them, taking
    the shortest way.  Repeated steps, NULLs and steps to oneself change nothing.
    """
    steps = cut_lineage(steps.select("below", "above").where("below <> above").distinct())
    members = _tree_totals(steps)
    # Trees in which a member can be reached in several ways: below members
    # with several superiors, and around those superiors.
    several = members.where("superiors > 1").select(F.col("id").alias("below"))
    beside = steps.join(several, "below", "left_semi").select(F.col("above").alias("id")).distinct()
    tangled = several.select(F.col("below").alias("root")).unionByName(members.join(beside, "id", "left_semi").select("root")).distinct()
    plain = members.where("root IS NOT NULL").join(tangled, "root", "left_anti")
    woven = members.where("root IS NULL").select("id").unionByName(members.join(tangled, "root", "left_semi").select("id"))
    pairs = all_pairs_below(steps.join(woven.select(F.col("id").alias("below")), "below", "left_semi"))
    counted = pairs.groupBy(F.col("above").alias("id")).agg(
        F.count(F.when(F.col("levels") == 1, 1)).alias("direct"), F.count(F.lit(1)).alias("total"), F.max("levels").alias("levels")
    )
    return plain.where("direct > 0").select("id", "direct", (F.col("size") - 1).alias("total"), "levels").unionByName(counted)
