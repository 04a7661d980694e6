"""Counts below each member of a hierarchy, against walking every line."""

from __future__ import annotations

import random

import pytest

from dayfold.operators import hierarchy


def walked(steps):
    """The expected counts, by a breadth-first walk down from every member."""
    under = {}
    for below, above in steps:
        if None not in (below, above) and below != above:
            under.setdefault(above, set()).add(below)
    out = {}
    for top in under:
        depth, level, frontier = {top: 0}, 0, {top}
        while frontier:
            level += 1
            frontier = {b for a in frontier for b in under.get(a, ()) if b not in depth}
            depth.update(dict.fromkeys(frontier, level))
        out[top] = (len(under[top]), len(depth) - 1, max(depth.values()))
    return out


def counted(spark, steps):
    rows = hierarchy.totals_below(spark.createDataFrame(steps, "below long, above long")).collect()
    assert len({r["id"] for r in rows}) == len(rows)
    return {r["id"]: (r["direct"], r["total"], r["levels"]) for r in rows}


def random_steps(seed: int):
    """Trees, some with second superiors, one loop, and one tree that hangs below the loop."""
    rng = random.Random(seed)
    steps = [(i, rng.randrange(max(0, i - 9), i)) for i in range(1, 60)]
    steps += [(i, rng.randrange(100, i)) for i in range(101, 140)]
    steps += [(rng.randrange(101, 140), rng.randrange(100, 140)) for _ in range(3)]
    steps += [(200, 201), (201, 202), (202, 200), (203, 201), (204, 203), (205, 203)]
    return steps + steps[:7] + [(5, None), (None, 5), (7, 7)]


@pytest.mark.parametrize("seed", [1, 2])
def test_trees_second_superiors_and_loops(spark, seed):
    steps = random_steps(seed)
    assert counted(spark, steps) == walked(steps)


def test_second_superior_in_another_tree(spark):
    steps = [(2, 1), (3, 2), (3, 11), (11, 10), (4, 3), (21, 20)]
    assert counted(spark, steps) == walked(steps)


def test_no_steps(spark):
    assert counted(spark, []) == {}


def test_a_long_line_builds_no_pairs(spark, monkeypatch):
    """300 members in one line would make 44,850 pairs."""
    given = []
    pairs = hierarchy.all_pairs_below
    monkeypatch.setattr(hierarchy, "all_pairs_below", lambda steps: given.append(steps.count()) or pairs(steps))
    steps = [(i + 1, i) for i in range(299)]
    assert counted(spark, steps) == {i: (1, 299 - i, 299 - i) for i in range(299)}
    assert given == [0]
