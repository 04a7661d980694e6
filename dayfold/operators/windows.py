"""Whole-table window functions without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY ...)`` and friends have no PARTITION BY, which
Spark runs in one task.  These helpers compute the same results in a
distributed way:

* :func:`prefix_sums` range-partitions rows by the ordering, computes
  running sums inside each range partition, and adds the totals of all
  earlier partitions.  Only one row per partition (a bounded, small table)
  is broadcast.
* :func:`grouped_prefix_sums` does the same within groups, for groups too large for one task.
* :func:`global_row_number` numbers rows 1..n, each range partition in place.
* :func:`value_ranks` first collapses rows to one row per distinct value
  (map-side combined, so a value shared by a third of all rows becomes one
  row), ranks the distinct values with :func:`prefix_sums`, and joins the
  ranks back to the rows.  It yields RANK, DENSE_RANK and the RANGE-framed
  running total, where ties share a result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayfold.session import cut_lineage


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def prefix_sums(df: DataFrame, order: Sequence[Column], sums: Mapping[str, str | Column],
                num_partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``sums`` (output name -> input column) in ``order``.

    Rows whose ordering keys are equal land in the same range partition; the
    running sum among such ties follows the local sort order, so callers
    that need tie-sharing sums should pass distinct keys.

    With more than one range partition, the locally summed rows are
    checkpointed (a reliable copy in the checkpoint folder) before the
    partition totals are taken from them: the partition ids and local sums
    are then fixed, even if a lost executor forces recomputation.
    """
    n = _partitions(df, num_partitions)
    inputs = {name: (F.col(c) if isinstance(c, str) else c) for name, c in sums.items()}
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    local_w = (
        Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole_w = Window.partitionBy("_pid")
    local = ranged.withColumns(
        {
            **{f"_l_{name}": F.sum(col).over(local_w) for name, col in inputs.items()},
            **{f"_t_{name}": F.sum(col).over(whole_w) for name, col in inputs.items()},
        }
    )
    if n > 1:
        local = cut_lineage(local)
    totals = local.select("_pid", *[f"_t_{name}" for name in inputs]).distinct()
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: bounded by the partition count, safe to broadcast.
    offsets = totals.select(
        "_pid", *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in inputs]
    )
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{name}") + F.col(f"_l_{name}")).alias(name) for name in inputs],
    )


def grouped_prefix_sums(df: DataFrame, by: Sequence[str], order: Sequence[Column], sums: Mapping[str, str | Column],
                        num_partitions: int | None = None) -> DataFrame:
    """Inclusive running sums in ``order`` within each group of ``by``, however large a group is.

    Rows are range-partitioned by group and order, so a large group is summed
    by several tasks.  Only groups that continue from an earlier partition
    need an offset: one row per partition at most.
    """
    inputs = {name: (F.col(c) if isinstance(c, str) else c) for name, c in sums.items()}
    ranged = df.repartitionByRange(_partitions(df, num_partitions), *by, *order).withColumn("_pid", F.spark_partition_id())
    local_w = Window.partitionBy("_pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = cut_lineage(ranged.withColumns({f"_l_{name}": F.sum(col).over(local_w) for name, col in inputs.items()}))
    totals = local.groupBy("_pid", *by).agg(*[F.sum(col).alias(f"_t_{name}") for name, col in inputs.items()])
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_p"), *[F.col(c).alias(f"_b_{c}") for c in by], F.count(F.lit(1)).over(before).alias("_earlier"),
        *[F.sum(f"_t_{name}").over(before).alias(f"_o_{name}") for name in inputs],
    ).where("_earlier > 0")
    same = F.col("_pid") == F.col("_p")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    return local.join(F.broadcast(offsets), same, "left").select(
        *df.columns, *[(F.coalesce(F.col(f"_o_{name}"), F.lit(0)) + F.col(f"_l_{name}")).alias(name) for name in inputs]
    )


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order``; rows with equal keys get distinct numbers.

    A generated row id is the last tie-breaker, so rows with equal keys (even
    a flood of identical copies) spread over several range partitions; their
    relative order is arbitrary, as for any tie.

    Rows are shuffled once: each range partition is sorted and numbered in
    place, then moved up by the sizes of the partitions before it.
    """
    n = _partitions(df, num_partitions)
    keys = [*order, F.col("_tie").asc()]
    ranged = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # The generated id holds the partition above bit 33 and the row's place in it below.
    placed = ranged.drop("_tie").withColumn("_at", F.monotonically_increasing_id())
    pid, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    if n == 1:
        return placed.select(*df.columns, place.alias(name))
    placed = cut_lineage(placed)  # fixes the partitions before their sizes are taken
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: bounded by the partition count, safe to broadcast.
    offsets = placed.groupBy(pid.alias("_pid")).agg(F.max(place).alias("_rows")).select(
        "_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    return placed.join(F.broadcast(offsets), pid == F.col("_pid")).select(*df.columns, (F.col("_before") + place).alias(name))


def value_ranks(df: DataFrame, value: str, descending: bool = True, nulls_last: bool = True,
                rank: str | None = "rank", dense_rank: str | None = "dense_rank",
                running_total: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """RANK / DENSE_RANK / RANGE running total of ``value`` over all rows.

    NULL values form one group ordered first or last as requested; their
    running total is NULL.  Every input row is kept.
    """
    v = F.col(value)
    if descending:
        key = v.desc_nulls_last() if nulls_last else v.desc_nulls_first()
    else:
        key = v.asc_nulls_last() if nulls_last else v.asc_nulls_first()
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"), F.sum(value).alias("_s"))
    ranked = prefix_sums(
        per_value, [key], {"_cum_c": F.col("_c"), "_cum_d": F.lit(1), "_cum_s": F.coalesce(F.col("_s"), F.lit(0))},
        num_partitions,
    )
    outs = {}
    if rank:
        outs[rank] = (F.col("_cum_c") - F.col("_c") + 1).cast("int")
    if dense_rank:
        outs[dense_rank] = F.col("_cum_d").cast("int")
    if running_total:
        outs[running_total] = F.when(F.col(value).isNotNull(), F.col("_cum_s"))
    lookup = ranked.select(F.col(value).alias("_v"), *[c.alias(n) for n, c in outs.items()])
    joined = df.join(lookup, df[value].eqNullSafe(lookup["_v"]), "left")
    return joined.drop("_v")
