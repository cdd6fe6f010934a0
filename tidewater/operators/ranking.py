"""Ranking helpers shared by the operators.

* :func:`top_k_per_group` keeps the best ``k`` rows of every group.  Spark
  plans ``row_number() <= k`` as a partial per-partition limit before the
  shuffle (``WindowGroupLimit``), so each task sends at most ``k`` rows per
  group however big the group is.
* :func:`top_k` keeps the best ``k`` rows overall with one
  ``TakeOrderedAndProject``.
* :func:`global_rank` numbers every row in one total order without moving
  all rows into one task: a range-partitioned sort, a count per partition
  and a running offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import materialize


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (ties need a final unique key)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def ranked_lists(ranked: DataFrame, group_cols: Sequence[str], fields: Sequence[str], alias: str) -> DataFrame:
    """One row per group of :func:`top_k_per_group`: its rows' ``fields`` as the list ``alias``, in rank order.

    Ranks are cut before rows meet, so a task holds no more than ``k`` of a group.
    """
    in_order = F.array_sort(F.collect_list(F.struct("rank", *fields)))
    return ranked.groupBy(*group_cols).agg(F.transform(in_order, lambda row: F.struct(*[row[f].alias(f) for f in fields])).alias(alias))


def top_k(
    df: DataFrame, order_cols: Sequence[Column | str], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows by ``order_cols`` with their rank 1..k."""
    best = df.orderBy(*order_cols).limit(k)
    # At most k rows reach this window, so its single partition is bounded.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def global_rank(
    df: DataFrame, order_cols: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Every row of ``df`` with its position 1..n in the order of ``order_cols``.

    The order must be total (end it with a unique key).  The sorted rows are
    tagged with their range partition and position and written once under
    the shared checkpoint folder, so the counting pass and the numbering pass
    read the same tags; the per-partition counts are one row per partition,
    so broadcasting them is bounded by the partition count.
    """
    tagged = materialize(
        df.orderBy(*order_cols)
        .withColumn("_rank_part", F.spark_partition_id())
        .withColumn("_rank_id", F.monotonically_increasing_id()),
        "ranking",
    )
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_rank_part")
        .agg(F.count(F.lit(1)).alias("_rank_rows"))
        .withColumn("_rank_offset", F.coalesce(F.sum("_rank_rows").over(before), F.lit(0)))
        .select("_rank_part", "_rank_offset")
    )
    # monotonically_increasing_id holds the partition index in its upper 31
    # bits and the row's position within the partition in the lower 33.
    local = F.col("_rank_id") - F.shiftleft(F.col("_rank_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_rank_part")
        .withColumn(rank_col, F.col("_rank_offset") + local + 1)
        .drop("_rank_part", "_rank_id", "_rank_offset")
    )
