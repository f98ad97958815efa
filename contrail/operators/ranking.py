"""Exact global ranking without a single-partition window.

``row_number()`` over a window with no ``partitionBy`` moves every row into one
task.  :func:`global_rank` range-partitions on the order instead, sorts each
partition, numbers rows inside it, and adds the row counts of all earlier
partitions.  The per-partition count table has exactly one row per
partition, so it is broadcast with a proven size bound.

The counts and the numbered rows must see the same partitions.  Range
bounds come from sampling, which depends on the order rows arrive in from an
upstream shuffle, so the tagged rows are checkpointed (reliably, to the
shared checkpoint folder) once and both read from there.  This also cuts the
lineage: a lost executor recomputes from the checkpoint, not from scratch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``rank_col``: 1-based position of each row in ``order``.

    Rows that tie on the whole order receive consecutive ranks in an
    unspecified order, so ties should only occur between identical rows.
    The result is range-partitioned and sorted by ``order``.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_rk_part"),
        F.monotonically_increasing_id().alias("_rk_id"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_n"))
    offsets = counts.select(
        "_rk_part",
        F.coalesce(
            F.sum("_rk_n").over(Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_rk_offset"),
    )
    # monotonically_increasing_id is (partition index << 33) + row index.
    local = F.col("_rk_id") - F.shiftleft(F.col("_rk_part").cast("long"), 33)
    ranked = tagged.join(F.broadcast(offsets), "_rk_part")
    return ranked.select(
        *[F.col(c) for c in df.columns],
        (F.col("_rk_offset") + local + 1).cast("long").alias(rank_col),
    )


def running_total(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    total_col: str = "total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``total_col``: the sum of ``value`` over all rows up to and
    including this one in ``order`` (which should be unique).

    Range-partitioned like :func:`global_rank`: a running sum inside each
    partition plus the totals of all earlier partitions (one row per
    partition, broadcast).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order).select("*", F.spark_partition_id().alias("_rt_part")).checkpoint(eager=True)
    )
    sums = tagged.groupBy("_rt_part").agg(F.sum(value).alias("_rt_sum"))
    offsets = sums.select(
        "_rt_part",
        F.coalesce(
            F.sum("_rt_sum").over(Window.orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_rt_offset"),
    )
    w = Window.partitionBy("_rt_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.select("*", F.sum(value).over(w).alias("_rt_local"))
    joined = local.join(F.broadcast(offsets), "_rt_part")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_rt_offset") + F.col("_rt_local")).alias(total_col),
    )
