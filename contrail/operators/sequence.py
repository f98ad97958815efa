"""Per-key sequence primitives that survive hot keys.

A track is every row of one key (an aircraft, a segment) in time order.  A
plain ``Window.partitionBy(key)`` puts a whole track into one task, so a
single busy key (a ground transponder heard in every poll) would hold a large
share of all rows in one task.  These primitives instead partition by
``(key, bucket)``, where ``bucket`` is a coarse time slot that never
decreases along the order (an hour of the ordering time by default).  Work
inside a bucket is an ordinary window; what crosses a bucket edge (the
previous row, a running count) comes from a small per-bucket summary that
holds one row per key and bucket and is joined back on ``(key, bucket)``.

The summary is computed from the same input as the data path, so the input is
read twice; the summary path keeps only key, order and carried columns, which
Parquet column pruning and a narrow shuffle make much cheaper than the data
path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(epoch_seconds: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Coarse slot of an epoch-seconds column; it must follow the row order."""
    return F.floor(epoch_seconds / F.lit(seconds)).cast("long")


def _packed(order: Sequence[str], cols: Sequence[str]) -> Column:
    """One struct whose ordering is the row order, carrying ``cols``."""
    fields = [F.col(o).alias(f"o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(f"v{i}") for i, c in enumerate(cols)]
    return F.struct(*fields)


def previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    cols: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``prefix + c`` for each of ``cols``: the value in the row just before
    within ``keys`` in ``order`` (NULL on a key's first row; a NULL value in the
    previous row is kept, not skipped).

    ``order`` must be a total order of non-NULL columns and ``bucket`` must not
    decrease along it.  One exchange on ``(keys, bucket)`` for the data and one
    small summary joined back on the same columns.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    local = df.select(
        "*",
        F.lag(F.lit(True)).over(w).alias("_seq_has_prev"),
        *[F.lag(c).over(w).alias(f"_seq_prev{i}") for i, c in enumerate(cols)],
    )
    last = local.groupBy(*part).agg(F.max(_packed(order, cols)).alias("_seq_last"))
    carry = last.select(
        *part,
        F.lag("_seq_last").over(Window.partitionBy(*keys).orderBy(bucket)).alias("_seq_carry"),
    )
    joined = local.join(carry, on=part, how="left")
    first = F.col("_seq_has_prev").isNull()
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(first, F.col(f"_seq_carry.v{i}")).otherwise(F.col(f"_seq_prev{i}")).alias(prefix + c)
            for i, c in enumerate(cols)
        ],
    )
    return out


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    cols: Sequence[str],
    starts_run: Callable[[dict[str, Column], dict[str, Column]], Column],
    run_col: str,
    prefix: str = "prev_",
) -> DataFrame:
    """Cuts each key's rows into runs and numbers them from 1.

    A run starts on a key's first row and on every row for which
    ``starts_run(current, previous)`` is true, where both arguments map each
    name in ``cols`` to a column of the current and the previous row.  Adds
    ``prefix + c`` for ``cols`` (as :func:`previous`) and ``run_col``, the
    number of run starts so far.  The running count restarts nowhere: counts
    of earlier buckets are summed on the small per-bucket summary.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.select(
        "*",
        F.lag(F.lit(True)).over(w).alias("_seq_has_prev"),
        *[F.lag(c).over(w).alias(f"_seq_prev{i}") for i, c in enumerate(cols)],
    )
    cur = {c: F.col(c) for c in cols}
    prev = {c: F.col(f"_seq_prev{i}") for i, c in enumerate(cols)}
    inner_flag = F.when(F.col("_seq_has_prev").isNull(), F.lit(0)).otherwise(
        F.coalesce(starts_run(cur, prev), F.lit(False)).cast("int")
    )
    local = local.withColumn("_seq_flag", inner_flag).withColumn(
        "_seq_inner_runs", F.sum("_seq_flag").over(running)
    )
    summary = local.groupBy(*part).agg(
        F.min(_packed(order, cols)).alias("_seq_first"),
        F.max(_packed(order, cols)).alias("_seq_last"),
        F.sum("_seq_flag").alias("_seq_inner"),
    )
    sw = Window.partitionBy(*keys).orderBy(bucket)
    summary = summary.withColumn("_seq_carry", F.lag("_seq_last").over(sw))
    first_cur = {c: F.col(f"_seq_first.v{i}") for i, c in enumerate(cols)}
    first_prev = {c: F.col(f"_seq_carry.v{i}") for i, c in enumerate(cols)}
    first_flag = F.when(F.col("_seq_carry").isNull(), F.lit(1)).otherwise(
        F.coalesce(starts_run(first_cur, first_prev), F.lit(False)).cast("int")
    )
    summary = summary.withColumn("_seq_first_flag", first_flag).withColumn(
        "_seq_offset",
        F.coalesce(
            F.sum(F.col("_seq_inner") + F.col("_seq_first_flag")).over(
                sw.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    carry = summary.select(*part, "_seq_carry", "_seq_first_flag", "_seq_offset")
    joined = local.join(carry, on=part, how="left")
    first = F.col("_seq_has_prev").isNull()
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(first, F.col(f"_seq_carry.v{i}")).otherwise(F.col(f"_seq_prev{i}")).alias(prefix + c)
            for i, c in enumerate(cols)
        ],
        (F.col("_seq_offset") + F.col("_seq_first_flag") + F.col("_seq_inner_runs"))
        .cast("long")
        .alias(run_col),
    )
