"""Regular 30-second series per segment and short-gap interpolation.

The default preprocessing does not resample; these operators put a kept
segment on a clock-aligned grid for models that want regular steps.
Headings average arithmetically here (350 and 10 give 180), as the original
resampler does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESAMPLE_COLUMNS = [
    "lat", "lon", "alt", "velocity", "true_track", "acceleration", "turn_rate",
    "vertical_rate", "category", "time_diff",
]
SEGMENT_KEYS = ["icao24", "segment_id"]
#: Reports that one task resamples, on average.  With the windows of ``interpolate_gaps`` they take some 300 MB.
ROWS_PER_TASK = 250_000


def _dealt(rows: DataFrame, tasks: int, *keys: str | Column) -> DataFrame:
    """Rows with equal ``keys`` together, in at least ``tasks`` tasks if the session's usual number is lower."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows.repartition(*keys)


def resample_segments(
    segment_rows: DataFrame,
    step: int = 30,
    value_cols: Sequence[str] = RESAMPLE_COLUMNS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Averages each segment's rows per clock-aligned ``step``-second bucket
    (left-closed, left-labelled) and emits every bucket from the segment's
    first to its last, empty ones with NULL values.  A row whose timestamp
    repeats an earlier one of the segment (by ``seq``) is dropped first.

    The rows are counted first, so that a larger table gets more tasks, not larger
    ones.  Both aggregations share one exchange on the bucket.  Empty buckets are
    generated from each non-empty bucket up to the next one (``lead`` over
    the per-bucket means), so there is no grid join; a segment's bucket rows
    are bounded by its duration, not by how many reports it has.
    """
    value_cols = list(value_cols)
    tasks = -(-segment_rows.count() // rows_per_task)
    bucket = (F.floor(F.unix_seconds("timestamp") / step) * step).cast("long")
    values = F.struct(*[F.col(c).cast("double").alias(c) for c in value_cols])
    rows = segment_rows.select(*SEGMENT_KEYS, bucket.alias("_b"), "timestamp", "seq", values.alias("_v"))
    firsts = _dealt(rows, tasks, *SEGMENT_KEYS, "_b").groupBy(*SEGMENT_KEYS, "_b", "timestamp").agg(
        F.min_by("_v", "seq").alias("_r")
    )
    means = firsts.groupBy(*SEGMENT_KEYS, "_b").agg(*[F.avg(f"_r.{c}").alias(c) for c in value_cols])
    means = _dealt(means, tasks, *SEGMENT_KEYS)
    # Each non-empty bucket also emits the empty buckets up to the next one.
    nxt = F.lead("_b").over(Window.partitionBy(*SEGMENT_KEYS).orderBy("_b"))
    step_l = F.lit(step).cast("long")
    spread = means.withColumn("_next", nxt).select(
        "*", F.explode(F.sequence(F.col("_b"), F.coalesce(F.col("_next") - step_l, F.col("_b")), step_l)).alias("_g")
    )
    own = F.col("_g") == F.col("_b")
    return spread.select(
        *SEGMENT_KEYS,
        F.timestamp_seconds("_g").alias("bucket"),
        *[F.when(own, F.col(c)).alias(c) for c in value_cols],
    )


def interpolate_gaps(
    series: DataFrame,
    limit: int = 2,
    step: int = 30,
    value_cols: Sequence[str] = RESAMPLE_COLUMNS,
) -> DataFrame:
    """Fills NULLs of a regular series by the straight line across the whole
    gap, but only the first ``limit`` NULLs after a known value; leading NULLs
    stay, trailing ones repeat the last value (also at most ``limit``).

    Positions come from bucket arithmetic; the nearest known value before and
    after each bucket are running ``last(ignorenulls)`` frames forwards and
    backwards (no frame ends at unbounded following).  Only the value before and
    its distance go on to the second sort.  A segment's grid holds
    one row per ``step`` seconds of its duration, so a window per segment is
    bounded by time, not by report volume.
    """
    value_cols = list(value_cols)
    i = F.col("_i")
    base = series.withColumn("_i", (F.unix_seconds("bucket") / step).cast("long"))
    so_far = lambda order: Window.partitionBy(*SEGMENT_KEYS).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fwd, bwd = so_far(i), so_far(i.desc())
    latest = lambda column, where, w: F.last(F.when(where, column), ignorenulls=True).over(w)

    before = base.select(
        *SEGMENT_KEYS, "bucket", "_i",
        *[latest(F.col(c), F.col(c).isNotNull(), fwd).alias(f"_va_{c}") for c in value_cols],
        *[(i - latest(i, F.col(c).isNotNull(), fwd)).alias(f"_since_{c}") for c in value_cols],
    )
    framed = before.select(
        "*",
        *[latest(F.col(f"_va_{c}"), F.col(f"_since_{c}") == 0, bwd).alias(f"_vb_{c}") for c in value_cols],
        *[(latest(i, F.col(f"_since_{c}") == 0, bwd) - i).alias(f"_until_{c}") for c in value_cols],
    )
    out = []
    for c in value_cols:
        va, since, vb, until = (F.col(f"_{p}_{c}") for p in ("va", "since", "vb", "until"))
        line = va + (vb - va) * since.cast("double") / (since + until).cast("double")
        filled = F.when(since <= limit, F.when((since == 0) | until.isNull(), va).otherwise(line))
        out.append(filled.alias(c))
    return framed.select(*SEGMENT_KEYS, "bucket", *out)
