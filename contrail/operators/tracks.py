"""Track operators over the state table: strict filtering, gaps, segments,
fills, deltas and sliding windows.

A track is one aircraft's rows ordered by ``(timestamp, seq)``.  Everything
here is partitioned by ``(icao24, hour of timestamp)`` (see
:mod:`contrail.operators.sequence`), so one aircraft that sends a large share
of all rows still spreads over many tasks.  Segment-level carries across hour
edges travel in a small summary keyed by ``(icao24, hour)``, which keeps the
data in the partitioning of the first exchange until windows are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import clip, heading_delta, in_range
from contrail.operators.sequence import (
    DEFAULT_BUCKET_SECONDS,
    number_runs,
    previous,
    time_bucket,
)
from contrail.schemas import WINDOW_FEATURES

TRACK_ORDER = ["timestamp", "seq"]
BUCKET = "_bucket"
SEGMENT_KEYS = ["icao24", "segment_id"]

STRICT_VELOCITY_RANGE = (0.0, 400.0)
STRICT_ALTITUDE_RANGE = (-500.0, 15000.0)
VERTICAL_RATE_LIMIT = 50.0
MAX_GAP_SECONDS = 300
MIN_SEGMENT_ROWS = 8
WINDOW_SIZE = 10
WINDOW_CHUNK_ROWS = 50_000
EXTREME_VERTICAL_RATE = 100.0
EXTREME_ACCELERATION = 10.0
EARTH_RADIUS = 6_371_000.0


def hard_filter(
    states: DataFrame,
    velocity: tuple[float, float] = STRICT_VELOCITY_RANGE,
    altitude: tuple[float, float] = STRICT_ALTITUDE_RANGE,
) -> DataFrame:
    """Preprocessing's strict range filter: bounds inclusive, NULL dropped.
    Both tests are pushed into the Parquet scan."""
    return states.where(
        in_range("velocity", *velocity, null_passes=False)
        & in_range("alt", *altitude, null_passes=False)
    )


def clip_vertical_rate(states: DataFrame, limit: float = VERTICAL_RATE_LIMIT) -> DataFrame:
    """Caps ``vertical_rate`` to [-limit, limit], keeping every row and NULLs."""
    return states.withColumn("vertical_rate", clip("vertical_rate", -limit, limit))


def with_track_bucket(states: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return states.withColumn(BUCKET, time_bucket(F.unix_seconds("timestamp"), bucket_seconds))


def _seconds_between(later: Column, earlier: Column) -> Column:
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def time_gaps(states: DataFrame, first: float | None = 0.0,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Adds ``time_diff``: seconds since the aircraft's previous row in track
    order, as a double; ``first`` on an aircraft's first row (0 for
    segmentation, NULL for profiling)."""
    prev = previous(with_track_bucket(states, bucket_seconds), ["icao24"], TRACK_ORDER, BUCKET, ["timestamp"])
    gap = _seconds_between(F.col("timestamp"), F.col("prev_timestamp")).cast("double")
    if first is not None:
        gap = F.coalesce(gap, F.lit(float(first)))
    return prev.withColumn("time_diff", gap).drop("prev_timestamp", BUCKET)


def heading_changes(states: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Adds ``heading_change``: the shortest signed turn from the aircraft's
    previous row in track order, in [-180, 180); 0 on the first row or when
    either heading is NULL."""
    prev = previous(with_track_bucket(states, bucket_seconds), ["icao24"], TRACK_ORDER, BUCKET, ["true_track"])
    return prev.withColumn("heading_change", heading_delta("true_track", "prev_true_track")).drop(
        "prev_true_track", BUCKET
    )


def _segment_rows(
    states: DataFrame,
    max_gap: int,
    split_on_ground: bool,
    run_col: str,
    bucket_seconds: int,
) -> DataFrame:
    """Segments with the internal hour column kept, for chaining."""
    cols = ["timestamp", "on_ground"] if split_on_ground else ["timestamp"]

    def starts(cur: dict[str, Column], prev: dict[str, Column]) -> Column:
        gap = _seconds_between(cur["timestamp"], prev["timestamp"]) > max_gap
        if split_on_ground:
            # A change to or from NULL is no change.
            gap = gap | F.coalesce(cur["on_ground"] != prev["on_ground"], F.lit(False))
        return gap

    runs = number_runs(
        with_track_bucket(states, bucket_seconds), ["icao24"], TRACK_ORDER, BUCKET, cols, starts, run_col
    )
    time_diff = F.coalesce(_seconds_between(F.col("timestamp"), F.col("prev_timestamp")), F.lit(0)).cast("double")
    new_run = F.col("prev_timestamp").isNull() | F.coalesce(
        starts({c: F.col(c) for c in cols}, {c: F.col(f"prev_{c}") for c in cols}), F.lit(False)
    )
    return runs.withColumn("time_diff", time_diff).withColumn(f"new_{run_col.removesuffix('_id')}", new_run).drop(
        *[f"prev_{c}" for c in cols]
    )


def segment_tracks(
    states: DataFrame,
    max_gap: int = MAX_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Cuts each aircraft's track into continuous segments.

    Adds ``time_diff`` (seconds since the previous row, 0 on the first),
    ``new_segment`` (first row, a gap strictly over ``max_gap`` seconds, or a
    change of ``on_ground``; a change to or from NULL is no change) and
    ``segment_id`` (segment starts so far, from 1 per aircraft).
    """
    return _segment_rows(states, max_gap, True, "segment_id", bucket_seconds).drop(BUCKET)


def gap_sessions(states: DataFrame, gap: int = 60, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sessions of each aircraft cut only at gaps over ``gap`` seconds (the
    ground flag is ignored): one row per session with its row count and its
    first and last timestamp."""
    rows = _segment_rows(states, gap, False, "session_id", bucket_seconds)
    return rows.groupBy("icao24", "session_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
    )


def segment_window_counts(segments: DataFrame, min_len: int = MIN_SEGMENT_ROWS,
                          size: int = WINDOW_SIZE) -> DataFrame:
    """One row per segment of at least ``min_len`` rows: its row count, the
    number of ``size``-row sliding windows it yields, first and last time."""
    per_segment = segments.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
    )
    return per_segment.where(F.col("rows") >= min_len).select(
        *SEGMENT_KEYS,
        "rows",
        F.greatest(F.col("rows") - (size - 1), F.lit(0)).cast("long").alias("windows"),
        "start_time",
        "end_time",
    )


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def segment_summary(
    states: DataFrame,
    max_gap: int = MAX_GAP_SECONDS,
    min_len: int = MIN_SEGMENT_ROWS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per segment of at least ``min_len`` rows: its row count, start,
    duration in seconds, metres flown from report to report, mean speed and
    altitude range.  The way from the segment before doesn't count."""
    rows = previous(
        _segment_rows(states, max_gap, True, "segment_id", bucket_seconds), ["icao24"], TRACK_ORDER, BUCKET, ["lat", "lon"]
    )
    step = great_circle(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    micros = F.unix_micros("timestamp")
    per_segment = rows.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("start_time"),
        ((F.max(micros) - F.min(micros)) / 1e6).alias("duration"),
        F.sum(F.when(F.col("new_segment"), 0.0).otherwise(step)).alias("distance"),
        F.avg("velocity").alias("mean_speed"),
        F.min("alt").alias("min_alt"),
        F.max("alt").alias("max_alt"),
    )
    return per_segment.where(F.col("rows") >= min_len)


def anomalous_segments(
    segments: DataFrame, vertical_rate: float = EXTREME_VERTICAL_RATE, acceleration: float = EXTREME_ACCELERATION
) -> DataFrame:
    """Segments of any length with a report whose stored vertical rate or
    acceleration is beyond its limit, and the peaks of both."""
    climb, push = F.abs("vertical_rate"), F.abs("acceleration")
    extreme = (climb > vertical_rate) | (push > acceleration)
    per_segment = segments.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(extreme).alias("extreme_rows"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.min(F.when(extreme, F.col("timestamp"))).alias("first_extreme"),
        F.max(climb).alias("peak_vertical_rate"),
        F.max(push).alias("peak_acceleration"),
    )
    return per_segment.where(F.col("extreme_rows") > 0)


def _segment_context(
    segmented: DataFrame,
    min_len: int,
    fill_cols: Sequence[str],
    delta_cols: Sequence[str],
) -> DataFrame:
    """Per segment: row count ``rows``, offset ``pos`` from 0, forward-then-
    backward filled ``fill_cols`` and ``prev_`` values of ``delta_cols`` after
    filling.  Drops segments under ``min_len`` rows.  Needs ``_bucket``.

    Within an hour, windows do the work; what crosses an hour edge comes from
    a summary with one row per segment and hour, packed into one map per
    aircraft and hour and joined back on ``(icao24, _bucket)``, the keys the
    data is already partitioned by.  Rows and summary read the same checkpoint, so
    the segments are cut once; ``segmented`` should have no column that isn't used.
    """
    segmented = segmented.checkpoint(eager=True)
    fill_cols, delta_cols = list(fill_cols), list(delta_cols)
    part = [*SEGMENT_KEYS, BUCKET]
    w = Window.partitionBy(*part).orderBy(*TRACK_ORDER)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_rev = Window.partitionBy(*part).orderBy(*[F.desc(c) for c in TRACK_ORDER]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    order_key = F.struct(*TRACK_ORDER)
    local = segmented.select(
        "*",
        F.row_number().over(w).alias("_ln"),
        *[F.last(c, ignorenulls=True).over(w_run).alias(f"_ff_{c}") for c in fill_cols],
        *[F.last(c, ignorenulls=True).over(w_rev).alias(f"_bf_{c}") for c in fill_cols],
    )

    summary = local.groupBy(*part).agg(
        F.count(F.lit(1)).alias("cnt"),
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"last_nn_{c}") for c in fill_cols],
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"first_nn_{c}") for c in fill_cols],
        *([F.max_by(F.struct(*delta_cols), order_key).alias("last_row")] if delta_cols else []),
    )
    sw = Window.partitionBy(*SEGMENT_KEYS).orderBy(BUCKET)
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*SEGMENT_KEYS).orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "*",
        F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("rows_before"),
        F.sum("cnt").over(Window.partitionBy(*SEGMENT_KEYS)).alias("rows"),
        *[F.last(f"last_nn_{c}", ignorenulls=True).over(before).alias(f"fwd_{c}") for c in fill_cols],
        *[F.last(f"first_nn_{c}", ignorenulls=True).over(after).alias(f"bwd_{c}") for c in fill_cols],
    )
    # Value of each delta column in the last row of this part, after filling.
    last_filled = F.struct(*[
        F.coalesce(F.col(f"last_row.{c}"), F.col(f"last_nn_{c}"), F.col(f"fwd_{c}"), F.col(f"bwd_{c}")).alias(c)
        if c in fill_cols else F.col(f"last_row.{c}").alias(c)
        for c in delta_cols
    ])
    carry_fields = ["rows_before", "rows", *[f"fwd_{c}" for c in fill_cols], *[f"bwd_{c}" for c in fill_cols]]
    if delta_cols:
        summary = summary.withColumn("prev_part_last", F.lag(last_filled).over(sw))
        carry_fields.append("prev_part_last")
    carry = summary.groupBy("icao24", BUCKET).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("segment_id"), F.struct(*carry_fields)))
        ).alias("_carry_map")
    )
    joined = local.join(carry, on=["icao24", BUCKET], how="left").withColumn(
        "_carry", F.element_at("_carry_map", F.col("segment_id"))
    )
    joined = joined.where(F.col("_carry.rows") >= min_len)

    filled = {
        c: F.coalesce(F.col(c), F.col(f"_ff_{c}"), F.col(f"_carry.fwd_{c}"), F.col(f"_bf_{c}"), F.col(f"_carry.bwd_{c}"))
        for c in fill_cols
    }
    base_cols = [c for c in segmented.columns if c not in fill_cols]
    out = joined.select(
        *base_cols,
        *[filled[c].cast(segmented.schema[c].dataType).alias(c) for c in fill_cols],
        F.col("_carry.rows").cast("long").alias("rows"),
        (F.col("_carry.rows_before") + F.col("_ln") - 1).cast("int").alias("pos"),
        F.col("_ln"),
        (F.col("_carry.prev_part_last") if delta_cols else F.lit(None)).alias("_prev_part_last"),
    )
    first_in_part = F.col("_ln") == 1
    out = out.select(
        "*",
        *[
            F.when(first_in_part, F.col(f"_prev_part_last.{c}")).otherwise(F.lag(c).over(w)).alias(f"prev_{c}")
            for c in delta_cols
        ],
    )
    return out.drop("_ln", "_prev_part_last")


def filter_segments(
    states: DataFrame,
    max_gap: int = MAX_GAP_SECONDS,
    min_len: int = MIN_SEGMENT_ROWS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Rows of :func:`segment_tracks` whose segment has at least ``min_len``
    rows, with ``rows`` (the segment's size) and ``pos`` (offset from 0).
    Values are not filled."""
    segmented = _segment_rows(states, max_gap, True, "segment_id", bucket_seconds)
    return _segment_context(segmented, min_len, [], []).drop(BUCKET)


def segment_features(
    states: DataFrame,
    max_gap: int = MAX_GAP_SECONDS,
    min_len: int = MIN_SEGMENT_ROWS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keep_bucket: bool = False,
) -> DataFrame:
    """The per-row features of preprocessing, for already strictly filtered
    and clipped rows: segments (:func:`segment_tracks`), only segments of at
    least ``min_len`` rows, ``true_track`` and ``category`` filled forward
    then backward inside the segment, and ``delta_velocity``, ``delta_alt``
    and ``delta_heading`` from the previous row of the segment (0 on its first
    row or when undefined).  Adds ``rows`` (segment size) and ``pos`` (offset
    in the segment from 0)."""
    segmented = _segment_rows(states, max_gap, True, "segment_id", bucket_seconds)
    ctx = _segment_context(
        segmented, min_len, ["true_track", "category"], ["velocity", "alt", "true_track"]
    )
    out = ctx.select(
        *[c for c in ctx.columns if not c.startswith("prev_")],
        F.coalesce(F.col("velocity") - F.col("prev_velocity"), F.lit(0.0)).alias("delta_velocity"),
        F.coalesce(F.col("alt") - F.col("prev_alt"), F.lit(0.0)).alias("delta_alt"),
        heading_delta("true_track", "prev_true_track").alias("delta_heading"),
    )
    return out if keep_bucket else out.drop(BUCKET)


def window_members(features: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Flat window membership: one row per window and member row.

    Window ``w`` of a segment of ``n`` rows holds rows ``w .. w + size - 1``;
    there are ``max(n - size + 1, 0)`` windows.  Each row belongs to at most
    ``size`` windows, generated by arithmetic on its offset, so no data moves.
    """
    lo = F.greatest(F.col("pos") - (size - 1), F.lit(0))
    hi = F.least(F.col("pos"), F.col("rows") - size)
    return (
        features.where(F.col("rows") >= size)
        .select("*", F.explode(F.sequence(lo, F.greatest(hi, lo - 1))).alias("window_start"))
        .where(F.col("window_start") <= hi)
        .select(
            *SEGMENT_KEYS,
            F.col("window_start").cast("int").alias("window_start"),
            (F.col("pos") - F.col("window_start")).cast("int").alias("step"),
            "seq",
        )
    )


def sliding_windows(
    features: DataFrame,
    feature_cols: Sequence[str] = WINDOW_FEATURES,
    size: int = WINDOW_SIZE,
    chunk_rows: int = WINDOW_CHUNK_ROWS,
) -> DataFrame:
    """Every run of ``size`` consecutive rows of a segment as one row with a
    ``size x len(feature_cols)`` array, stride 1, no padding.

    A long segment is cut into chunks of ``chunk_rows`` rows; the first
    ``size - 1`` rows of each chunk are also sent to the chunk before, so each
    window is complete inside one chunk.  The exchange is on
    ``(icao24, segment_id, chunk)`` and a bounded frame collects the steps.
    """
    if chunk_rows < size:
        raise ValueError("chunk_rows must be at least the window size")
    step = F.array(*[F.col(c).cast("double") for c in feature_cols])
    chunk = F.floor(F.col("pos") / chunk_rows).cast("long")
    replicate = (F.col("pos") >= chunk_rows) & (F.pmod(F.col("pos"), F.lit(chunk_rows)) < size - 1)
    staged = features.where(F.col("rows") >= size).select(
        *SEGMENT_KEYS,
        "pos",
        "rows",
        "timestamp",
        step.alias("_step"),
        chunk.alias("_own_chunk"),
        F.explode(F.when(replicate, F.array(chunk, chunk - 1)).otherwise(F.array(chunk))).alias("_chunk"),
    )
    w = Window.partitionBy(*SEGMENT_KEYS, "_chunk").orderBy("pos").rowsBetween(Window.currentRow, size - 1)
    framed = staged.select(
        "*",
        F.collect_list("_step").over(w).alias("window"),
    )
    return framed.where(
        (F.col("_own_chunk") == F.col("_chunk")) & (F.col("pos") <= F.col("rows") - size)
    ).select(
        *SEGMENT_KEYS,
        F.col("pos").cast("int").alias("window_start"),
        F.col("timestamp").alias("start_time"),
        "window",
    )
