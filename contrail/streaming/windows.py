"""Training windows kept up to date with the continuous ingest.

:func:`refresh_windows` runs after the ingest, as often as fresh windows are needed.
It reads what the ingest has saved since the last refresh, and recomputes each aircraft
that has new reports from the segment on that its earliest new report can change.
Nothing is rewritten: each refresh adds a version with new windows and notes from which
segment on older ones of the aircraft are void.

Below the output folder:

* ``windows``: the windows of closed segments, by the version that wrote them;
* ``voids``: from which segment on a version replaces an aircraft's older windows;
* ``tracks``: where each aircraft's track can be taken up again, as of each version;
* ``commits``: the finished versions.  What a failed refresh left behind doesn't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.tracks import (
    MAX_GAP_SECONDS,
    MIN_SEGMENT_ROWS,
    WINDOW_SIZE,
    clip_vertical_rate,
    hard_filter,
    segment_features,
    segment_tracks,
    sliding_windows,
)
from contrail.schemas import STATE_COLUMNS, WINDOW_FEATURES, WINDOWS_SCHEMA
from contrail.sources.states import read_if_stored
from contrail.sources.windows import with_feature_names
from contrail.streaming.ingest import PROGRESS_SCHEMA, read_traced_states

#: Segment starts that stay known this long before the newest poll.  A report behind
#: them has its aircraft's whole track recomputed.
KNOWN_SECONDS = 6 * 3600

_START = "struct<start_time: timestamp, segment_id: bigint, prev_time: timestamp>"
_TRACKS = f"icao24 string, starts array<{_START}>, last_segment long, end_time timestamp, stored boolean, version long"
_VOIDS = "icao24 string, from_segment long, version long"
_COMMITS = "clock long, version long"


def _write(rows: DataFrame, path: str, version: int) -> None:
    """Writes a version's part of a table, in place of what an earlier try left."""
    rows.withColumn("version", F.lit(version).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("version").parquet(path)


def _restarts(new: DataFrame, tracks: DataFrame, clock: int, max_gap: int) -> DataFrame:
    """For each aircraft with new reports, or whose last segment has closed since:
    the segment to start again from, its first time and the time before it.

    That is the latest start at or before the earliest new report; a start counts
    only if no report of the segment before has the same time.
    """
    known = tracks.join(new, "icao24", "full")
    closes = ~F.col("stored") & (F.lit(clock) - F.unix_seconds("end_time") > max_gap)
    known = known.where(F.col("first_new").isNotNull() | closes)
    reach = F.least(F.coalesce("first_new", "end_time"), "end_time")
    known = known.withColumn("_reach", reach)
    back = F.array_max(F.filter("starts", lambda s: s["start_time"] <= F.col("_reach")))
    # Nothing of a stored segment changes if all new reports are beyond the gap.
    beyond = F.col("stored") & (F.unix_seconds("first_new") - F.unix_seconds("end_time") > max_gap)
    onward = F.struct(
        F.col("first_new").alias("start_time"), (F.col("last_segment") + 1).alias("segment_id"), F.col("end_time").alias("prev_time")
    )
    return known.withColumn("_at", F.when(beyond, onward).otherwise(back)).select(
        "icao24",
        F.col("_at.start_time").alias("from_time"),
        F.coalesce("_at.segment_id", F.lit(1)).cast("long").alias("from_segment"),
        F.col("_at.prev_time").alias("from_prev"),
        F.filter("starts", lambda s: s["segment_id"] < F.coalesce("_at.segment_id", F.lit(1))).alias("kept_starts"),
        # Whether windows of these segments may be stored already.
        (F.coalesce(F.col("last_segment") - F.when(F.col("stored"), 0).otherwise(1), F.lit(0)) >= F.coalesce("_at.segment_id", F.lit(1))).alias("replaces"),
    )


def refresh_windows(
    spark: SparkSession,
    ingest_path: str,
    out_path: str,
    max_gap: int = MAX_GAP_SECONDS,
    min_len: int = MIN_SEGMENT_ROWS,
    size: int = WINDOW_SIZE,
    known_seconds: int = KNOWN_SECONDS,
) -> bool:
    """Brings the windows in ``out_path`` up to date with the state table that the ingest
    keeps in ``ingest_path``; False if there was nothing new.

    The stored windows are those of the whole state table, as preprocessing would cut
    them, but only of closed segments: those with a later segment of their aircraft, or
    whose last report is more than ``max_gap`` seconds before the newest saved poll.
    """
    saved = read_if_stored(spark, f"{ingest_path}/progress", PROGRESS_SCHEMA).agg(F.max("api_time"), F.max("batch")).first()
    done = read_if_stored(spark, f"{out_path}/commits", _COMMITS).agg(F.max("version")).first()[0]
    clock, version = saved
    if version is None or version == done:
        return False
    states = read_traced_states(spark, ingest_path).where(F.col("batch") <= version)
    kept = clip_vertical_rate(hard_filter(states))
    new = kept.where(F.col("batch") > (-1 if done is None else done)).groupBy("icao24").agg(F.min("timestamp").alias("first_new"))
    tracks = read_if_stored(spark, f"{out_path}/tracks", _TRACKS)
    tracks = (tracks.where(F.col("version") == done) if done is not None else tracks.limit(0)).drop("version")
    restarts = _restarts(new, tracks, clock, max_gap).checkpoint(eager=True)

    carried = ["from_segment", "from_prev"]
    again = kept.select(*STATE_COLUMNS).join(restarts.select("icao24", "from_time", *carried), "icao24")
    again = again.where(F.col("from_time").isNull() | (F.col("timestamp") >= F.col("from_time"))).drop("from_time").checkpoint(eager=True)
    number = (F.col("segment_id") + F.col("from_segment") - 1).alias("segment_id")

    segments = segment_tracks(again, max_gap).groupBy("icao24", "segment_id", *carried).agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"), F.min_by("time_diff", F.struct("timestamp", "seq")).alias("gap")
    )
    first = F.col("segment_id") == 1
    before = F.when(first, F.col("from_prev")).otherwise(F.timestamp_seconds(F.unix_seconds("start_time") - F.col("gap")))
    start = F.struct("start_time", number, before.alias("prev_time"))
    recent = F.unix_seconds("start_time") >= clock - known_seconds
    clean = F.coalesce(before < F.col("start_time"), F.lit(True))
    ends = segments.groupBy("icao24").agg(
        F.collect_list(F.when(clean & recent, start)).alias("starts"),
        F.max(F.when(clean, start)).alias("last_start"),
        F.max(number).alias("last_segment"),
        F.max("end_time").alias("end_time"),
    )
    ends = ends.withColumn("stored", F.lit(clock) - F.unix_seconds("end_time") > max_gap).checkpoint(eager=True)

    features = segment_features(again, max_gap=max_gap, min_len=min_len)
    since_before = (F.unix_seconds("timestamp") - F.unix_seconds("from_prev")).cast("double")
    gap = F.when((F.col("pos") == 0) & first, F.coalesce(since_before, F.lit(0.0))).otherwise(F.col("time_diff"))
    features = features.withColumn("time_diff", gap).withColumn("segment_id", number)
    features = features.join(ends.select("icao24", "last_segment", "stored"), "icao24")
    closed = features.where(F.col("stored") | (F.col("segment_id") < F.col("last_segment")))
    _write(with_feature_names(sliding_windows(closed, WINDOW_FEATURES, size=size)), f"{out_path}/windows", version)
    _write(restarts.where("replaces").select("icao24", "from_segment"), f"{out_path}/voids", version)

    known = F.filter("kept_starts", lambda s: F.unix_seconds(s["start_time"]) >= clock - known_seconds)
    merged = F.array_union(F.concat(F.coalesce(known, F.array().cast(f"array<{_START}>")), "starts"), F.array("last_start"))
    touched = ends.join(restarts.select("icao24", "kept_starts"), "icao24").select(
        "icao24", F.filter(merged, lambda s: s.isNotNull()).alias("starts"), "last_segment", "end_time", "stored"
    )
    _write(tracks.join(restarts, "icao24", "leftanti").unionByName(touched), f"{out_path}/tracks", version)
    _write(spark.createDataFrame([(clock,)], "clock long"), f"{out_path}/commits", version)
    return True


def read_stream_windows(spark: SparkSession, path: str) -> DataFrame:
    """The windows of every closed segment as of the last refresh, each once."""
    finished = read_if_stored(spark, f"{path}/commits", _COMMITS).select("version")
    columns = WINDOWS_SCHEMA.fieldNames()
    stored = read_if_stored(spark, f"{path}/windows", T.StructType([*WINDOWS_SCHEMA.fields, T.StructField("version", T.LongType())])).join(finished, "version", "leftsemi")
    voids = read_if_stored(spark, f"{path}/voids", _VOIDS).join(finished, "version", "leftsemi").alias("v")
    replaced = (
        (F.col("w.icao24") == F.col("v.icao24")) & (F.col("v.version") > F.col("w.version")) & (F.col("v.from_segment") <= F.col("w.segment_id"))
    )
    return stored.alias("w").join(voids, replaced, "leftanti").select(*columns)
