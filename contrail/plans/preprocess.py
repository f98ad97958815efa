"""Preprocessing: the state table to stored sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.sequence import DEFAULT_BUCKET_SECONDS
from contrail.operators.tracks import (
    MAX_GAP_SECONDS,
    MIN_SEGMENT_ROWS,
    WINDOW_SIZE,
    clip_vertical_rate,
    hard_filter,
    segment_features,
    sliding_windows,
)
from contrail.schemas import POSITIONS_COLUMNS, POSITIONS_SCHEMA, WINDOW_FEATURES
from contrail.sources.states import read_hourly, read_states_month
from contrail.sources.windows import empty_windows, read_windows, write_windows

#: What segments and window features are made from.
FEATURE_INPUT = [
    "icao24", "timestamp", "seq", "on_ground", "lat", "lon", "alt", "velocity", "true_track", "acceleration", "turn_rate",
    "vertical_rate", "category",
]


def training_windows(
    states: DataFrame,
    max_gap: int = MAX_GAP_SECONDS,
    min_len: int = MIN_SEGMENT_ROWS,
    size: int = WINDOW_SIZE,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Strict filter, vertical-rate clip, segments, fill, deltas and every
    ``size``-row window of the 13 features.

    The table is scanned twice, for the columns it needs and for what crosses an hour.
    One exchange on (icao24, hour) cuts the segments, whose rows are checkpointed; one
    more carries filling and deltas, and one on (icao24, segment_id, chunk) cuts the
    windows.  No Python runs on executors.
    """
    used = clip_vertical_rate(hard_filter(states)).select(*FEATURE_INPUT)
    feats = segment_features(used, max_gap=max_gap, min_len=min_len, bucket_seconds=bucket_seconds)
    return sliding_windows(feats, WINDOW_FEATURES, size=size)


def build_windows(spark: SparkSession, states: DataFrame, out_path: str) -> DataFrame:
    """Computes the windows, stores them with the feature names under
    ``out_path`` (nothing when there is none) and returns the stored rows."""
    if write_windows(training_windows(states), out_path):
        return read_windows(spark, out_path)
    return empty_windows(spark)


def preprocess_month(spark: SparkSession, states_path: str, out_path: str, year: int, month: int) -> DataFrame:
    """The windows of one month of an hourly state table, stored under ``out_path``.

    Only the month's folders are read, and nothing outside them counts: tracks start
    anew at its first report, and a segment that crosses its edge is cut there.
    """
    states = read_states_month(read_hourly(spark, states_path, POSITIONS_SCHEMA), year, month)
    return build_windows(spark, states.select(*POSITIONS_COLUMNS), out_path)
