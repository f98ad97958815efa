"""Previews, top-k selections, seeded samples and semi joins on aircraft.

Samples are ordered by a seeded 64-bit hash, which any engine can repeat and
which needs no second pass; top-k selections compile to Spark's bounded
``TakeOrderedAndProject``.  Key sets are broadcast only where their size is
fixed by a parameter (``n``, ``k``, one top aircraft).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.profile import RICH_ROWS
from contrail.operators.tracks import time_gaps

TRACK_SORT = ["icao24", "timestamp", "seq"]


def _numbered(df: DataFrame, order, name: str = "pos") -> DataFrame:
    """Numbers the rows of an already limited (small) frame in ``order``."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)


def ordered_preview(states: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in track order (icao24, timestamp, seq), with pos."""
    return _numbered(states.orderBy(*TRACK_SORT).limit(n), TRACK_SORT)


def top_aircraft(states: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` aircraft with most rows (ties to the smaller icao24), with rank."""
    counts = states.groupBy("icao24").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), F.asc("icao24")).limit(k)
    return _numbered(top, [F.desc("rows"), F.asc("icao24")], "rank")


def tracks_of(states: DataFrame, keys: DataFrame, bounded: bool = True) -> DataFrame:
    """Rows whose aircraft is in ``keys`` (a semi join).  A key set of bounded
    size is broadcast; otherwise the join shuffles and AQE splits hot keys."""
    right = F.broadcast(keys.select("icao24")) if bounded else keys.select("icao24")
    return states.join(right, "icao24", "left_semi").select(*states.columns)


def top_aircraft_trace(states: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the aircraft with most rows, in (timestamp, seq)
    order: time, speed and stored rates."""
    rows = tracks_of(states, top_aircraft(states, 1))
    first = rows.orderBy("timestamp", "seq").limit(n)
    return _numbered(first, ["timestamp", "seq"]).select(
        "pos", "icao24", "timestamp", "velocity", "acceleration", "turn_rate"
    )


def _seeded(col: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(col))


def sample_files(states: DataFrame, n: int = 10, seed: int = 0, file_col: str = "source_file") -> DataFrame:
    """All rows of ``min(n, files)`` whole files drawn without replacement."""
    files = states.select(file_col).distinct()
    chosen = files.orderBy(_seeded(file_col, seed), F.col(file_col)).limit(n)
    return states.join(F.broadcast(chosen), file_col, "left_semi").select(*states.columns)


def sample_aircraft(states: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Whole tracks of ``min(n, aircraft)`` aircraft drawn with equal chance."""
    aircraft = states.select("icao24").distinct()
    chosen = aircraft.orderBy(_seeded("icao24", seed), F.col("icao24")).limit(n)
    return states.join(F.broadcast(chosen), "icao24", "left_semi").select(*states.columns)


def sample_rows(states: DataFrame, n: int = 10_000, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, each equally likely: (seq, alt, velocity)."""
    return states.orderBy(_seeded("seq", seed), F.col("seq")).limit(n).select("seq", "alt", "velocity")


def top_aircraft_intervals(states: DataFrame) -> DataFrame:
    """Gaps between consecutive rows of the aircraft with most rows (NULL on
    its first row) and their mean on every row."""
    rows = tracks_of(states, top_aircraft(states, 1))
    gaps = time_gaps(rows, first=None)
    mean = gaps.groupBy("icao24").agg(F.avg("time_diff").alias("mean_time_diff"))
    return gaps.join(F.broadcast(mean), "icao24").select("seq", "timestamp", "time_diff", "mean_time_diff")


def top_altitude_profiles(states: DataFrame, k: int = 5) -> DataFrame:
    """(timestamp, alt) rows of the ``k`` aircraft with most rows, with rank."""
    top = top_aircraft(states, k).select("icao24", "rank")
    return states.join(F.broadcast(top), "icao24").select(
        F.col("rank").cast("int").alias("rank"), "icao24", "seq", "timestamp", "alt"
    )


def tracks_of_rich_aircraft(states: DataFrame, rich: int = RICH_ROWS) -> DataFrame:
    """All rows of aircraft with more than ``rich`` rows.  The rich set grows
    with the data, so it is not broadcast blindly; AQE's skew handling splits
    a hot aircraft on the large side of the shuffled semi join."""
    counts = states.groupBy("icao24").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > rich)
    return tracks_of(states, counts, bounded=False)
