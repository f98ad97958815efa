"""Rates of change of each accepted report against the aircraft's previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import heading_delta, rate
from contrail.operators.dedup import ARRIVAL_ORDER
from contrail.operators.sequence import DEFAULT_BUCKET_SECONDS, previous, time_bucket

STATE_TTL_SECONDS = 3600  # an aircraft silent longer than this starts afresh


def with_previous_report(reports: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Adds the previous accepted report of the same aircraft in arrival order:
    ``prev_event_time``, ``prev_velocity``, ``prev_baro_altitude``,
    ``prev_true_track`` (NULL without one) and ``dt`` in whole seconds."""
    bucketed = reports.withColumn("_bucket", time_bucket(F.col("api_time"), bucket_seconds))
    out = previous(
        bucketed,
        keys=["icao24"],
        order=ARRIVAL_ORDER,
        bucket="_bucket",
        cols=["event_time", "velocity", "baro_altitude", "true_track"],
    ).drop("_bucket")
    return out.withColumn(
        "dt", F.unix_seconds("event_time") - F.unix_seconds("prev_event_time")
    )


def kinematics(
    reports: DataFrame,
    ttl: int = STATE_TTL_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """acceleration, vertical_rate and turn_rate of each deduplicated report.

    The previous report is the aircraft's previous accepted one in arrival
    order, late or not (a late report gets zero rates yet becomes the next
    reference).  All rates are 0 on first sight, when ``dt <= 0`` or when the
    poll time is more than ``ttl`` seconds after the previous report's time.
    Keeps the input columns and adds ``prev_event_time``, ``dt`` and the rates.
    """
    prev = with_previous_report(reports, bucket_seconds)
    live = (
        F.col("prev_event_time").isNotNull()
        & (F.col("dt") > 0)
        & ((F.col("api_time") - F.unix_seconds("prev_event_time")) <= ttl)
    )
    dt = F.col("dt")
    rates = {
        "acceleration": rate("velocity", "prev_velocity", dt),
        "vertical_rate": rate("baro_altitude", "prev_baro_altitude", dt),
        "turn_rate": heading_delta("true_track", "prev_true_track") / dt.cast("double"),
    }
    out = prev
    for name, expr in rates.items():
        out = out.withColumn(name, F.when(live, expr).otherwise(F.lit(0.0)))
    return out.drop("prev_velocity", "prev_baro_altitude", "prev_true_track")


def late_reports(kin: DataFrame) -> DataFrame:
    """Accepted reports no newer than the aircraft's previous accepted one."""
    return kin.where(F.col("prev_event_time").isNotNull() & (F.col("dt") <= 0)).select(
        "icao24", "event_time", "api_time", F.col("prev_event_time").alias("prev_time"), "dt"
    )


def state_expiry_resets(kin: DataFrame, ttl: int = STATE_TTL_SECONDS) -> DataFrame:
    """Accepted reports whose aircraft was silent for more than ``ttl`` seconds
    of poll time, so their rates restart at zero."""
    silence = F.col("api_time") - F.unix_seconds("prev_event_time")
    return kin.where(F.col("prev_event_time").isNotNull() & (silence > ttl)).select(
        "icao24", "event_time", "api_time", F.col("prev_event_time").alias("prev_time"),
        silence.alias("silence"),
    )
