"""Ingest validation: which flattened reports may enter the state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import in_range

VELOCITY_RANGE = (0.0, 400.0)  # m/s, inclusive; NULL passes at ingest
INGEST_ALTITUDE_RANGE = (-500.0, 18000.0)  # metres, inclusive; NULL passes at ingest

REJECT_COLUMNS = [
    "poll_id", "api_time", "pos", "icao24", "latitude", "longitude",
    "baro_altitude", "velocity", "reason",
]


def has_position():
    return F.col("icao24").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def require_position(reports: DataFrame) -> DataFrame:
    """Drops reports without an address or a position; coordinates are not
    range-checked and odd addresses (empty, leading '~') are kept."""
    return reports.where(has_position())


def plausible_states(
    reports: DataFrame,
    velocity: tuple[float, float] = VELOCITY_RANGE,
    altitude: tuple[float, float] = INGEST_ALTITUDE_RANGE,
) -> DataFrame:
    """Drops reports whose speed or altitude is out of range (bounds inclusive,
    NULL passes)."""
    return reports.where(
        in_range("velocity", *velocity, null_passes=True)
        & in_range("baro_altitude", *altitude, null_passes=True)
    )


def reject_reason(
    velocity: tuple[float, float] = VELOCITY_RANGE,
    altitude: tuple[float, float] = INGEST_ALTITUDE_RANGE,
):
    """The first validation rule a report fails, or NULL if it passes all."""
    return (
        F.when(~has_position(), F.lit("no_position"))
        .when(~in_range("velocity", *velocity, null_passes=True), F.lit("velocity"))
        .when(~in_range("baro_altitude", *altitude, null_passes=True), F.lit("altitude"))
    )


def rejected_reports(reports: DataFrame, **ranges) -> DataFrame:
    """Quarantine: every report validation drops, with the first failing rule
    ('no_position', 'velocity', 'altitude').  With :func:`plausible_states`
    after :func:`require_position` it splits the input exactly."""
    return (
        reports.withColumn("reason", reject_reason(**ranges))
        .where(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def validate_reports(reports: DataFrame, **ranges) -> DataFrame:
    """require_position then plausible_states."""
    return plausible_states(require_position(reports), **ranges)
