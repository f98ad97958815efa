"""Flights of the state table: when each began and ended, and where."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.sequence import DEFAULT_BUCKET_SECONDS, number_runs, time_bucket

#: Longest silence within a flight, and between it and the ground reports around it.
MAX_SILENCE_SECONDS = 3600


def flight_log(
    states: DataFrame, max_silence: int = MAX_SILENCE_SECONDS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """One row per flight: a run of airborne reports of an aircraft without a ground report
    or a silence of over ``max_silence`` seconds in between.

    The take-off and landing positions are those of the ground reports next to the flight,
    NULL where there is none within ``max_silence``.  The callsign is the flight's most
    frequent one.  Reports that don't tell whether they come from the ground are left out.

    Runs are cut by (aircraft, hour) and reduced to a row each before an aircraft's runs
    come together, so a busy aircraft isn't one task's work.
    """
    reports = states.where(F.col("on_ground").isNotNull()).select("icao24", "timestamp", "seq", "on_ground", "callsign", "lat", "lon")
    reports = reports.withColumn("bucket", time_bucket(F.unix_timestamp("timestamp"), bucket_seconds))
    silent = lambda now, before: F.unix_micros(now) - F.unix_micros(before) > max_silence * 1_000_000
    runs = number_runs(
        reports, ["icao24"], ["timestamp", "seq"], "bucket", ["on_ground", "timestamp"],
        lambda now, before: (now["on_ground"] != before["on_ground"]) | silent(now["timestamp"], before["timestamp"]), "run",
    )
    place = F.struct("timestamp", "seq", "lat", "lon")
    named = F.when(~F.col("callsign").isin("", "Unknown"), F.col("callsign")).alias("callsign")
    by_name = runs.groupBy("icao24", "run", "on_ground", named).agg(
        F.count(F.lit(1)).alias("rows"), F.min(place).alias("first"), F.max(place).alias("last")
    )
    often = F.when(F.col("callsign").isNotNull(), F.struct((-F.col("rows")).alias("rows"), "callsign"))
    summary = by_name.groupBy("icao24", "run", "on_ground").agg(
        F.min(often)["callsign"].alias("callsign"), F.sum("rows").alias("reports"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    order = Window.partitionBy("icao24").orderBy("run")
    beside = summary.select(
        "*",
        F.lag(F.when(F.col("on_ground"), F.col("last"))).over(order).alias("before"),
        F.lead(F.when(F.col("on_ground"), F.col("first"))).over(order).alias("after"),
    ).where(~F.col("on_ground"))
    took_off = ~silent(F.col("first.timestamp"), F.col("before.timestamp"))
    landed = ~silent(F.col("after.timestamp"), F.col("last.timestamp"))
    return beside.select(
        "icao24", F.row_number().over(order).cast("long").alias("flight"), "callsign",
        F.col("first.timestamp").alias("start_time"), F.col("last.timestamp").alias("end_time"), "reports",
        F.when(took_off, F.col("before.lat")).alias("takeoff_lat"), F.when(took_off, F.col("before.lon")).alias("takeoff_lon"),
        F.when(landed, F.col("after.lat")).alias("landing_lat"), F.when(landed, F.col("after.lon")).alias("landing_lon"),
    )
