"""Aircraft that came too close to each other."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.tracks import EARTH_RADIUS, great_circle

#: Usual separation en route: 5 nautical miles or 1,000 feet, in metres.
LEAST_DISTANCE, LEAST_ALTITUDE = 9260.0, 304.8
#: Longest time between two losses of one encounter.
ENCOUNTER_SECONDS = 300


def _cells(band: Column, height: float, angle: float) -> Column:
    """Cells around the globe in a latitude band, each so wide that no circle of ``angle``
    degrees around a point in or next to the band spans more than one cell's width."""
    edge = F.greatest(F.abs(band), F.abs(band + 1)) * height + height
    reach = F.degrees(F.asin(math.sin(math.radians(angle)) / F.cos(F.radians(edge))))
    return F.when(edge + angle < 90, F.greatest(F.floor(180 / reach), F.lit(1))).otherwise(1).cast("long")


def separation_losses(
    states: DataFrame, distance: float = LEAST_DISTANCE, altitude: float = LEAST_ALTITUDE, max_gap: int = ENCOUNTER_SECONDS
) -> DataFrame:
    """One row per encounter of two airborne aircraft that were, in the same poll, less than
    ``distance`` metres apart and less than ``altitude`` metres in height.

    The globe is laid out in cells.  Every report is in one cell and is also sent to the few
    cells that its surroundings touch, so only reports near each other in the same poll meet,
    across the 180th meridian and the poles as well.
    """
    angle = math.degrees(distance / EARTH_RADIUS) * 1.001  # a little more, for rounding
    height = 1.2 * angle
    air = states.where(~F.col("on_ground") & F.col("alt").isNotNull()).select("icao24", "api_time", "lat", "lon", "alt")
    band = F.floor(F.col("lat") / height)
    width = 360 / F.col("cells")
    one = air.withColumn("band", band).withColumn("cells", _cells(F.col("band"), height, angle))
    one = one.withColumn("cell", F.pmod(F.floor((F.col("lon") + 180) / width), F.col("cells"))).drop("cells")

    near = air.withColumn("band", F.explode(F.sequence(F.floor((F.col("lat") - angle) / height), F.floor((F.col("lat") + angle) / height))))
    near = near.withColumn("cells", _cells(F.col("band"), height, angle))
    reach = F.degrees(F.asin(F.least(F.lit(1.0), math.sin(math.radians(angle)) / F.cos(F.radians("lat")))))
    low, high = (F.floor((F.col("lon") + 180 + sign * reach) / width) for sign in (-1, 1))
    touched = F.when(F.col("cells") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(low, high))
    near = near.withColumn("cell", F.explode(F.array_distinct(F.transform(touched, lambda c: F.pmod(c, F.col("cells")))))).drop("cells")
    one, near = one.alias("a"), near.alias("b")

    apart = great_circle(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    level = F.round(F.abs(F.col("a.alt") - F.col("b.alt")), 2)
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("api_time", "band", "cell")]
    losses = one.join(near, [*same, F.col("a.icao24") < F.col("b.icao24")]).select(
        F.col("a.icao24").alias("icao24_a"), F.col("b.icao24").alias("icao24_b"), F.col("a.api_time").alias("api_time"),
        F.struct(apart.alias("distance"), level.alias("level")).alias("gap"),
    ).where((F.col("gap.distance") < distance) & (F.col("gap.level") < altitude))

    pair = ["icao24_a", "icao24_b"]
    polls = losses.groupBy(*pair, "api_time").agg(F.min("gap").alias("gap"))
    order = Window.partitionBy(*pair).orderBy("api_time")
    new = F.coalesce(F.col("api_time") - F.lag("api_time").over(order) > max_gap, F.lit(True))
    numbered = polls.withColumn("new", new.cast("int")).withColumn("encounter", F.sum("new").over(order))
    return numbered.groupBy(*pair, "encounter").agg(
        F.timestamp_seconds(F.min("api_time")).alias("start_time"), F.timestamp_seconds(F.max("api_time")).alias("end_time"),
        F.count(F.lit(1)).alias("polls"), F.min("gap").alias("gap"),
    ).select(*pair, "start_time", "end_time", "polls", "gap.distance", F.col("gap.level").alias("altitude_difference"))
