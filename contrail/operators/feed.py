"""How complete and punctual the feed of poll responses was."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feed_health(snapshots: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per UTC hour with polls: ``polls``, those without any state,
    repeated deliveries, the longest time since the poll before, and the longest
    delay until a poll first landed (NULL where no landing is known)."""
    first_landing = deliveries.groupBy("poll_id").agg(F.min("landed_at").alias("landed_at"))
    filled = F.coalesce(F.size("states") > 0, F.lit(False))
    polls = snapshots.select("poll_id", "time", filled.alias("filled")).groupBy("poll_id").agg(
        F.min("time").alias("time"), F.max("filled").alias("filled"), F.count(F.lit(1)).alias("copies")
    )
    polls = polls.join(first_landing, "poll_id", "left").withColumn("hour", F.floor(F.col("time") / 3600))
    gap = F.col("time") - F.lag("time").over(Window.partitionBy("hour").orderBy("time"))
    hours = polls.withColumn("gap", F.when(gap > 0, gap)).groupBy("hour").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(~F.col("filled")).alias("empty_polls"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.max("gap").alias("gap"),
        F.max(F.col("landed_at") - F.col("time")).alias("max_delay"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
    )
    # One row an hour, under 9,000 a year, so a single ordered window is small.
    since = F.col("first") - F.lag("last").over(Window.orderBy("hour"))
    return hours.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
        "polls",
        "empty_polls",
        "repeats",
        F.greatest("gap", since).alias("longest_gap"),
        "max_delay",
    )
