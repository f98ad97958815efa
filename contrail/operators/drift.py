"""How far the features of new windows have moved from those of the training windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.ranking import running_total


def _counted(windows: DataFrame, side: str) -> DataFrame:
    """Cells per feature position and value, to 6 decimals, with the sum of their exact values."""
    cells = windows.select(F.explode("window").alias("step")).select(F.posexplode("step").alias("position", "exact"))
    cells = cells.withColumn("exact", F.when(~F.isnan("exact"), F.col("exact")))
    # Adding 0.0 turns a negative zero into the ordinary one.
    counts = cells.groupBy("position", (F.round("exact", 6) + 0.0).alias("value"))
    return counts.agg(F.count(F.lit(1)).alias("rows"), F.sum("exact").alias("total")).withColumn("side", F.lit(side))


def feature_drift(train: DataFrame, new: DataFrame, scaler: DataFrame) -> DataFrame:
    """One row per feature of ``scaler``: values and share of missing cells in ``train`` and
    ``new`` windows, the shift of the mean in units of the scaler, and the largest
    difference between the two distribution functions (0 if equal, 1 if apart).

    Cells are counted by value before anything is sorted, and the distribution functions are
    running sums across partitions, so that no task holds a feature.
    """
    rows = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("rows"))), F.lit(0))
    counts = _counted(train, "train").unionAll(_counted(new, "new")).groupBy("position", "value").agg(
        rows("train").alias("train"), rows("new").alias("new"), F.sum(F.when(F.col("side") == "new", F.col("total"))).alias("total")
    ).checkpoint()
    known = F.col("value").isNotNull()
    sizes = counts.groupBy("position").agg(
        *[F.coalesce(F.sum(F.when(known, F.col(s))), F.lit(0)).alias(f"{s}_values") for s in ("train", "new")],
        *[F.sum(s).alias(f"{s}_cells") for s in ("train", "new")], F.sum("total").alias("total"),
    )
    # Both shares over a common denominator: whole numbers, whose sum is 0 at a feature's end.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    both = counts.where(known).join(F.broadcast(sizes), "position").where("train_values > 0 and new_values > 0")
    ahead = both.select("position", "value", (whole("train") * whole("new_values") - whole("new") * whole("train_values")).alias("ahead"))
    apart = running_total(ahead, ["position", "value"], "ahead", "upto").groupBy("position").agg(F.max(F.abs("upto")).alias("apart"))
    share = lambda side: F.when(F.col(f"{side}_cells") > 0, (F.col(f"{side}_cells") - F.col(f"{side}_values")) / F.col(f"{side}_cells")).alias(f"{side}_missing")
    some = lambda side: F.nullif(F.col(f"{side}_values"), F.lit(0))
    shift = F.when(F.col("train_values") > 0, (F.col("total") / some("new") - F.col("mean")) / F.col("scale"))
    return scaler.join(sizes, "position", "left").join(apart, "position", "left").select(
        "position", "feature",
        *[F.coalesce(f"{s}_values", F.lit(0)).cast("long").alias(f"{s}_values") for s in ("train", "new")],
        share("train"), share("new"), shift.alias("shift"),
        (F.col("apart").cast("double") / some("train") / some("new")).alias("distance"),
    )
