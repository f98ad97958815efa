"""The profiling notebook as one job over the state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import profile as prof
from contrail.operators import tracks as trk
from contrail.operators.stats import histogram


def profile_states(spark: SparkSession, states: DataFrame, out_path: str) -> DataFrame:
    """Computes every profile of the state table, writes each as its own
    Parquet table under ``out_path`` and returns a long summary
    ``(section, item, metric, value)`` of the scalar results.

    The table is scanned once per profile; the per-aircraft counts and the
    session lengths are written once and reused by the sections that need
    them, which cuts their lineage.
    """
    per_aircraft = prof.per_aircraft_rows(states)
    per_aircraft.write.parquet(f"{out_path}/per_aircraft_rows")
    per_aircraft = spark.read.parquet(f"{out_path}/per_aircraft_rows")
    sessions = trk.gap_sessions(states)
    sessions.write.parquet(f"{out_path}/sessions")
    sessions = spark.read.parquet(f"{out_path}/sessions")
    gaps = trk.time_gaps(states, first=None).where(F.col("time_diff").isNotNull())

    tables = {
        "overview": prof.table_overview(states),
        "null_counts": prof.null_counts(states),
        "describe": prof.describe_columns(states, approximate=True),
        "density": prof.aircraft_density(states),
        "extremes": prof.extreme_counts(states),
        "tails": prof.tail_quantiles(states, approximate=True),
        "box": prof.box_stats(states, approximate=True),
        "extent": prof.geo_extent(states),
        "geo_density": prof.geo_density(states),
        "rows_per_aircraft": prof.one_row_summary(per_aircraft, approximate=True),
        "rows_per_aircraft_histogram": histogram(per_aircraft, "value", 50, "aircraft"),
        "intervals": histogram(gaps, "time_diff", 100, "gaps"),
        "session_lengths": prof.one_row_summary(
            sessions.select(F.col("rows").cast("double").alias("value")), approximate=True
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{out_path}/{name}")

    def melt(section: str, item_col: str | None, metrics: list[str]) -> DataFrame:
        df = spark.read.parquet(f"{out_path}/{section}")
        item = F.col(item_col).cast("string") if item_col else F.lit("")
        rows = F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
        ])
        return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(rows))

    stat_cols = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    parts = [
        melt("overview", "column_name", ["non_null", "rows", "files"]),
        melt("null_counts", "column_name", ["nulls"]),
        melt("describe", "column_name", stat_cols),
        melt("density", None, ["aircraft", "rows", "mean_rows", "max_rows", "seen_once", "rich"]),
        melt("extremes", None, ["vertical_rate_over", "acceleration_over"]),
        melt("tails", "column_name", ["prob", "value"]),
        melt("box", "column_name", ["q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                                    "outliers_low", "outliers_high"]),
        melt("extent", None, ["min_lon", "max_lon", "min_lat", "max_lat"]),
        melt("rows_per_aircraft", None, stat_cols),
        melt("session_lengths", None, stat_cols),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
