"""Data-quality profiling of the state table.  Each function returns the
table behind one chart or printout of the profiling notebook."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.ranking import global_rank
from contrail.operators.stats import (
    approx_quantiles,
    exact_quantiles,
    fence_stats,
    long_form,
    summary_table,
)

DESCRIBE_COLUMNS = [
    "lat", "lon", "alt", "velocity", "true_track", "acceleration", "turn_rate", "vertical_rate", "category",
]
RATE_COLUMNS = ["acceleration", "turn_rate", "vertical_rate"]
BOX_COLUMNS = ["velocity", "acceleration", "turn_rate", "vertical_rate"]
TAIL_PROBS = [0.001, 0.01, 0.99, 0.999]
RICH_ROWS = 20


def table_overview(states: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per column in table order: Spark SQL type name, non-NULL count, plus the
    table's row count and number of distinct files on every row."""
    cols = states.columns
    agg = states.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct(file_col).alias("_files"),
        *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(states.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, c in enumerate(cols)
    ])
    return agg.select(F.inline(rows), F.col("_rows").alias("rows"), F.col("_files").alias("files"))


def null_counts(states: DataFrame) -> DataFrame:
    """NULLs per column (empty strings and NaN are not NULL)."""
    cols = states.columns
    agg = states.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
    return agg.select(F.inline(rows))


def describe_columns(states: DataFrame, columns: Sequence[str] = DESCRIBE_COLUMNS,
                     approximate: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column over
    its non-NULL values.  Exact quartiles use a distributed rank; with
    ``approximate=True`` they come from a bounded-memory sketch."""
    values = long_form(states, columns)
    return summary_table(values, "column_name", "value", list(columns), approximate=approximate)


def aircraft_counts(states: DataFrame) -> DataFrame:
    """Rows per aircraft and its rank by rows (descending), then icao24."""
    counts = states.groupBy("icao24").agg(F.count(F.lit(1)).alias("rows"))
    return global_rank(counts, [F.desc("rows"), F.asc("icao24")], rank_col="rank").select("icao24", "rows", "rank")


def aircraft_density(states: DataFrame, rich: int = RICH_ROWS) -> DataFrame:
    """Distinct aircraft, rows, mean and max rows per aircraft, aircraft seen
    once and aircraft with more than ``rich`` rows."""
    counts = states.groupBy("icao24").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        (F.sum("n") / F.count(F.lit(1))).cast("double").alias("mean_rows"),
        F.max("n").alias("max_rows"),
        F.count_if(F.col("n") == 1).alias("seen_once"),
        F.count_if(F.col("n") > rich).alias("rich"),
    )


def rich_aircraft(states: DataFrame, rich: int = RICH_ROWS) -> DataFrame:
    """Aircraft with more than ``rich`` rows, with their counts (HAVING)."""
    return states.groupBy("icao24").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > rich)


def extreme_counts(states: DataFrame, vertical_rate: float = 100.0, acceleration: float = 10.0) -> DataFrame:
    """Rows whose stored |vertical_rate| or |acceleration| is strictly over the
    limit, counted separately, on unclipped values."""
    return states.agg(
        F.count_if(F.abs("vertical_rate") > vertical_rate).alias("vertical_rate_over"),
        F.count_if(F.abs("acceleration") > acceleration).alias("acceleration_over"),
    )


def _quantile_grid(states: DataFrame, columns, probs, approximate: bool) -> DataFrame:
    spark = states.sparkSession
    values = long_form(states, columns)
    q = (approx_quantiles if approximate else exact_quantiles)(values, "column_name", "value", probs)
    grid = spark.createDataFrame(
        [(c, float(p)) for c in columns for p in probs], "column_name string, prob double"
    )
    return grid.join(q, ["column_name", "prob"], "left").select("column_name", "prob", "value")


def tail_quantiles(states: DataFrame, columns: Sequence[str] = RATE_COLUMNS,
                   probs: Sequence[float] = TAIL_PROBS, approximate: bool = False) -> DataFrame:
    """Interpolated (or, approximately, sketched) tail quantiles of the rates."""
    return _quantile_grid(states, list(columns), list(probs), approximate)


def box_stats(states: DataFrame, columns: Sequence[str] = BOX_COLUMNS, approximate: bool = False) -> DataFrame:
    """Quartiles, IQR, whiskers (furthest values within 1.5 IQR of the box)
    and outlier counts below and above the fences."""
    columns = list(columns)
    q = _quantile_grid(states, columns, [0.25, 0.5, 0.75], approximate).collect()
    by_col: dict[str, dict[float, float]] = {}
    for r in q:
        by_col.setdefault(r["column_name"], {})[r["prob"]] = r["value"]
    quartiles = {
        c: (v[0.25], v[0.5], v[0.75]) for c, v in by_col.items() if v.get(0.25) is not None
    }
    return fence_stats(states, columns, quartiles)


def geo_extent(states: DataFrame) -> DataFrame:
    """Bounding box of all positions."""
    return states.agg(
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
    )


def geo_density(states: DataFrame, cell: float = 1.0) -> DataFrame:
    """Rows per ``cell``-degree grid cell (floor of lon / cell, lat / cell)."""
    located = states.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy(
        F.floor(F.col("lon") / cell).cast("long").alias("lon_cell"),
        F.floor(F.col("lat") / cell).cast("long").alias("lat_cell"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def per_aircraft_rows(states: DataFrame) -> DataFrame:
    """One value per aircraft: its row count, as column ``value``."""
    return states.groupBy("icao24").agg(F.count(F.lit(1)).cast("double").alias("value"))


def one_row_summary(values: DataFrame, value: str = "value", approximate: bool = False) -> DataFrame:
    """describe-style one-row summary of a single value column."""
    tagged = values.select(F.lit("v").alias("_g"), F.col(value).cast("double").alias("value")).where(
        F.col("value").isNotNull()
    )
    return summary_table(tagged, "_g", "value", ["v"], approximate=approximate).drop("_g")


def category_mix(states: DataFrame) -> DataFrame:
    """Reports and distinct aircraft per emitter class code; NULL is a class of
    its own.  Counting per aircraft first spreads a frequent class."""
    per_aircraft = states.groupBy("category", "icao24").agg(F.count(F.lit(1)).alias("n"))
    return per_aircraft.groupBy("category").agg(F.sum("n").alias("reports"), F.count("icao24").alias("aircraft"))
