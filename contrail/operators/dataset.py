"""Training-set preparation over stored windows: feature selection, an exact
80/20 split, train-only standardisation, clipping, quality counts, a seeded
shuffle order and shapes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.ordering import first_rows, permuted
from contrail.operators.ranking import global_rank
from contrail.schemas import MODEL_FEATURES, WINDOW_FEATURES

WINDOW_KEYS = ["icao24", "segment_id", "window_start"]
TRAIN_FRACTION = 0.8
CLIP_LIMIT = 5.0
SHUFFLE_SEED = 42
SPLITS = ["train", "test"]


def select_features(
    windows: DataFrame,
    names: Sequence[str] = MODEL_FEATURES,
    stored: Sequence[str] = WINDOW_FEATURES,
) -> DataFrame:
    """Reduces every step of every window to ``names``, in that order.  The
    stored step layout is ``stored``; an unknown name is an error."""
    stored = list(stored)
    unknown = [n for n in names if n not in stored]
    if unknown:
        raise ValueError(f"unknown window features: {unknown}; stored features are {stored}")
    idx = [stored.index(n) for n in names]
    reduced = F.transform("window", lambda s: F.array(*[s[i] for i in idx]))
    return windows.withColumn("window", reduced)


def split_cut(n: int, train: float = TRAIN_FRACTION) -> int:
    """Number of train rows among ``n``: floor(train * n)."""
    return int(math.floor(train * n))


def split_windows(windows: DataFrame, train: float = TRAIN_FRACTION, order: Sequence[str] = WINDOW_KEYS) -> DataFrame:
    """Adds ``split``: 'train' for the first floor(train * N) rows in ``order``,
    else 'test'.  Exact repeats count as windows.  Only keys are counted to find the cut;
    the windows themselves are neither sorted nor stored."""
    cut = first_rows(windows, split_cut(windows.count(), train), order, "_train")
    return cut.withColumn("split", F.when(F.col("_train"), F.lit("train")).otherwise(F.lit("test"))).drop("_train")


def rank_windows(windows: DataFrame, train: float = TRAIN_FRACTION, order: Sequence[str] = WINDOW_KEYS) -> DataFrame:
    """The columns of ``order`` with ``rank``, each row's 1-based position in it, and its
    ``split``.  The rank is a distributed exact rank, not a one-task window."""
    cut = split_cut(windows.count(), train)
    ranked = global_rank(windows.select(*order), list(order), rank_col="rank")
    return ranked.withColumn("split", F.when(F.col("rank") <= cut, F.lit("train")).otherwise(F.lit("test")))


def time_order() -> list[str]:
    """Order for a time-based split: test windows start no earlier than train."""
    return ["start_time", *WINDOW_KEYS]


def fit_scaler(train_windows: DataFrame, names: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per feature over every step of every train window, NULL and NaN skipped:
    ``n``, ``mean`` and ``scale`` = population standard deviation (1 when it
    is 0; NULL mean and scale when ``n`` is 0).

    The steps are exploded inside the scan stage and reduced by one global
    aggregate with map-side partial aggregation.
    """
    names = list(names)
    steps = train_windows.select(F.explode("window").alias("s"))

    def val(j: int) -> Column:
        v = F.col("s")[j]
        return F.when(~F.isnan(v), v)

    aggs = []
    for j in range(len(names)):
        aggs += [
            F.count(val(j)).alias(f"n{j}"),
            F.avg(val(j)).alias(f"m{j}"),
            F.stddev_pop(val(j)).alias(f"s{j}"),
        ]
    wide = steps.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(j).cast("int").alias("position"),
            F.lit(name).alias("feature"),
            F.col(f"n{j}").cast("long").alias("n"),
            F.col(f"m{j}").alias("mean"),
            F.when(F.col(f"s{j}") == 0, F.lit(1.0)).otherwise(F.col(f"s{j}")).alias("scale"),
        )
        for j, name in enumerate(names)
    ])
    return wide.select(F.inline(rows))


def _scaler_arrays(scaler: DataFrame) -> tuple[list, list]:
    """The fitted means and scales in feature order (one row per feature, so
    collecting them is bounded by the feature count)."""
    rows = sorted(scaler.select("position", "mean", "scale").collect(), key=lambda r: r["position"])
    return [r["mean"] for r in rows], [r["scale"] for r in rows]


def apply_scaler(windows: DataFrame, scaler: DataFrame) -> DataFrame:
    """(x - mean_j) / scale_j for feature j of every step, as FLOAT; NULL stays
    NULL, also when the feature had no train values."""
    means, scales = _scaler_arrays(scaler)
    mean_arr = F.array(*[F.lit(m).cast("double") for m in means])
    scale_arr = F.array(*[F.lit(s).cast("double") for s in scales])
    scaled = F.transform(
        "window",
        lambda s: F.transform(s, lambda x, j: ((x - mean_arr[j]) / scale_arr[j]).cast("float")),
    )
    return windows.withColumn("window", scaled)


def clip_scaled(windows: DataFrame, limit: float = CLIP_LIMIT) -> DataFrame:
    """Caps every value to [-limit, limit] as FLOAT; NULL and NaN stay."""
    lo, hi = F.lit(-limit).cast("float"), F.lit(limit).cast("float")

    def cap(x: Column) -> Column:
        return F.when(F.isnan(x), x).when(x < lo, lo).when(x > hi, hi).otherwise(x)

    return windows.withColumn("window", F.transform("window", lambda s: F.transform(s, cap)))


def quality_report(dataset: DataFrame, spark=None) -> DataFrame:
    """Per split ('train' and 'test', also when empty): windows, NULL or NaN
    cells and infinite cells.  Nothing is removed."""
    cells = F.flatten("window")
    per_row = dataset.select(
        "split",
        F.size(F.filter(cells, lambda x: x.isNull() | F.isnan(x))).alias("_null"),
        F.size(F.filter(cells, lambda x: x.isNotNull() & (F.abs(x) == F.lit(float("inf"))))).alias("_inf"),
    )
    agg = per_row.groupBy("split").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("_null").alias("null_cells"),
        F.sum("_inf").alias("infinite_cells"),
    )
    spark = spark or dataset.sparkSession
    splits = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    return splits.join(agg, "split", "left").select(
        "split",
        F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
        F.coalesce("null_cells", F.lit(0)).cast("long").alias("null_cells"),
        F.coalesce("infinite_cells", F.lit(0)).cast("long").alias("infinite_cells"),
    )


def shuffle_key(seed: int = SHUFFLE_SEED, keys: Sequence[str] = WINDOW_KEYS) -> Column:
    """A string fixed by the seed and the window's keys whose order is a
    pseudo-random permutation of the windows."""
    parts = [F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]]
    return F.sha2(F.concat_ws("|", *parts), 256)


def shuffle_order(train: DataFrame, seed: int = SHUFFLE_SEED) -> DataFrame:
    """The keys of the rows with ``shuffle_rank``, 1 to the row count, each once: a random
    order that the seed and the keys fix.  Rows are numbered by their keys alone."""
    numbered = global_rank(train.select(*WINDOW_KEYS), WINDOW_KEYS, rank_col="_number")
    place = permuted(F.col("_number"), train.count(), seed)
    return numbered.withColumn("shuffle_rank", place).drop("_number")


def dataset_shape(dataset: DataFrame, spark=None) -> DataFrame:
    """Windows, steps per window and values per step, per split and overall;
    steps and features are 0 for a split without windows."""
    spark = spark or dataset.sparkSession
    per_row = dataset.select(
        "split",
        F.size("window").alias("_steps"),
        F.coalesce(F.size(F.col("window")[0]), F.lit(0)).alias("_features"),
    )
    stats = [
        F.count(F.lit(1)).alias("windows"),
        F.max("_steps").alias("steps"),
        F.max("_features").alias("features"),
    ]
    per_split = per_row.groupBy("split").agg(*stats)
    overall = per_row.agg(*stats).select(F.lit("all").alias("split"), "*")
    splits = spark.createDataFrame([(s,) for s in [*SPLITS, "all"]], "split string")
    return splits.join(per_split.unionByName(overall), "split", "left").select(
        "split",
        F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
        F.coalesce("steps", F.lit(0)).cast("int").alias("steps"),
        F.coalesce("features", F.lit(0)).cast("int").alias("features"),
    )


def numeric_features(
    table: DataFrame, key: str = "seq", exclude: Sequence[str] = ("segment_id", "seq", "api_time")
) -> DataFrame:
    """The key and every column of a numeric type, in table order, without
    those in ``exclude``.  Types decide, not values."""
    numeric = [f.name for f in table.schema.fields if isinstance(f.dataType, T.NumericType)]
    return table.select(key, *[c for c in numeric if c != key and c not in exclude])
