"""Newly landed traffic, prepared for a model that stored windows have trained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.dataset import apply_scaler, clip_scaled, fit_scaler, select_features, split_windows
from contrail.plans.ingest import ingest_snapshots
from contrail.plans.preprocess import training_windows
from contrail.sources.dataset_store import read_scaler, write_scaler


def store_scaler(windows: DataFrame, path: str) -> None:
    """Fits the scaler on the train split of stored windows and writes it to ``path``,
    as dataset preparation does beside a dataset."""
    split = split_windows(select_features(windows))
    write_scaler(fit_scaler(split.where(F.col("split") == "train")), path)


def scale_new_windows(spark: SparkSession, snapshots: DataFrame, dataset_path: str, out_path: str) -> DataFrame:
    """Ingests ``snapshots``, cuts the reports into windows, reduces them to the features of
    the scaler stored in ``dataset_path`` and scales and clips them with it.

    Writes the result to ``out_path`` and returns it: keys, ``start_time`` and the window
    as FLOAT.  The new data never changes the scaler, so a window scales the same in any
    feed.  A NULL stays NULL, and so does a feature that the scaler has no mean for.
    """
    scaler = read_scaler(spark, dataset_path)
    features = [r["feature"] for r in scaler.orderBy("position").select("feature").collect()]
    windows = select_features(training_windows(ingest_snapshots(snapshots)), features)
    scaled = clip_scaled(apply_scaler(windows, scaler))
    scaled.write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(scaled.schema).parquet(out_path)
