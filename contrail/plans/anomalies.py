"""Anomaly detection in new traffic with a model of the stored training windows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.anomaly import Model, fit_components, score_windows
from contrail.operators.dataset import WINDOW_KEYS
from contrail.operators.stats import exact_quantiles
from contrail.plans.new_data import scale_new_windows
from contrail.plans.training import prepare_dataset, save_dataset

#: Share of the test windows that count as ordinary.
ORDINARY = 0.99


def train_detector(windows: DataFrame, path: str, ordinary: float = ORDINARY) -> None:
    """Prepares a dataset from stored ``windows`` in ``path`` and adds what detection needs:
    ``model``, fitted on the train split, and ``threshold``, the ``ordinary`` quantile of
    the test split's scores, NULL where a split has no windows."""
    spark = windows.sparkSession
    dataset, scaler = prepare_dataset(windows)
    save_dataset(dataset, scaler, path)
    stored = spark.read.schema(dataset.schema).parquet(f"{path}/windows")
    model = fit_components(stored.where("split = 'train'"))
    rows = [] if model is None else [(i, v.tolist()) for i, v in enumerate([model.mean, *model.components])]
    spark.createDataFrame(rows, "position int, vector array<double>").coalesce(1).write.parquet(f"{path}/model")
    scores = score_windows(stored.where("split = 'test'"), model, ["split"]).where("score is not null")
    limit = exact_quantiles(scores, "split", "score", [ordinary]).agg(F.max("score").alias("threshold"))
    limit.write.parquet(f"{path}/threshold")


def read_detector(spark: SparkSession, path: str) -> tuple[Model | None, float | None]:
    """The model, whose first stored vector is the mean, and the threshold."""
    vectors = [r["vector"] for r in spark.read.parquet(f"{path}/model").orderBy("position").collect()]
    threshold = spark.read.parquet(f"{path}/threshold").first()["threshold"]
    return (Model(np.array(vectors[0]), np.array(vectors[1:]).reshape(-1, len(vectors[0]))) if vectors else None), threshold


def detect_anomalies(spark: SparkSession, snapshots: DataFrame, detector_path: str, out_path: str) -> DataFrame:
    """Scores the windows of newly landed ``snapshots`` with the detector in ``detector_path``.

    Writes ``windows`` and ``scores`` below ``out_path`` and returns the latter: the
    window's keys, ``start_time``, ``score`` and ``threshold``.  A window is anomalous if its
    score is above the threshold; new windows change neither.
    """
    windows = scale_new_windows(spark, snapshots, detector_path, f"{out_path}/windows")
    model, threshold = read_detector(spark, detector_path)
    scored = score_windows(windows, model, [*WINDOW_KEYS, "start_time"]).withColumn("threshold", F.lit(threshold).cast("double"))
    scored.write.parquet(f"{out_path}/scores")
    return spark.read.schema(scored.schema).parquet(f"{out_path}/scores")
