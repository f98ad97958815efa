"""Dataset preparation: stored windows to scaled, clipped train/test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.dataset import (
    CLIP_LIMIT,
    SHUFFLE_SEED,
    TRAIN_FRACTION,
    WINDOW_KEYS,
    apply_scaler,
    clip_scaled,
    dataset_shape,
    fit_scaler,
    quality_report,
    select_features,
    shuffle_key,
    split_windows,
)
from contrail.schemas import MODEL_FEATURES
from contrail.sources.dataset_store import write_dataset


def prepare_dataset(
    windows: DataFrame,
    features=MODEL_FEATURES,
    train: float = TRAIN_FRACTION,
    order=WINDOW_KEYS,
    clip_limit: float = CLIP_LIMIT,
    seed: int = SHUFFLE_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Returns (dataset, scaler).

    The windows are reduced to ``features`` and split 80/20 by ``order`` at an exact
    cut.  They are read once to fit the scaler and once to scale them, so they should be a
    stored table.  The scaler is fitted on train
    rows only; both splits are standardised with it, clipped and cast to
    FLOAT.  ``shuffle_key`` orders train rows pseudo-randomly.
    """
    selected = select_features(windows, features)
    split = split_windows(selected, train, order)
    scaler = fit_scaler(split.where(F.col("split") == "train"), features)
    scaled = clip_scaled(apply_scaler(split, scaler), clip_limit)
    dataset = scaled.select(
        "icao24", "segment_id", "window_start", "start_time", "split",
        shuffle_key(seed).alias("shuffle_key"), "window",
    )
    return dataset, scaler


def save_dataset(dataset: DataFrame, scaler: DataFrame, path: str) -> dict[str, DataFrame]:
    """Writes the dataset, the scaler and, as ``quality`` and ``shape`` beside
    them, the reports on NULL and infinite cells and on the size of each split;
    returns the stored reports."""
    write_dataset(dataset, scaler, path)
    stored = dataset.sparkSession.read.schema(dataset.schema).parquet(f"{path}/windows")
    reports = {"quality": quality_report(stored), "shape": dataset_shape(stored)}
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{path}/{name}")
    return {name: stored.sparkSession.read.parquet(f"{path}/{name}") for name in reports}
