"""Landed snapshots to a training dataset, each stage written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.plans.ingest import backfill
from contrail.plans.preprocess import build_windows
from contrail.plans.training import prepare_dataset, save_dataset
from contrail.schemas import DATASET_SCHEMA, STATE_SCHEMA
from contrail.sources.states import read_hourly


def run_end_to_end(spark: SparkSession, snapshots: DataFrame, out_path: str) -> DataFrame:
    """Ingests ``snapshots`` into ``out_path/states`` (hourly folders), cuts
    the stored states into windows in ``out_path/windows`` and prepares the
    scaled train/test sets and scaler in ``out_path/dataset``.  Returns the
    stored dataset rows; empty when no window results."""
    states_path = f"{out_path}/states"
    if backfill(snapshots, states_path) is None:
        return spark.createDataFrame([], DATASET_SCHEMA)
    states = read_hourly(spark, states_path, STATE_SCHEMA).select(*STATE_SCHEMA.fieldNames())
    windows = build_windows(spark, states, f"{out_path}/windows")
    if windows.isEmpty():
        return spark.createDataFrame([], DATASET_SCHEMA)
    dataset, scaler = prepare_dataset(windows)
    save_dataset(dataset, scaler, f"{out_path}/dataset")
    return spark.read.parquet(f"{out_path}/dataset/windows").select(*DATASET_SCHEMA.fieldNames())
