"""Train/test dataset and fitted scaler, saved for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_scaler(scaler: DataFrame, path: str) -> None:
    """Writes the scaler, a row for each feature, into the dataset folder ``path``."""
    scaler.coalesce(1).write.mode("errorifexists").parquet(f"{path}/scaler")


def read_scaler(spark: SparkSession, path: str) -> DataFrame:
    """The scaler of the dataset in ``path``: position, feature, n, mean and scale."""
    return spark.read.parquet(f"{path}/scaler")


def write_dataset(dataset: DataFrame, scaler: DataFrame, path: str) -> None:
    """Writes train and test rows partitioned by ``split`` (train rows in
    shuffle order within each file) and the scaler as its own small table."""
    (
        dataset.sortWithinPartitions("split", "shuffle_key")
        .write.mode("errorifexists")
        .partitionBy("split")
        .parquet(f"{path}/windows")
    )
    write_scaler(scaler, path)


def read_dataset(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The dataset rows (with ``split``) and the scaler table."""
    return spark.read.parquet(f"{path}/windows"), read_scaler(spark, path)
