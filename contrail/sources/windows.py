"""Window store: the hand-off between preprocessing and dataset preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import WINDOW_FEATURES, WINDOWS_SCHEMA

FEATURES_KEY = "features"


def with_feature_names(windows: DataFrame, features=WINDOW_FEATURES) -> DataFrame:
    """Records the step layout in the ``window`` column's metadata, which the
    Parquet writer keeps in the file's Spark schema."""
    return windows.withColumn("window", F.col("window").alias("window", metadata={FEATURES_KEY: list(features)}))


def feature_names(windows: DataFrame) -> list[str]:
    """The step layout recorded with a window frame."""
    return list(windows.schema["window"].metadata.get(FEATURES_KEY, []))


def write_windows(windows: DataFrame, path: str, features=WINDOW_FEATURES) -> bool:
    """Writes windows as Parquet with the feature names (computing them once)
    and returns True; when there turned out to be no window, removes the
    folder this call created and returns False."""
    with_feature_names(windows, features).write.mode("errorifexists").parquet(path)
    spark = windows.sparkSession
    if spark.read.parquet(path).isEmpty():
        _remove_created(spark, path)
        return False
    return True


def _remove_created(spark: SparkSession, path: str) -> None:
    """Deletes a folder written by the caller in this run (never an input)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """Reads a window store back (feature names come with the schema)."""
    return spark.read.parquet(path).select(*WINDOWS_SCHEMA.fieldNames())


def empty_windows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], WINDOWS_SCHEMA)
