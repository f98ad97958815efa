"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from contrail.settings import fresh_dir

#: While a table is written: shuffle files go when the query ends, and texts reach
#: Python in batches of a few megabytes, not of 10,000 rows whatever their length.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Sets ``values`` for the time being."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once below ``spark.checkpoint.dir`` and returns the
    written table.  This cuts the lineage: a lost executor costs a read, not
    the steps before it, and shuffle files needn't outlive the write."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    with _settings(spark, WRITING):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
