"""The state table: validated reports in hourly ``y=/m=/d=/h=`` folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schemas import POSITIONS_COLUMNS, POSITIONS_SCHEMA, STATE_SCHEMA

HOUR_PARTS = ["y", "m", "d", "h"]


def read_states(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Reads a state table (one Parquet file or a folder tree) with the fixed
    schema.  Only ``columns`` are read when given; Catalyst prunes the rest
    and pushes filters into the scan.

    Segments cross hour and day folders, so reading a slice of the folders
    cuts tracks at the slice edges; segment over the whole table instead.
    """
    df = spark.read.schema(POSITIONS_SCHEMA).parquet(path)
    return df.select(*(columns or POSITIONS_COLUMNS))


def read_states_month(states: DataFrame, year: int = 2026, month: int = 1) -> DataFrame:
    """Rows landed in the folders ``y=YYYY/m=MM`` of one month.

    The folders follow the collector's write clock, not the report time, so
    rows near a month's edge can carry a timestamp of another month: the
    selection is by folder.  On a table from :func:`read_hourly` this is a
    partition filter; on a flat archive it is a prefix test on ``source_file``,
    which the Parquet reader pushes down as ``StringStartsWith``.
    """
    if {"y", "m"} <= set(states.columns):
        return states.where((F.col("y") == f"{year:04d}") & (F.col("m") == f"{month:02d}"))
    prefix = f"y={year:04d}/m={month:02d}/"
    return states.where(F.col("source_file").startswith(prefix))


def hour_parts(df: DataFrame, epoch_col: str = "api_time") -> DataFrame:
    """Adds zero-padded ``y, m, d, h`` strings of the UTC hour of an
    epoch-seconds column.  The calendar day comes from a DATE built from the
    day number, so the session time zone plays no part."""
    secs = F.col(epoch_col)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    hour = F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int")
    return df.select(
        "*",
        F.lpad(F.year(day).cast("string"), 4, "0").alias("y"),
        F.lpad(F.month(day).cast("string"), 2, "0").alias("m"),
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0").alias("d"),
        F.lpad(hour.cast("string"), 2, "0").alias("h"),
    )


def write_hourly(df: DataFrame, path: str, epoch_col: str = "api_time", mode: str = "append", run: str | None = None) -> None:
    """Appends rows as Snappy Parquet under ``y=YYYY/m=MM/d=DD/h=HH`` of the UTC
    hour of ``epoch_col`` (the poll time, so replays land in the same folders).

    With ``run``, the files go one folder deeper into ``run=<run>`` and replace those
    that an earlier try of the same run left in these hours.

    Rows are clustered by hour first so each folder gets few, large files; an
    hour too large for one task is split.
    An empty input writes no data file.
    """
    parted, parts = hour_parts(df, epoch_col), list(HOUR_PARTS)
    options = {"compression": "snappy"}
    if run is not None:
        parted, parts = parted.withColumn("run", F.lit(run)), [*parts, "run"]
        mode, options["partitionOverwriteMode"] = "overwrite", "dynamic"
    parted.hint("rebalance", *HOUR_PARTS).write.mode(mode).options(**options).partitionBy(*parts).parquet(path)


def read_hourly(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads an hourly folder tree back.  With ``schema`` (the data columns),
    the ``y, m, d, h`` partition columns come back as the zero-padded strings
    they were written as instead of inferred integers."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        full = T.StructType(list(schema.fields) + [T.StructField(p, T.StringType()) for p in HOUR_PARTS])
        reader = reader.schema(full)
    return reader.parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``; an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
