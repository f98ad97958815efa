"""Landed poll responses: one row per poll with a nested list of states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import event_time
from contrail.schemas import REPORT_COLUMNS, SNAPSHOT_SCHEMA, STATE_FIELDS


def read_snapshots(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Reads landed snapshot Parquet files with the fixed nested schema, as a
    table or, with ``streaming=True``, as a file stream of the same rows."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(SNAPSHOT_SCHEMA).options(**options).parquet(path)


def flatten_snapshots(snapshots: DataFrame, carry: tuple[str, ...] = (), keep_empty_polls: bool = False) -> DataFrame:
    """One report per element of each snapshot's ``states`` list.

    ``api_time`` is the poll time and ``pos`` the element's 0-based place in
    the list, so ``(api_time, poll_id, pos)`` is the arrival order.  A NULL or
    empty list gives no row; a snapshot delivered twice gives its reports
    twice.  ``event_time`` is the measured position time, else the poll time.
    Works on batch and streaming frames alike (no shuffle).  ``carry`` names
    extra snapshot columns to keep (an event-time column of a stream).
    ``keep_empty_polls`` lets polls without states pass the scan, so that they
    move a stream's watermark too; they still give no row.
    """
    carry = tuple(carry)
    exploded = snapshots.select(
        *carry,
        "poll_id",
        F.col("time").alias("api_time"),
        (F.posexplode_outer if keep_empty_polls else F.posexplode)("states").alias("pos", "s"),
    )
    if keep_empty_polls:
        exploded = exploded.where(F.col("pos").isNotNull())
    fields = [F.col(f"s.{f}").alias(f) for f in STATE_FIELDS.fieldNames()]
    flat = exploded.select(*carry, "poll_id", "api_time", F.col("pos").cast("int").alias("pos"), *fields)
    return flat.withColumn("event_time", event_time("time_position", "api_time")).select(*REPORT_COLUMNS, *carry)
