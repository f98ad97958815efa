"""Continuous ingest of landed snapshot files into the hourly state table.

Two streaming queries read the landing folder:

* the ingest query validates the reports and runs the per-aircraft state function of
  :mod:`contrail.streaming.state`, which holds them for ``wait`` so that polls may land
  in any order; each micro-batch is written by ``foreachBatch`` into ``batch=<id>``
  folders with partition overwrite, so a batch replayed after a failure replaces its
  own files instead of adding to them;
* the quarantine query appends rejected reports through the exactly-once file sink.

Below the output folder, ``states`` is the state table under ``y=/m=/d=/h=``,
``overdue`` has the reports of polls that landed after the wait, ready for a backfill,
``progress`` the rows per poll and the running total, and ``rejected`` what failed
validation.  Every landed report is in one of them or repeats one that is.

Reports are saved once newer polls have moved the watermark past them.  When a feed
ends, :func:`close_feed` releases the last ones.
"""

from __future__ import annotations

import functools
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from contrail.functions import normalize_callsign
from contrail.operators.validate import rejected_reports, validate_reports
from contrail.schemas import REPORT_COLUMNS, SNAPSHOT_SCHEMA, STATE_COLUMNS
from contrail.sources.snapshots import flatten_snapshots, read_snapshots
from contrail.sources.states import HOUR_PARTS, hour_parts, read_if_stored
from contrail.streaming import state as st

#: How far a poll may land behind the newest one and still count.
WAIT_SECONDS = 2 * 3600

#: What the state table keeps beside its own columns, to trace a report to its poll.
TRACE_COLUMNS = ["poll_id", "pos", "time_position", "raw_callsign", "prev_event", "dt"]
PROGRESS_SCHEMA = "api_time long, rows long, total long, batch long"


def emitted_reports(
    snapshots: DataFrame,
    key_ttl: int = st.KEY_TTL_SECONDS,
    ttl: int = st.STATE_TTL_SECONDS,
    wait: int = WAIT_SECONDS,
) -> DataFrame:
    """Streaming frame of emitted reports with rates, and of overdue ones (see the
    state function)."""
    polls = snapshots.withColumn("_poll_ts", F.timestamp_seconds("time")).withWatermark("_poll_ts", f"{wait} seconds")
    reports = validate_reports(flatten_snapshots(polls, keep_empty_polls=True))
    # Spark drops rows by the watermarked column before the state function sees them.  An
    # empty column in its place keeps overdue reports in.
    no_time = F.lit(None).cast("timestamp").alias("_poll_ts", metadata=polls.schema["_poll_ts"].metadata)
    # The event time as a number, since a timestamp reaches Python in the session's time zone.
    group = st.aircraft_group("icao24").alias("aircraft_group")
    reports = reports.select("*", F.unix_seconds("event_time").alias("event_epoch"), no_time, group)
    fn = functools.partial(st.advance_group, key_ttl=key_ttl, ttl=ttl)
    return reports.groupBy("aircraft_group").applyInPandasWithState(
        fn, st.EMITTED_SCHEMA, st.GROUP_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def state_rows(emitted: DataFrame, progress: DataFrame) -> DataFrame:
    """The state table rows of emitted reports, with the parts of their hour.  ``seq``
    numbers them in arrival order from 0, going on from the polls before by the running
    total in ``progress``.

    An hour's rows are in one task, so that its folder gets one file.  Otherwise each
    task would write a small file for every hour.
    """
    in_poll = Window.partitionBy(*HOUR_PARTS, "api_time").orderBy("poll_id", "pos", "icao24")
    totalled = emitted.join(progress.select("api_time", "rows", "total"), "api_time")
    return hour_parts(totalled, "api_time").repartition(*HOUR_PARTS).select(
        F.col("event_time").alias("timestamp"),
        "icao24",
        normalize_callsign("callsign").alias("callsign"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.col("baro_altitude").alias("alt"),
        "velocity", "true_track", "acceleration", "turn_rate", "vertical_rate", "on_ground", "category",
        "api_time",
        (F.col("total") - F.col("rows") + F.row_number().over(in_poll) - 1).alias("seq"),
        F.col("callsign").alias("raw_callsign"),
        *[c for c in TRACE_COLUMNS if c != "raw_callsign"],
        *HOUR_PARTS,
    )


def saved_before(spark: SparkSession, out_path: str, batch_id: int) -> int:
    """Reports that the micro-batches before ``batch_id`` saved."""
    recorded = read_if_stored(spark, f"{out_path}/progress", PROGRESS_SCHEMA)
    return recorded.where(F.col("batch") < batch_id).agg(F.max("total")).first()[0] or 0


class BatchWriter:
    """Writes the micro-batches of the ingest query.

    It remembers the running total between batches and reads it from the stored
    progress after a restart, so a batch that is replayed gets the same numbers.
    """

    def __init__(self, out_path: str):
        self.out_path = out_path
        self.last: tuple[int, int] | None = None  #: batch, and total after it

    def _before(self, spark: SparkSession, batch_id: int) -> int:
        if self.last is not None and self.last[0] < batch_id:
            return self.last[1]
        return saved_before(spark, self.out_path, batch_id)

    def _write(self, rows: DataFrame, table: str, *parts: str) -> None:
        options = {"partitionOverwriteMode": "dynamic", "compression": "snappy"}
        rows.write.mode("overwrite").options(**options).partitionBy(*parts, "batch").parquet(f"{self.out_path}/{table}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id).cast("long")
        before = self._before(spark, batch_id)
        batch = batch.persist()
        try:
            emitted = batch.where(~F.col("overdue"))
            per_poll = emitted.groupBy("api_time").agg(F.count(F.lit(1)).alias("rows"))
            # One row for each poll of the micro-batch.
            total = F.sum("rows").over(Window.orderBy("api_time")) + before
            progress = per_poll.withColumns({"total": total, "batch": number}).persist()
            rows = progress.agg(F.max("total")).first()[0]
            if rows is not None:
                self._write(state_rows(emitted, progress).withColumn("batch", number), "states", *HOUR_PARTS)
                self._write(progress.coalesce(1), "progress")
            progress.unpersist()
            overdue = batch.where("overdue").select(*REPORT_COLUMNS, number.alias("batch"))
            if not overdue.isEmpty():
                self._write(overdue, "overdue")
            self.last = batch_id, before if rows is None else rows
        finally:
            batch.unpersist()


def run_ingest(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "30 seconds",
    files_per_batch: int | None = None,
    wait: int = WAIT_SECONDS,
):
    """Starts (or resumes from ``checkpoint``) both queries.  With
    ``available_now`` they process every landed file and stop; otherwise they
    trigger every ``processing_time`` (the feed's poll interval).  A poll more than
    ``wait`` seconds behind the newest one of earlier micro-batches is overdue.  Returns
    the two ``StreamingQuery`` handles."""
    opts = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    source = read_snapshots(spark, landing, streaming=True, **opts)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    ingest = (
        emitted_reports(source, wait=wait)
        .writeStream.option("checkpointLocation", f"{checkpoint}/ingest")
        .foreachBatch(BatchWriter(out_path))
        .trigger(**trigger)
        .start()
    )
    quarantine = (
        rejected_reports(flatten_snapshots(read_snapshots(spark, landing, streaming=True, **opts)))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rejected")
        .option("path", f"{out_path}/rejected")
        .trigger(**trigger)
        .start()
    )
    return [ingest, quarantine]


def close_feed(spark: SparkSession, landing: str, folder: str, wait: int = WAIT_SECONDS) -> None:
    """Lands, in the new folder ``folder``, an empty response so far ahead of every poll in
    ``landing`` that the next run releases all reports that wait.  Only for a feed that has
    ended: polls that land after it are overdue."""
    newest = read_snapshots(spark, landing).agg(F.max("time")).first()[0]
    if newest is not None:
        spark.createDataFrame([(None, newest + wait + 1, None)], SNAPSHOT_SCHEMA).coalesce(1).write.parquet(folder)


_STORED_STATES = (
    "timestamp timestamp, icao24 string, callsign string, lat double, lon double, alt double, velocity double, "
    "true_track double, acceleration double, turn_rate double, vertical_rate double, on_ground boolean, category int, "
    "api_time long, seq long, raw_callsign string, poll_id long, pos int, time_position long, prev_event long, dt long, "
    "batch long"
)


def read_traced_states(spark: SparkSession, out_path: str) -> DataFrame:
    """The state table with the poll of each report, the one before it and its micro-batch."""
    return read_if_stored(spark, f"{out_path}/states", _STORED_STATES)


def read_stream_states(spark: SparkSession, out_path: str) -> DataFrame:
    return read_traced_states(spark, out_path).select(*STATE_COLUMNS)


def read_emitted(spark: SparkSession, out_path: str) -> DataFrame:
    """The saved reports as they landed, with what the state function added."""
    stored = {"latitude": "lat", "longitude": "lon", "baro_altitude": "alt", "event_time": "timestamp", "callsign": "raw_callsign"}
    rates = ["prev_event", "dt", "acceleration", "vertical_rate", "turn_rate"]
    return read_traced_states(spark, out_path).select(*[F.col(stored.get(c, c)).alias(c) for c in [*REPORT_COLUMNS, *rates]])


def read_overdue(spark: SparkSession, out_path: str) -> DataFrame:
    """Validated reports of polls that landed after the wait, as they landed."""
    kinds = re.sub(r"prev_event.*", "batch long", st.EMITTED_SCHEMA)
    return read_if_stored(spark, f"{out_path}/overdue", kinds).select(*REPORT_COLUMNS)


def expired_states(emitted: DataFrame, ttl: int = 3600) -> DataFrame:
    """Reports whose aircraft had been silent for over ``ttl`` seconds, so that
    their rates restart at zero."""
    silence = F.col("api_time") - F.col("prev_event")
    return emitted.where(silence > ttl).select(
        "icao24", "event_time", "api_time", F.timestamp_seconds("prev_event").alias("prev_time"), silence.alias("silence")
    )


def late_reports(emitted: DataFrame) -> DataFrame:
    """Reports no newer than their aircraft's previous one."""
    return emitted.where(F.col("prev_event").isNotNull() & (F.col("dt") <= 0)).select(
        "icao24", "event_time", "api_time", F.timestamp_seconds("prev_event").alias("prev_time"), "dt"
    )


def read_rejected(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/rejected")


def stream_progress(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows per poll time and the running total, as every micro-batch stored them."""
    return read_if_stored(spark, f"{out_path}/progress", PROGRESS_SCHEMA).select("api_time", "rows", "total")
