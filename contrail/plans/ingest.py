"""Batch ingest (backfill): landed poll responses to the hourly state table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import normalize_callsign
from contrail.operators.dedup import ARRIVAL_ORDER, dedup_reports
from contrail.operators.kinematics import STATE_TTL_SECONDS, kinematics
from contrail.operators.ranking import global_rank, running_total
from contrail.operators.validate import rejected_reports, validate_reports
from contrail.schemas import STATE_COLUMNS, STATE_SCHEMA
from contrail.sources.snapshots import flatten_snapshots
from contrail.sources.states import read_if_stored, write_hourly

_PROGRESS = "api_time long, rows long, total long, last_seq long, run string"
_STORED_STATES = T.StructType([*STATE_SCHEMA.fields, T.StructField("run", T.StringType())])


def accepted_reports(snapshots: DataFrame, ttl: int = STATE_TTL_SECONDS) -> DataFrame:
    """Flatten, validate, keep the first arrival per (icao24, event_time) and
    derive rates against the aircraft's previous accepted report."""
    return kinematics(dedup_reports(validate_reports(flatten_snapshots(snapshots))), ttl=ttl)


def to_state_rows(reports: DataFrame) -> DataFrame:
    """Projects rated reports onto the state table's columns.

    ``seq`` numbers the rows from 0 in arrival order with an exact distributed
    rank; the result stays range-partitioned by arrival, so an hourly write
    touches one or two folders per task.
    """
    ranked = global_rank(reports, ARRIVAL_ORDER, rank_col="_rank")
    return ranked.select(
        F.col("event_time").alias("timestamp"),
        "icao24",
        normalize_callsign("callsign").alias("callsign"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.col("baro_altitude").alias("alt"),
        "velocity",
        "true_track",
        "acceleration",
        "turn_rate",
        "vertical_rate",
        "on_ground",
        "category",
        "api_time",
        (F.col("_rank") - 1).alias("seq"),
    ).select(*STATE_COLUMNS)


def ingest_snapshots(snapshots: DataFrame, ttl: int = STATE_TTL_SECONDS) -> DataFrame:
    """The state rows a backfill of ``snapshots`` produces (not yet written)."""
    return to_state_rows(accepted_reports(snapshots, ttl=ttl))


def ingest_progress(states: DataFrame) -> DataFrame:
    """Rows saved per poll time and the running total of the ingest."""
    per_poll = states.groupBy("api_time").agg(F.count(F.lit(1)).alias("rows"))
    return running_total(per_poll, ["api_time"], "rows", "total").select("api_time", "rows", "total")


def unknown_reports(reports: DataFrame, archive: DataFrame) -> DataFrame:
    """Reports whose aircraft and time no archive row has, whatever else it says.

    Only archive rows between the first and the last report time matter; the range
    is pushed into the scan, which skips the files outside it.
    """
    first, last = reports.agg(F.unix_micros(F.min("event_time")), F.unix_micros(F.max("event_time"))).first()
    if first is None:
        return reports
    known = archive.where(F.col("timestamp").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))).select("icao24", F.col("timestamp").alias("event_time"))
    return reports.join(known, ["icao24", "event_time"], "leftanti")


def backfill(
    snapshots: DataFrame,
    out_path: str,
    ttl: int = STATE_TTL_SECONDS,
    archive: DataFrame | None = None,
    run: str | None = None,
) -> DataFrame | None:
    """Ingests ``snapshots`` and adds the reports that ``out_path`` and ``archive`` (more of
    the same state table) don't hold yet to the hourly ``y=/m=/d=/h=`` folders of ``out_path``.

    Beside it, ``<out_path>-progress`` gets the rows added per poll time and their running
    total, and ``<out_path>-rejected`` the reports that failed validation, with the reason.
    Arrival numbers go on from the largest one that is taken.  Rates are derived within
    ``snapshots`` alone.

    ``run`` names the backfill, by default with a new name.  Repeating a failed one under
    its name, over the same snapshots, replaces what it had written; under another name it adds
    what is missing.  Returns the stored progress of all backfills, or None when no report was
    ever accepted.
    """
    spark, run = snapshots.sparkSession, run or uuid.uuid4().hex
    progress_path = f"{out_path}-progress"

    def write_run(rows: DataFrame, path: str) -> None:
        rows.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path)

    write_run(rejected_reports(flatten_snapshots(snapshots)), f"{out_path}-rejected")
    earlier = read_if_stored(spark, progress_path, _PROGRESS).where(F.col("run") != run)
    finished = earlier.groupBy("run").agg(F.max("last_seq").alias("last_seq"), F.sum("rows").alias("rows")).collect()
    stored = read_if_stored(spark, out_path, _STORED_STATES)
    others = stored.where(F.col("run") != run)
    # The progress tells the last number of each finished backfill; only an unfinished one is read.
    unfinished = others.where(~F.col("run").isin([r["run"] for r in finished]))
    taken = [table.agg(F.max("seq")).first()[0] for table in (unfinished, archive) if table is not None]
    first = max([n + 1 for n in [*taken, *[r["last_seq"] for r in finished]] if n is not None], default=0)

    reports = accepted_reports(snapshots, ttl=ttl)
    for table in (others, archive):
        if table is not None and not table.isEmpty():
            reports = unknown_reports(reports, table)
    write_hourly(to_state_rows(reports).withColumn("seq", F.col("seq") + first), out_path, run=run)

    added = read_if_stored(spark, out_path, _STORED_STATES).where(F.col("run") == run)
    last = added.groupBy("api_time").agg(F.max("seq").alias("last_seq"))
    before = sum(r["rows"] for r in finished)
    write_run(ingest_progress(added).withColumn("total", F.col("total") + before).join(last, "api_time"), progress_path)
    progress = read_if_stored(spark, progress_path, _PROGRESS)
    return None if progress.isEmpty() else progress.select("api_time", "rows", "total")
