"""Runnable jobs over a folder of tables.

Every function takes a ``SparkSession`` and the folder that holds the input
tables (``snapshots.parquet``, ``positions.parquet``,
``track_windows.parquet``) and returns a DataFrame.  Jobs that write put
their files in a fresh folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import dataset as ds
from contrail.operators import profile as prof
from contrail.operators import sampling as smp
from contrail.operators import tracks as trk
from contrail.operators.dedup import dedup_reports as _dedup
from contrail.operators.drift import feature_drift as _feature_drift
from contrail.operators.feed import feed_health as _feed_health
from contrail.operators.flights import flight_log as _flight_log
from contrail.operators.kinematics import kinematics as _kinematics
from contrail.operators.kinematics import late_reports as _late
from contrail.operators.kinematics import state_expiry_resets as _expiry
from contrail.operators.resample import interpolate_gaps as _interpolate
from contrail.operators.resample import resample_segments as _resample
from contrail.operators.separation import separation_losses as _separation_losses
from contrail.operators.stats import density_curve, histogram
from contrail.operators.validate import plausible_states as _plausible
from contrail.operators.validate import rejected_reports as _rejected
from contrail.operators.validate import require_position as _require
from contrail.functions import normalize_callsign
from contrail.plans import ingest as ing
from contrail.plans.anomalies import detect_anomalies as _detect_anomalies
from contrail.plans.anomalies import train_detector
from contrail.plans.new_data import scale_new_windows as _scale_new
from contrail.plans.new_data import store_scaler
from contrail.plans.preprocess import FEATURE_INPUT, build_windows, training_windows
from contrail.plans.preprocess import preprocess_month as _preprocess_month
from contrail.plans.profiling import profile_states
from contrail.plans.training import prepare_dataset, save_dataset
from contrail.schemas import POSITIONS_COLUMNS, POSITIONS_SCHEMA, STATE_COLUMNS, STATE_SCHEMA, WINDOWS_SCHEMA
from contrail.settings import fresh_dir
from contrail.sources.snapshots import flatten_snapshots as _flatten
from contrail.sources.snapshots import read_snapshots
from contrail.sources.states import read_hourly, read_states, read_states_month as _month, write_hourly
from contrail.sources.windows import read_windows, write_windows


# ---------------------------------------------------------------- inputs

def snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return read_snapshots(spark, f"{tables}/snapshots.parquet")


def positions(spark: SparkSession, tables: str) -> DataFrame:
    return read_states(spark, f"{tables}/positions.parquet")


def track_windows(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(WINDOWS_SCHEMA).parquet(f"{tables}/track_windows.parquet")


# ---------------------------------------------------------------- ingest

def flatten_snapshots(spark, tables):
    return _flatten(snapshots(spark, tables))


def require_position(spark, tables):
    return _require(flatten_snapshots(spark, tables))


def plausible_states(spark, tables):
    return _plausible(require_position(spark, tables))


def rejected_reports(spark, tables):
    return _rejected(flatten_snapshots(spark, tables))


def normalize_callsigns(spark, tables):
    return flatten_snapshots(spark, tables).select(
        "poll_id", "pos", F.col("callsign").alias("callsign_raw"), normalize_callsign("callsign").alias("callsign")
    )


def dedup_reports(spark, tables):
    return _dedup(plausible_states(spark, tables))


def _kin(spark, tables):
    return _kinematics(dedup_reports(spark, tables))


def kinematics(spark, tables):
    return _kin(spark, tables).select(
        "icao24", "event_time", "api_time", "dt", "acceleration", "vertical_rate", "turn_rate"
    )


def late_reports(spark, tables):
    return _late(_kin(spark, tables))


def state_expiry_resets(spark, tables):
    return _expiry(_kin(spark, tables))


def ingest_snapshots_batch(spark, tables):
    """Backfill into hourly folders; returns the written state rows."""
    out = fresh_dir(spark, "states")
    written = ing.backfill(snapshots(spark, tables), out)
    if written is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return read_hourly(spark, out, STATE_SCHEMA).select(*STATE_COLUMNS)


def backfill_archive(spark, tables):
    """Adds the snapshots' reports that the archive doesn't hold yet; returns them."""
    out = fresh_dir(spark, "archive")
    ing.backfill(snapshots(spark, tables), out, archive=positions(spark, tables))
    return read_hourly(spark, out, STATE_SCHEMA).select(*STATE_COLUMNS)


def ingest_progress(spark, tables):
    return ing.ingest_progress(ing.ingest_snapshots(snapshots(spark, tables)))


def union_state_batches(spark, tables):
    ingested = ing.ingest_snapshots(snapshots(spark, tables))
    return positions(spark, tables).unionByName(ingested, allowMissingColumns=True).select(*POSITIONS_COLUMNS)


def write_hourly_states(spark, tables):
    out = fresh_dir(spark, "hourly")
    states = positions(spark, tables)
    if states.isEmpty():
        return spark.createDataFrame([], "y string, m string, d string, h string, rows long")
    write_hourly(states, out)
    back = read_hourly(spark, out, POSITIONS_SCHEMA)
    return back.groupBy("y", "m", "d", "h").agg(F.count(F.lit(1)).alias("rows"))


def read_states_month(spark, tables, year: int = 2026, month: int = 1):
    return _month(positions(spark, tables), year, month)


# ---------------------------------------------------------------- preprocessing

def _filtered(spark, tables):
    return trk.hard_filter(positions(spark, tables))


def hard_filter(spark, tables):
    return _filtered(spark, tables)


def clip_vertical_rate(spark, tables):
    return trk.clip_vertical_rate(positions(spark, tables)).select("seq", "icao24", "vertical_rate")


def time_gaps(spark, tables):
    return trk.time_gaps(positions(spark, tables)).select("seq", "icao24", "timestamp", "time_diff")


def heading_changes(spark, tables):
    return trk.heading_changes(positions(spark, tables)).select("seq", "icao24", "timestamp", "heading_change")


def segment_tracks(spark, tables):
    return trk.segment_tracks(_filtered(spark, tables)).select(
        "seq", "icao24", "timestamp", "time_diff", "new_segment", "segment_id"
    )


def segment_window_counts(spark, tables):
    return trk.segment_window_counts(trk.segment_tracks(_filtered(spark, tables)))


def _long_segments(spark, tables):
    return trk.filter_segments(_filtered(spark, tables).select("icao24", "timestamp", "seq", "on_ground"))


def filter_segments(spark, tables):
    return _long_segments(spark, tables).select("seq", "icao24", "segment_id", "rows")


def fill_segments(spark, tables):
    feats = trk.segment_features(_filtered(spark, tables).select(*FEATURE_INPUT))
    return feats.select("seq", "icao24", "segment_id", "true_track", "category")


def delta_features(spark, tables):
    feats = trk.segment_features(_filtered(spark, tables).select(*FEATURE_INPUT))
    return feats.select("seq", "icao24", "segment_id", "delta_velocity", "delta_alt", "delta_heading")


def sliding_windows(spark, tables):
    return trk.window_members(_long_segments(spark, tables))


def gap_sessions(spark, tables):
    return trk.gap_sessions(positions(spark, tables))


def resample_segments(spark, tables):
    return _resample(trk.filter_segments(_filtered(spark, tables).select(*FEATURE_INPUT)))


def interpolate_gaps(spark, tables):
    return _interpolate(resample_segments(spark, tables))


def build_training_windows(spark, tables):
    return build_windows(spark, positions(spark, tables), fresh_dir(spark, "windows"))


def preprocess_month(spark, tables, year: int = 2026, month: int = 1):
    """Lays the state table out in hourly folders, then preprocesses one month of them."""
    states = positions(spark, tables)
    if states.isEmpty():
        return spark.createDataFrame([], WINDOWS_SCHEMA)
    archive = fresh_dir(spark, "hourly")
    write_hourly(states, archive)
    return _preprocess_month(spark, archive, fresh_dir(spark, "windows"), year, month)


def save_windows(spark, tables):
    out = fresh_dir(spark, "window-store")
    if write_windows(track_windows(spark, tables), out):
        return read_windows(spark, out)
    return spark.createDataFrame([], WINDOWS_SCHEMA)


# ---------------------------------------------------------------- dataset

def select_features(spark, tables):
    return ds.select_features(track_windows(spark, tables))


def split_windows(spark, tables):
    return ds.rank_windows(track_windows(spark, tables))


def time_split_dataset(spark, tables):
    return ds.rank_windows(track_windows(spark, tables), order=ds.time_order()).select(
        "icao24", "segment_id", "window_start", "start_time", "rank", "split"
    )


def _split_selected(spark, tables):
    return ds.split_windows(ds.select_features(track_windows(spark, tables)))


def fit_scaler(spark, tables):
    return ds.fit_scaler(_split_selected(spark, tables).where(F.col("split") == "train"))


def _scaled(spark, tables):
    split = _split_selected(spark, tables)
    scaler = ds.fit_scaler(split.where(F.col("split") == "train"))
    return ds.apply_scaler(split, scaler)


def apply_scaler(spark, tables):
    return _scaled(spark, tables).select("icao24", "segment_id", "window_start", "split", "window")


def clip_scaled(spark, tables):
    return ds.clip_scaled(apply_scaler(spark, tables))


def dataset_quality_report(spark, tables):
    return ds.quality_report(clip_scaled(spark, tables))


def shuffle_train(spark, tables):
    return ds.shuffle_order(ds.split_windows(track_windows(spark, tables)).where(F.col("split") == "train"))


def dataset_shape(spark, tables):
    return ds.dataset_shape(clip_scaled(spark, tables))


def prepare_model_dataset(spark, tables):
    dataset, scaler = prepare_dataset(track_windows(spark, tables))
    out = fresh_dir(spark, "dataset")
    save_dataset(dataset, scaler, out)
    return spark.read.parquet(f"{out}/windows").select(*[f.name for f in _dataset_schema()])


def scale_new_windows(spark, tables):
    """Fits and stores the scaler of the stored windows, then scales new traffic with it."""
    trained = fresh_dir(spark, "dataset")
    store_scaler(track_windows(spark, tables), trained)
    return _scale_new(spark, snapshots(spark, tables), trained, fresh_dir(spark, "new-windows"))


def _dataset_schema():
    from contrail.schemas import DATASET_SCHEMA
    return DATASET_SCHEMA.fields


def snapshots_to_dataset(spark, tables):
    """Ingest, preprocess and prepare in one run, each stage written."""
    from contrail.plans.end_to_end import run_end_to_end
    return run_end_to_end(spark, snapshots(spark, tables), fresh_dir(spark, "end-to-end"))


# ---------------------------------------------------------------- profiling

def table_overview(spark, tables):
    return prof.table_overview(positions(spark, tables))


def describe_columns(spark, tables):
    return prof.describe_columns(positions(spark, tables))


def approx_describe_columns(spark, tables):
    return prof.describe_columns(positions(spark, tables), approximate=True)


def null_counts(spark, tables):
    return prof.null_counts(positions(spark, tables))


def aircraft_counts(spark, tables):
    return prof.aircraft_counts(positions(spark, tables))


def aircraft_density(spark, tables):
    return prof.aircraft_density(positions(spark, tables))


def rich_aircraft(spark, tables):
    return prof.rich_aircraft(positions(spark, tables))


def extreme_counts(spark, tables):
    return prof.extreme_counts(positions(spark, tables))


def tail_quantiles(spark, tables):
    return prof.tail_quantiles(positions(spark, tables))


def approx_tail_quantiles(spark, tables):
    return prof.tail_quantiles(positions(spark, tables), approximate=True)


def box_stats(spark, tables):
    return prof.box_stats(positions(spark, tables))


def approx_box_stats(spark, tables):
    return prof.box_stats(positions(spark, tables), approximate=True)


def geo_extent(spark, tables):
    return prof.geo_extent(positions(spark, tables))


def geo_density(spark, tables):
    return prof.geo_density(positions(spark, tables))


def aircraft_count_histogram(spark, tables):
    return histogram(prof.per_aircraft_rows(positions(spark, tables)), "value", 50, "aircraft")


def aircraft_count_density(spark, tables):
    return density_curve(prof.per_aircraft_rows(positions(spark, tables)), "value", 50)


def _gaps(spark, tables):
    return trk.time_gaps(positions(spark, tables), first=None).where(F.col("time_diff").isNotNull())


def interval_distribution(spark, tables):
    return histogram(_gaps(spark, tables), "time_diff", 100, "gaps")


def interval_density(spark, tables):
    return density_curve(_gaps(spark, tables), "time_diff", 100)


def sequence_length_stats(spark, tables):
    return prof.one_row_summary(prof.per_aircraft_rows(positions(spark, tables)))


def _session_lengths(spark, tables):
    return trk.gap_sessions(positions(spark, tables)).select(F.col("rows").cast("double").alias("value"))


def session_length_stats(spark, tables):
    return prof.one_row_summary(_session_lengths(spark, tables))


def session_length_histogram(spark, tables):
    return histogram(_session_lengths(spark, tables), "value", 50, "sessions")


def ordered_preview(spark, tables):
    return smp.ordered_preview(positions(spark, tables))


def top_aircraft_trace(spark, tables):
    return smp.top_aircraft_trace(positions(spark, tables))


def sample_files(spark, tables, n: int = 10, seed: int = 0):
    return smp.sample_files(positions(spark, tables), n, seed)


def sample_aircraft(spark, tables, n: int = 10, seed: int = 0):
    return smp.sample_aircraft(positions(spark, tables), n, seed)


def sample_rows(spark, tables, n: int = 10_000, seed: int = 0):
    return smp.sample_rows(positions(spark, tables), n, seed)


def top_aircraft_intervals(spark, tables):
    return smp.top_aircraft_intervals(positions(spark, tables))


def top_altitude_profiles(spark, tables):
    return smp.top_altitude_profiles(positions(spark, tables))


def tracks_of_rich_aircraft(spark, tables):
    return smp.tracks_of_rich_aircraft(positions(spark, tables))


def profile_flight_data(spark, tables):
    return profile_states(spark, positions(spark, tables), fresh_dir(spark, "profile"))


# ---------------------------------------------------------------- choosing training data

def segment_summary(spark, tables):
    return trk.segment_summary(trk.hard_filter(positions(spark, tables)))


def anomalous_segments(spark, tables):
    return trk.anomalous_segments(trk.segment_tracks(trk.hard_filter(positions(spark, tables))))


def category_mix(spark, tables):
    return prof.category_mix(positions(spark, tables))


def numeric_features(spark, tables):
    """Reads the table with its own schema, so that added columns count."""
    return ds.numeric_features(spark.read.parquet(f"{tables}/positions.parquet"))


def feed_health(spark, tables):
    return _feed_health(snapshots(spark, tables), spark.read.parquet(f"{tables}/deliveries.parquet"))


# ---------------------------------------------------------------- watching traffic

def flight_log(spark, tables):
    return _flight_log(positions(spark, tables))


def separation_losses(spark, tables):
    return _separation_losses(ing.ingest_snapshots(snapshots(spark, tables)))


def detect_anomalies(spark, tables):
    """Trains and stores a detector on the stored windows, then scores new traffic with it."""
    trained = fresh_dir(spark, "detector")
    train_detector(track_windows(spark, tables), trained)
    return _detect_anomalies(spark, snapshots(spark, tables), trained, fresh_dir(spark, "anomalies"))


def feature_drift(spark, tables):
    """Compares the windows of new traffic with the train split of the stored ones."""
    train = _split_selected(spark, tables).where(F.col("split") == "train")
    new = ds.select_features(training_windows(ing.ingest_snapshots(snapshots(spark, tables))))
    return _feature_drift(train, new, ds.fit_scaler(train))
