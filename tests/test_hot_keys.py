"""Splitting tracks into (aircraft, hour) parts must not change any result:
the same jobs with tiny time buckets (many cross-bucket carries) and with
one bucket per aircraft give identical rows."""

import pytest
from pyspark.sql import functions as F

from contrail.operators import tracks as trk
from contrail.operators.kinematics import kinematics
from contrail.operators.dedup import dedup_reports
from contrail.operators.resample import interpolate_gaps, resample_segments
from contrail.operators.validate import validate_reports
from contrail.sources.snapshots import flatten_snapshots, read_snapshots
from contrail.sources.states import read_states
from tests.compare import rows_of
from tests.conftest import data_dir
from tests.helpers import positions

ONE_BUCKET = 10**10


@pytest.fixture(scope="module")
def states(spark):
    return read_states(spark, f"{data_dir('odd')}/positions.parquet")


def same(a, b):
    assert a.columns == b.columns
    assert rows_of(a.collect(), 9) == rows_of(b.collect(), 9)


@pytest.mark.parametrize("bucket", [60, 300])
def test_segment_features_ignore_bucket_size(spark, states, bucket):
    flt = trk.clip_vertical_rate(trk.hard_filter(states))
    same(trk.segment_features(flt, bucket_seconds=bucket), trk.segment_features(flt, bucket_seconds=ONE_BUCKET))


def test_windows_ignore_bucket_and_chunk_size(spark, states):
    flt = trk.clip_vertical_rate(trk.hard_filter(states))
    small = trk.sliding_windows(trk.segment_features(flt, bucket_seconds=60), chunk_rows=12)
    whole = trk.sliding_windows(trk.segment_features(flt, bucket_seconds=ONE_BUCKET), chunk_rows=10**9)
    same(small, whole)


def test_gaps_and_sessions_ignore_bucket_size(spark, states):
    same(trk.time_gaps(states, bucket_seconds=45), trk.time_gaps(states, bucket_seconds=ONE_BUCKET))
    same(trk.gap_sessions(states, bucket_seconds=45), trk.gap_sessions(states, bucket_seconds=ONE_BUCKET))


def test_kinematics_ignore_bucket_size(spark):
    snaps = read_snapshots(spark, f"{data_dir('odd')}/snapshots.parquet")
    reports = dedup_reports(validate_reports(flatten_snapshots(snaps)))
    same(kinematics(reports, bucket_seconds=60), kinematics(reports, bucket_seconds=ONE_BUCKET))


def test_hot_aircraft_spreads_over_tasks(spark, states):
    """The busiest aircraft's rows land in more than one shuffle partition."""
    top = states.groupBy("icao24").count().orderBy(F.desc("count")).first()["icao24"]
    parted = trk.with_track_bucket(states.where(F.col("icao24") == top)).repartition(8, "icao24", "_bucket")
    used = parted.select(F.spark_partition_id().alias("p")).distinct().count()
    assert used > 1


def test_a_larger_table_is_resampled_in_more_tasks_not_larger_ones(spark):
    """Twelve aircraft with 500 reports each, some without a speed for a while."""
    states = positions(spark, [
        {"icao24": f"a{a}", "timestamp": 40 * i + a, "velocity": None if i // 3 % 4 == a % 4 else float(i * a % 97), "alt": 900.0}
        for a in range(12) for i in range(500)
    ]).withColumns({"segment_id": F.floor(F.col("seq") / 250), "time_diff": F.lit(40.0)})
    many, few = (interpolate_gaps(resample_segments(states, rows_per_task=n)) for n in (100, 10**9))
    same(many, few)
    assert many.rdd.getNumPartitions() == 60 and few.rdd.getNumPartitions() <= 8
