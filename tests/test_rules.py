"""Boundary cases of each rule, on rows built here."""

import pytest
from pyspark.sql import functions as F

from contrail.functions import clip, event_time, heading_delta, normalize_callsign
from contrail.operators import tracks as trk
from contrail.operators.resample import interpolate_gaps, resample_segments
from contrail.operators.validate import plausible_states, rejected_reports
from tests.helpers import positions, ts


def col_values(df, col, order="seq"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_ingest_ranges_let_null_pass(spark):
    rows = [(v, a) for v, a in [(-1.0, None), (0.0, None), (400.0, None), (401.0, None), (None, None),
                                 (None, -501.0), (None, -500.0), (None, 15000.0), (None, 18000.0), (None, 18001.0)]]
    df = spark.createDataFrame(
        [("a", 1.0, 1.0, v, a) for v, a in rows], "icao24 string, latitude double, longitude double, "
        "velocity double, baro_altitude double")
    kept = plausible_states(df).collect()
    assert sorted((r.velocity, r.baro_altitude) for r in kept if r.velocity is not None) == [(0.0, None), (400.0, None)]
    assert sorted(r.baro_altitude for r in kept if r.baro_altitude is not None) == [-500.0, 15000.0, 18000.0]
    assert len(kept) == 6


def test_rejected_reason_is_first_failing_rule(spark):
    df = spark.createDataFrame(
        [(0, 0, 0, None, 1.0, 1.0, 999.0, 99999.0), (0, 0, 1, "a", 1.0, 1.0, 999.0, 99999.0),
         (0, 0, 2, "a", 1.0, 1.0, 10.0, 99999.0), (0, 0, 3, "a", 1.0, 1.0, 10.0, 100.0)],
        "poll_id long, api_time long, pos int, icao24 string, latitude double, longitude double, "
        "velocity double, baro_altitude double")
    reasons = [r.reason for r in rejected_reports(df).orderBy("pos").collect()]
    assert reasons == ["no_position", "velocity", "altitude"]


def test_strict_filter_drops_null(spark):
    df = positions(spark, [{"timestamp": i, "velocity": 10.0, "alt": a}
                           for i, a in enumerate([-501.0, -500.0, 15000.0, 15000.01, 18000.0, None])])
    assert col_values(trk.hard_filter(df), "alt") == [-500.0, 15000.0]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-60.0,), (10.0,), (1257.0,), (None,)], "v double")
    assert [r[0] for r in df.select(clip("v", -50, 50)).collect()] == [-50.0, 10.0, 50.0, None]


def test_event_time_falls_back_on_null_or_zero(spark):
    df = spark.createDataFrame([(90,), (0,), (None,)], "tp long").withColumn("api", F.lit(100))
    got = [r[0] for r in df.select(F.unix_seconds(event_time("tp", "api"))).collect()]
    assert got == [90, 100, 100]


def test_callsign_rules(spark):
    # Made-up callsigns for the test.
    df = spark.createDataFrame([("AB1  ",), ("",), (None,), ("   ",), ("\tX Y\n",)], "c string")
    assert [r[0] for r in df.select(normalize_callsign("c")).collect()] == ["AB1", "Unknown", "Unknown", "", "X Y"]


def test_heading_delta_wraps(spark):
    df = spark.createDataFrame([(10.0, 350.0), (350.0, 10.0), (180.0, 0.0), (0.0, 180.0), (5.0, None)],
                               "cur double, prev double")
    assert [r[0] for r in df.select(heading_delta("cur", "prev")).collect()] == [20.0, -20.0, -180.0, -180.0, 0.0]


def test_segments_split_on_gap_and_ground(spark):
    df = positions(spark, [{"timestamp": t, "on_ground": g, "velocity": 1.0, "alt": 1.0}
                           for t, g in [(0, False), (300, False), (601, False), (631, True)]])
    out = trk.segment_tracks(df).orderBy("seq").collect()
    assert [r.segment_id for r in out] == [1, 1, 2, 3]
    assert [r.time_diff for r in out] == [0.0, 300.0, 301.0, 30.0]


def test_ground_change_to_null_is_no_change(spark):
    df = positions(spark, [{"timestamp": t, "on_ground": g} for t, g in [(0, False), (30, None), (60, True)]])
    assert col_values(trk.segment_tracks(df), "segment_id") == [1, 1, 1]


def test_sessions_cut_over_sixty_seconds(spark):
    df = positions(spark, [{"timestamp": t} for t in [0, 60, 121]])
    assert sorted(r.rows for r in trk.gap_sessions(df).collect()) == [1, 2]


def test_fill_forward_then_backward(spark):
    df = positions(spark, [{"timestamp": 30 * i, "velocity": 1.0, "alt": 1.0, "true_track": v, "on_ground": False}
                           for i, v in enumerate([None, 10.0, None, 30.0, None, None, None, None])])
    out = trk.segment_features(df)
    assert col_values(out, "true_track") == [10.0, 10.0, 10.0, 30.0, 30.0, 30.0, 30.0, 30.0]


@pytest.mark.parametrize("n,windows", [(7, 0), (8, 0), (9, 0), (10, 1), (12, 3)])
def test_window_counts(spark, n, windows):
    df = positions(spark, [{"timestamp": 30 * i, "velocity": 1.0, "alt": 1.0} for i in range(n)])
    feats = trk.segment_features(df)
    assert trk.sliding_windows(feats).count() == windows
    assert trk.window_members(trk.filter_segments(df)).count() == windows * 10


def test_resample_buckets_align_to_clock(spark):
    rows = [{"timestamp": t, "velocity": v, "alt": 1.0, "icao24": "abc123"} for t, v in [(10, 1.0), (20, 3.0), (160, 9.0)]]
    seg = positions(spark, rows).withColumn("segment_id", F.lit(1).cast("long")).withColumn("time_diff", F.lit(0.0))
    res = resample_segments(seg)
    assert col_values(res, "velocity", "bucket") == [2.0, None, None, None, None, 9.0]
    filled = col_values(interpolate_gaps(res), "velocity", "bucket")
    assert filled[:3] == pytest.approx([2.0, 3.4, 4.8])
    assert filled[3:] == [None, None, 9.0]


def test_interpolate_limit_two(spark):
    vals = [None, 0.0, None, None, None, None, 50.0, None, None, None]
    df = spark.createDataFrame([("a", 1, ts(30 * i), v) for i, v in enumerate(vals)],
                               "icao24 string, segment_id long, bucket timestamp, velocity double")
    out = interpolate_gaps(df, value_cols=["velocity"]).orderBy("bucket").collect()
    assert [r.velocity for r in out] == [None, 0.0, 10.0, 20.0, None, None, 50.0, 50.0, 50.0, None]


def test_empty_window_store_writes_nothing(spark):
    import os

    from contrail.settings import fresh_dir
    from contrail.sources.windows import empty_windows, write_windows

    path = fresh_dir(spark, "empty-windows")
    assert write_windows(empty_windows(spark), path) is False
    assert not os.path.exists(path.removeprefix("file:"))
