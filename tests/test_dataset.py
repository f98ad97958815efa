"""Split, scaler, clipping, shuffle and quantile rules on windows built here."""

import pytest
from pyspark.sql import functions as F

from contrail.operators import dataset as ds
from tests.helpers import ts


def windows(spark, values_by_window):
    """One window per entry: 10 steps, every feature of step s = value."""
    rows = [("a", 1, i, ts(i), [[float(v)] * 10 for _ in range(10)]) for i, v in enumerate(values_by_window)]
    return spark.createDataFrame(rows, "icao24 string, segment_id long, window_start int, start_time timestamp, "
                                       "window array<array<double>>")


def test_split_is_floor_of_eighty_percent(spark):
    for cut in (ds.split_windows, ds.rank_windows):
        out = cut(windows(spark, range(7)))
        assert [r.split for r in out.orderBy("window_start").collect()] == ["train"] * 5 + ["test"] * 2


def test_scaler_uses_train_only_and_clips(spark):
    # train values 1 and 3 then test values 4 and 10 (in key order: 4 windows, cut floor(3.2) = 3).
    w = windows(spark, [1, 3, 1, 4])
    split = ds.split_windows(w, train=0.75)
    scaler = ds.fit_scaler(split.where(F.col("split") == "train"), [f"f{j}" for j in range(10)])
    row = scaler.orderBy("position").first()
    assert row.n == 30 and row.mean == pytest.approx(5 / 3)
    # Exact example: train 1, 3 -> mean 2, scale 1; test 4, 10 -> 2, 8 -> clipped 2, 5.
    w2 = windows(spark, [1, 3, 4, 10])
    split2 = ds.split_windows(w2, train=0.5)
    scaler2 = ds.fit_scaler(split2.where(F.col("split") == "train"), [f"f{j}" for j in range(10)])
    r = scaler2.first()
    assert (r.mean, r.scale) == (2.0, 1.0)
    scaled = ds.apply_scaler(split2, scaler2)
    clipped = ds.clip_scaled(scaled)
    got = {row.window_start: row.window[0][0] for row in clipped.collect()}
    assert got == {0: -1.0, 1: 1.0, 2: 2.0, 3: 5.0}


def test_null_values_stay_null(spark):
    rows = [("a", 1, i, ts(i), [[None if i == 0 else float(i)] + [1.0] * 9] * 10) for i in range(5)]
    w = spark.createDataFrame(rows, "icao24 string, segment_id long, window_start int, start_time timestamp, "
                                    "window array<array<double>>")
    split = ds.split_windows(w)
    scaler = ds.fit_scaler(split.where(F.col("split") == "train"), [f"f{j}" for j in range(10)])
    out = ds.clip_scaled(ds.apply_scaler(split, scaler))
    first = out.where("window_start = 0").first().window
    assert first[0][0] is None
    report = {r.split: r for r in ds.quality_report(out).collect()}
    assert report["train"].null_cells == 10 and report["test"].null_cells == 0


def test_unknown_feature_is_an_error(spark):
    with pytest.raises(ValueError):
        ds.select_features(windows(spark, [1]), ["alt", "nope"])


def test_shuffle_is_a_seeded_permutation(spark):
    w = windows(spark, range(50))
    a = {r.window_start: r.shuffle_rank for r in ds.shuffle_order(w, 42).collect()}
    b = {r.window_start: r.shuffle_rank for r in ds.shuffle_order(w, 42).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 51))
    assert [a[k] for k in sorted(a)] != list(range(1, 51))
