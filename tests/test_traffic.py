"""Flights, separation, anomalies and drift on made-up traffic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators.anomaly import fit_components, score_windows
from contrail.operators.dataset import fit_scaler
from contrail.operators.drift import feature_drift
from contrail.operators.flights import flight_log
from contrail.operators.separation import separation_losses
from contrail.plans import jobs
from contrail.schemas import MODEL_FEATURES
from tests.conftest import data_dir
from tests.helpers import positions, ts


@pytest.mark.parametrize("bucket_seconds", [60, 3600])
def test_flights(spark, bucket_seconds):
    ground = lambda t, lat: {"timestamp": t, "on_ground": True, "lat": lat}
    air = lambda t, name: {"timestamp": t, "on_ground": False, "callsign": name}
    rows = [
        ground(0, 5.0), air(3600, "B"), air(7200, "A"), air(7200, "Unknown"), ground(10801, 6.0),
        air(10900, ""), {"timestamp": 10950, "on_ground": None}, air(14501, "C"),
    ]
    log = flight_log(positions(spark, rows), bucket_seconds=bucket_seconds).orderBy("flight").collect()
    assert [(r.flight, r.callsign, r.reports, r.takeoff_lat, r.landing_lat) for r in log] == [
        (1, "A", 3, 5.0, None), (2, None, 1, 6.0, None), (3, "C", 1, None, None),
    ]
    assert (log[0].start_time, log[0].end_time) == (ts(3600), ts(7200))


def test_separation_across_the_date_line_and_the_pole(spark):
    at = lambda poll, icao24, lat, lon, alt=9000.0, ground=False: (icao24, poll, lat, lon, alt, ground)
    rows = [
        at(0, "a", 10.0, 179.99), at(0, "b", 10.0, -179.99), at(300, "a", 10.0, 179.99), at(300, "b", 10.0, -179.95),
        at(601, "a", 10.0, 180.0), at(601, "b", 10.0, -180.0, 9304.79), at(0, "c", 89.98, 10.0), at(0, "d", 89.98, -170.0),
        at(0, "e", 50.0, 5.0), at(0, "f", 50.0, 5.0, 9304.8), at(0, "g", 50.0, 5.0, 9000.0, True), at(0, "h", 50.0, 5.0, None),
    ]
    states = spark.createDataFrame(rows, "icao24 string, api_time long, lat double, lon double, alt double, on_ground boolean")
    found = sorted((r.icao24_a, r.icao24_b, r.polls, round(r.distance), r.altitude_difference) for r in separation_losses(states).collect())
    assert found == [("a", "b", 1, 0, 304.79), ("a", "b", 2, 2190, 0.0), ("c", "d", 1, 4448, 0.0)]


def test_separation_equals_all_pairs(spark):
    rng = np.random.default_rng(1)
    place = [(f"{i:04}", 0, float(x), float(y), 0.0, False) for i, (x, y) in enumerate(zip(rng.uniform(-90, 90, 900), rng.uniform(-180, 180, 900)))]
    states = spark.createDataFrame(place, "icao24 string, api_time long, lat double, lon double, alt double, on_ground boolean")
    lat, lon = np.radians([x[2] for x in place]), np.radians([x[3] for x in place])
    xyz = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)
    near = np.argwhere(np.triu(6_371_000 * np.arccos(np.clip(xyz @ xyz.T, -1, 1)) < 400_000, 1))
    found = {(int(r.icao24_a), int(r.icao24_b)) for r in separation_losses(states, distance=400_000.0).collect()}
    assert found == set(map(tuple, near.tolist())) and len(found) > 100


def windows(spark, values):
    return spark.createDataFrame([(i, [[None if x is None else float(x) for x in w]]) for i, w in enumerate(values)], "id int, window array<array<double>>")


def test_scores_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(0)
    train = rng.normal(size=(200, 2)) @ rng.normal(size=(2, 6)) + 0.1 * rng.normal(size=(200, 6)) + 3
    new = rng.normal(size=(20, 6))
    model = fit_components(windows(spark, train))
    held, vectors = np.linalg.eigh(np.cov(train.T, bias=True))
    k = next(k for k in range(1, 7) if held[-k:].sum() >= 0.95 * held.sum())
    off = (new - train.mean(0)) @ (np.eye(6) - vectors[:, -k:] @ vectors[:, -k:].T)
    got = [r.score for r in score_windows(windows(spark, new), model, ["id"]).orderBy("id").collect()]
    assert len(model.components) == k and np.allclose(got, np.linalg.norm(off, axis=1), atol=1e-6)


def test_scores_without_variance_or_training(spark):
    same = windows(spark, [[1, None]] * 3)
    model = fit_components(same)
    assert [r.score for r in score_windows(windows(spark, [[1, 0], [4, 4]]), model, ["id"]).orderBy("id").collect()] == [0.0, 5.0]
    assert fit_components(same.limit(0)) is None
    assert score_windows(same, None, ["id"]).first().score is None


def test_drift(spark):
    train = windows(spark, [[1, 1, 5], [2, 1, None], [3, 1, 6], [4, 1, 7]])
    new = windows(spark, [[3, 9, None], [4, 9, None]])
    rows = feature_drift(train, new, fit_scaler(train, ["a", "b", "c"])).orderBy("position").collect()
    assert [(r.feature, r.train_values, r.new_values, r.train_missing, r.new_missing, r.distance) for r in rows] == [
        ("a", 4, 2, 0.0, 0.0, 0.5), ("b", 4, 2, 0.0, 0.0, 1.0), ("c", 3, 0, 0.25, 1.0, None),
    ]
    assert rows[0]["shift"] == pytest.approx(1 / 1.25**0.5) and rows[2]["shift"] is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_jobs(spark, scale):
    tables = data_dir(scale)
    scored, scaled = jobs.detect_anomalies(spark, tables), jobs.scale_new_windows(spark, tables)
    assert scored.count() == scaled.count() and scored.where("score is null or threshold is null").isEmpty()
    drift = jobs.feature_drift(spark, tables).orderBy("position").collect()
    assert [r.feature for r in drift] == list(MODEL_FEATURES)
    assert all(r.distance is None or 0 <= r.distance <= 1 for r in drift)
    same = jobs.track_windows(spark, tables).select(F.col("window"))
    assert {r.distance for r in feature_drift(same, same, fit_scaler(same, ["x"] * 13)).collect()} <= {0.0, None}
