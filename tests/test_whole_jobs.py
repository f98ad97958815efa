"""Values of the windows and datasets that whole jobs write, worked out row by row."""

from itertools import groupby

import numpy as np
import pytest

from contrail.plans import jobs
from contrail.plans.ingest import ingest_snapshots
from contrail.schemas import MODEL_FEATURES, WINDOW_FEATURES
from tests.conftest import data_dir


def filled(values):
    """Gaps take the value before them, leading ones the first value."""
    out, last = [], next((v for v in values if v is not None), None)
    for v in values:
        last = last if v is None else v
        out.append(last)
    return out


def windows_of(states):
    """Key and window of every ten reports of a segment."""
    kept = [r for r in states if r["velocity"] is not None and 0 <= r["velocity"] <= 400 and r["alt"] is not None and -500 <= r["alt"] <= 15000]
    kept.sort(key=lambda r: (r["icao24"], r["timestamp"], r["seq"]))
    out = {}
    for icao24, track in groupby(kept, key=lambda r: r["icao24"]):
        segments, before = [], None
        for r in track:
            gap = 0 if before is None else int(r["timestamp"].timestamp()) - int(before["timestamp"].timestamp())
            flipped = before is not None and None not in (r["on_ground"], before["on_ground"]) and r["on_ground"] != before["on_ground"]
            if before is None or gap > 300 or flipped:
                segments.append([])
            segments[-1].append(r | {"time_diff": float(gap)})
            before = r
        for number, rows in enumerate(segments, 1):
            if len(rows) < 8:
                continue
            for column in ("true_track", "category"):
                for r, value in zip(rows, filled([r[column] for r in rows])):
                    r[column] = value
            for i, r in enumerate(rows):
                last = rows[i - 1] if i else r
                r["vertical_rate"] = max(-50.0, min(50.0, r["vertical_rate"]))
                r["delta_velocity"], r["delta_alt"] = r["velocity"] - last["velocity"], r["alt"] - last["alt"]
                turn = None if r["true_track"] is None else (r["true_track"] - last["true_track"] + 180) % 360 - 180
                r["delta_heading"] = turn if i and turn is not None else 0.0
            for i in range(len(rows) - 9):
                out[icao24, number, i] = [[r[f] for f in WINDOW_FEATURES] for r in rows[i : i + 10]]
    return out


def dataset_of(windows):
    """Split and scaled window of each (key, window), in key order."""
    windows = sorted(windows, key=lambda w: w[0])
    cut = int(0.8 * len(windows))
    features = [WINDOW_FEATURES.index(f) for f in MODEL_FEATURES]
    cells = np.array([[[np.nan if s[f] is None else s[f] for f in features] for s in w] for _, w in windows], float)
    train = cells[:cut].reshape(-1, len(features))
    known = ~np.isnan(train).all(0)
    mean, scale = np.full(len(features), np.nan), np.ones(len(features))
    mean[known], scale[known] = np.nanmean(train[:, known], 0), np.nanstd(train[:, known], 0)
    scale[scale < 1e-12] = 1
    return [(key, "train" if i < cut else "test", w) for i, ((key, _), w) in enumerate(zip(windows, np.clip((cells - mean) / scale, -5, 5)))]


def array(window):
    return np.array([[np.nan if x is None else x for x in step] for step in window], float)


def same_dataset(rows, expected):
    got = sorted(((r.icao24, r.segment_id, r.window_start), r.split != "train", r.window) for r in rows)
    expected = sorted((key, split != "train", w.tolist()) for key, split, w in expected)
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    for g, e in zip(got, expected):
        np.testing.assert_allclose(array(g[2]), array(e[2]), rtol=1e-4, atol=1e-4)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_training_windows(spark, scale):
    got = {(r.icao24, r.segment_id, r.window_start): r.window for r in jobs.build_training_windows(spark, data_dir(scale)).collect()}
    expected = windows_of([r.asDict() for r in jobs.positions(spark, data_dir(scale)).collect()])
    assert got.keys() == expected.keys() and got
    for key, window in expected.items():
        np.testing.assert_allclose(array(got[key]), array(window), rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_prepared_dataset(spark, scale):
    stored = [((r.icao24, r.segment_id, r.window_start), r.window) for r in jobs.track_windows(spark, data_dir(scale)).collect()]
    same_dataset(jobs.prepare_model_dataset(spark, data_dir(scale)).collect(), dataset_of(stored))


def test_snapshots_to_dataset(spark):
    states = [r.asDict() for r in ingest_snapshots(jobs.snapshots(spark, data_dir("sf0.01"))).collect()]
    rows = jobs.snapshots_to_dataset(spark, data_dir("sf0.01")).collect()
    assert rows
    same_dataset(rows, dataset_of(windows_of(states).items()))
