"""Backfills into an archive, one month of it, and new traffic for a stored model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.plans import jobs
from contrail.plans.ingest import backfill, ingest_snapshots
from contrail.plans.preprocess import preprocess_month, training_windows
from contrail.plans.training import prepare_dataset, save_dataset
from contrail.schemas import SNAPSHOT_SCHEMA, STATE_SCHEMA
from contrail.sources.dataset_store import read_dataset
from contrail.sources.states import read_hourly, write_hourly
from tests.conftest import data_dir
from tests.helpers import positions


def polls(spark, *reports):
    """One poll for each (poll time, aircraft, report time)."""
    state = lambda icao24, seen: (icao24, "X", seen, 1.0, 2.0, 900.0, 100.0, 5.0, False, None)
    return spark.createDataFrame([(at, at, [state(icao24, seen)]) for at, icao24, seen in reports], SNAPSHOT_SCHEMA)


def stored(spark, path):
    return sorted((r.icao24, r.timestamp.timestamp(), r.seq) for r in read_hourly(spark, path, STATE_SCHEMA).collect())


def test_backfill_adds_only_what_is_missing(spark, tmp_path):
    out = str(tmp_path / "states")
    archive = positions(spark, [{"timestamp": dt.datetime.fromtimestamp(100), "icao24": "aa", "seq": 41}])
    first = polls(spark, (100, "aa", 100), (100_000, "AA", 100), (130, "aa", 130))
    progress = backfill(first, out, archive=archive, run="one")
    expected = [("AA", 100, 43), ("aa", 130, 42)]
    assert stored(spark, out) == expected
    for run in ("one", "two"):  # again under its name, then as a new backfill
        progress = backfill(first, out, archive=archive, run=run)
        assert stored(spark, out) == expected
    assert sorted(map(tuple, progress.collect())) == [(130, 1, 1), (100_000, 1, 2)]
    progress = backfill(polls(spark, (130, "aa", 130), (160, "aa", 160)), out, archive=archive)
    assert stored(spark, out) == [*expected, ("aa", 160, 44)]
    assert sorted(map(tuple, progress.collect()))[1] == (160, 1, 3)


def test_backfill_after_one_that_failed_halfway(spark, tmp_path):
    out = str(tmp_path / "states")
    write_hourly(ingest_snapshots(polls(spark, (100, "aa", 100))), out, run="failed")  # without its progress
    backfill(polls(spark, (100, "aa", 100), (130, "aa", 130)), out, run="next")
    assert stored(spark, out) == [("aa", 100, 0), ("aa", 130, 1)]
    backfill(polls(spark, (100, "aa", 100)), out, run="failed")
    assert stored(spark, out) == [("aa", 100, 2), ("aa", 130, 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_job(spark, scale):
    tables = data_dir(scale)
    added = jobs.backfill_archive(spark, tables)
    known = jobs.positions(spark, tables).select("icao24", "timestamp")
    expected = ingest_snapshots(jobs.snapshots(spark, tables)).join(known, ["icao24", "timestamp"], "leftanti")
    columns = [c for c in added.columns if c != "seq"]
    assert sorted(map(repr, added.select(*columns).collect())) == sorted(map(repr, expected.select(*columns).collect()))
    assert added.select("seq").distinct().count() == added.count()


def test_a_month_stands_alone(spark, tmp_path):
    edge = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc).timestamp()
    rows = [{"timestamp": dt.datetime.fromtimestamp(edge + 30 * i), "api_time": int(edge) + 30 * i, "alt": 900.0, "velocity": 90.0,
             "true_track": None if i < 14 else 5.0} for i in range(-15, 12)]
    write_hourly(positions(spark, rows), str(tmp_path / "states"))
    month = lambda m: preprocess_month(spark, str(tmp_path / "states"), str(tmp_path / f"m{m}"), 2026, m).orderBy("window_start").collect()
    january, february = month(1), month(2)
    assert (len(january), len(february), month(3)) == (6, 3, [])
    assert [r.segment_id for r in january + february] == [1] * 9
    assert february[0].window[0][9] == 0.0 and february[0].start_time.timestamp() == edge


def test_new_windows_are_scaled_by_the_stored_scaler(spark, tmp_path):
    tables = data_dir("sf0.01")
    got = jobs.scale_new_windows(spark, tables)
    scaler = {r.position: r for r in jobs.fit_scaler(spark, tables).collect()}
    windows = training_windows(ingest_snapshots(jobs.snapshots(spark, tables))).collect()
    plain = {(r.icao24, r.segment_id, r.window_start): r.window for r in windows}
    kept = [2, 3, 4, 5, 6, 7, 8, 10, 11, 12]
    rows = got.collect()
    assert len(rows) == len(plain) > 0
    for r in rows:
        for step, raw in zip(r.window, plain[r.icao24, r.segment_id, r.window_start]):
            for j, x in enumerate(step):
                value = raw[kept[j]]
                expected = None if value is None else max(-5.0, min(5.0, (value - scaler[j].mean) / scaler[j].scale))
                assert x == (None if expected is None else pytest.approx(expected, rel=1e-5, abs=1e-5))


def test_a_stored_dataset_reloads(spark, small_tables, tmp_path):
    dataset, scaler = prepare_dataset(jobs.track_windows(spark, small_tables))
    save_dataset(dataset, scaler, str(tmp_path / "dataset"))
    back, back_scaler = read_dataset(spark, str(tmp_path / "dataset"))
    assert sorted(map(repr, back.select(*dataset.columns).collect())) == sorted(map(repr, dataset.collect()))
    assert back_scaler.orderBy("position").collect() == scaler.orderBy("position").collect()
    assert back.where(F.col("split") == "train").count() > 0
