"""Records that the pipelines keep beside their data."""

from contrail.plans import jobs
from contrail.plans.ingest import backfill
from contrail.plans.training import prepare_dataset, save_dataset
from contrail.schemas import STATE_SCHEMA
from contrail.sources.states import read_hourly, read_states_month
from contrail.streaming.ingest import expired_states, late_reports


def test_backfill_keeps_progress_and_rejects(spark, small_tables, tmp_path):
    out = str(tmp_path / "states")
    progress = backfill(jobs.snapshots(spark, small_tables), out)
    rows = read_hourly(spark, out).count()
    assert progress.agg({"rows": "sum"}).first()[0] == rows == progress.agg({"total": "max"}).first()[0]
    rejected = spark.read.parquet(f"{out}-rejected")
    assert rejected.count() == jobs.rejected_reports(spark, small_tables).count() > 0


def test_second_backfill_goes_on_numbering_and_a_month_reads_its_folders(spark, small_tables, tmp_path):
    out = str(tmp_path / "states")
    backfill(jobs.snapshots(spark, small_tables), out)
    progress = backfill(jobs.snapshots(spark, small_tables), out)
    states = read_hourly(spark, out, STATE_SCHEMA)
    n = states.count()
    assert states.select("seq").distinct().count() == n == progress.agg({"total": "max"}).first()[0]
    some = states.select("y", "m").first()
    month = read_states_month(states, int(some.y), int(some.m))
    assert month.count() == states.where((states.y == some.y) & (states.m == some.m)).count() > 0
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(y" in plan


def test_dataset_keeps_its_reports(spark, small_tables, tmp_path):
    dataset, scaler = prepare_dataset(jobs.track_windows(spark, small_tables))
    reports = save_dataset(dataset, scaler, str(tmp_path / "dataset"))
    assert reports["shape"].agg({"windows": "max"}).first()[0] == dataset.count()  # the row for both splits
    assert spark.read.parquet(str(tmp_path / "dataset" / "quality")).count() == reports["quality"].count() > 0


def test_expired_and_late_reports_of_the_stream(spark):
    rows = [("a", 5000, None, None), ("b", 5000, 1400, 3600), ("c", 5000, 1399, 3601), ("d", 5000, 4990, 0), ("e", 5000, 4990, 5)]
    emitted = spark.createDataFrame(rows, "icao24 string, api_time long, prev_event long, dt long").selectExpr(
        "*", "timestamp_seconds(api_time) AS event_time"
    )
    assert [(r.icao24, r.silence) for r in expired_states(emitted).collect()] == [("c", 3601)]
    assert [r.icao24 for r in late_reports(emitted).collect()] == ["d"]
