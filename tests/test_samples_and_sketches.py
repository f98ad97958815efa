"""Properties of the jobs whose rows are not fixed: samples and sketches."""

from pyspark.sql import functions as F

from contrail.plans import jobs
from tests.conftest import data_dir


def test_approximate_tails_are_values_with_small_rank_error(spark):
    tables = data_dir("odd")
    states = jobs.positions(spark, tables)
    for r in jobs.approx_tail_quantiles(spark, tables).collect():
        col = states.where(F.col(r.column_name).isNotNull()).select(r.column_name)
        n = col.count()
        below = col.where(F.col(r.column_name) < r.value).count()
        at_or_below = col.where(F.col(r.column_name) <= r.value).count()
        assert col.where(F.col(r.column_name) == r.value).count() > 0
        assert below <= r.prob * n + 0.0001 * n + 1e-9
        assert at_or_below >= r.prob * n - 0.0001 * n - 1e-9


def test_sample_files_returns_whole_files(spark):
    tables = data_dir("sf0.001")
    states = jobs.positions(spark, tables)
    sample = jobs.sample_files(spark, tables, n=3, seed=7)
    files = [r.source_file for r in sample.select("source_file").distinct().collect()]
    assert len(files) == 3
    assert sample.count() == states.where(F.col("source_file").isin(files)).count()
    again = jobs.sample_files(spark, tables, n=3, seed=7)
    assert sorted(r.seq for r in again.collect()) == sorted(r.seq for r in sample.collect())


def test_sample_aircraft_and_rows_sizes(spark):
    tables = data_dir("sf0.001")
    states = jobs.positions(spark, tables)
    aircraft = jobs.sample_aircraft(spark, tables, n=4, seed=1)
    chosen = [r.icao24 for r in aircraft.select("icao24").distinct().collect()]
    assert len(chosen) == 4
    assert aircraft.count() == states.where(F.col("icao24").isin(chosen)).count()
    rows = jobs.sample_rows(spark, tables, n=100, seed=3)
    assert rows.count() == 100 and rows.select("seq").distinct().count() == 100
    assert jobs.sample_rows(spark, tables, n=10**7, seed=3).count() == states.count()
