"""Windows that follow the ingest against windows of the whole state table."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from contrail.operators import tracks as trk
from contrail.plans.preprocess import training_windows
from contrail.schemas import STATE_COLUMNS, STATE_SCHEMA
from contrail.streaming.windows import read_stream_windows, refresh_windows

START = 1_770_000_000


def reports(draw, at, seq):
    """Reports of a few made-up aircraft for one poll; some are late, on the ground
    or silent for a while."""
    for aircraft in range(5):
        if (at // 900 + aircraft) % 4 == 0 and aircraft:
            continue
        late = draw.choice([0] * 12 + [40, 400, 2000, 9000])
        seen = dt.datetime.fromtimestamp(START + at - late, dt.timezone.utc)
        ground = (at // 700 + aircraft) % 3 == 0
        yield (seen, f"a{aircraft}", "X", 1.0, 2.0, draw.choice([None, 90.0, 95.0, 20_000.0, 80.0, 70.0, 60.0]), 100.0 + draw.random(),
               draw.choice([None, 10.0, 20.0]), 0.0, 0.0, 99.0, ground, draw.choice([None, 3]), START + at, next(seq))


@pytest.mark.parametrize("seed, known_seconds", [(1, 3600), (2, 0)])
def test_each_refresh_equals_the_whole_table(spark, tmp_path, seed, known_seconds):
    draw, seq = random.Random(seed), iter(range(10**6))
    ingest, out = str(tmp_path / "ingest"), str(tmp_path / "windows")
    at, some = 0, 0
    for batch in (0, 3, 4, 7):
        rows = [r for at in range(at, at + 2400, 30) for r in reports(draw, at, seq)]
        at += 2430
        table = spark.createDataFrame(rows, STATE_SCHEMA).withColumn("batch", F.lit(batch))
        table.write.partitionBy("batch").mode("append").parquet(f"{ingest}/states")
        table.groupBy("api_time", "batch").count().selectExpr("api_time", "count AS rows", "0L AS total", "batch").write.partitionBy(
            "batch"
        ).mode("append").parquet(f"{ingest}/progress")
        if batch == 3:
            continue  # two batches in one refresh
        assert refresh_windows(spark, ingest, out, known_seconds=known_seconds)
        assert not refresh_windows(spark, ingest, out, known_seconds=known_seconds)

        states = spark.read.parquet(f"{ingest}/states").select(*STATE_COLUMNS)
        clock = states.agg(F.max("api_time")).first()[0]
        ends = trk.segment_tracks(trk.hard_filter(states)).groupBy("icao24", "segment_id").agg(F.max("timestamp").alias("end"))
        last = ends.groupBy("icao24").agg(F.max("segment_id").alias("last"))
        closed = ends.join(last, "icao24").where((F.col("segment_id") < F.col("last")) | (clock - F.unix_seconds("end") > 300))
        expected = training_windows(states).join(closed, ["icao24", "segment_id"], "leftsemi")
        got = read_stream_windows(spark, out)
        expected = expected.select(*got.columns).collect()
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected))
        some += len(expected)
    assert some
    # Late reports replaced stored windows, and a refresh that failed leaves no trace.
    assert spark.read.parquet(f"{out}/voids").count()
    got.limit(5).withColumn("version", F.lit(99)).write.partitionBy("version").mode("append").parquet(f"{out}/windows")
    assert read_stream_windows(spark, out).count() == len(expected)


def test_no_ingest_yet(spark, tmp_path):
    assert not refresh_windows(spark, str(tmp_path / "ingest"), str(tmp_path / "windows"))
    assert read_stream_windows(spark, str(tmp_path / "windows")).collect() == []
