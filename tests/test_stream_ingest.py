"""The continuous ingest over a few made-up polls, landed in different ways."""

from pathlib import Path

import pytest

from contrail.schemas import SNAPSHOT_SCHEMA
from contrail.streaming import ingest


def poll(at, speed, **other):
    state = {"icao24": "abc123", "callsign": "X ", "time_position": at, "latitude": 1.0, "longitude": 2.0, "baro_altitude": 900.0,
             "velocity": speed, "true_track": 5.0, "on_ground": False, "category": None} | other
    return at, at, [state]


def land(spark, base, stretches, wait):
    """Lands each stretch as a file and runs the ingest after it."""
    for i, polls in enumerate(stretches):
        spark.createDataFrame(polls, SNAPSHOT_SCHEMA).coalesce(1).write.parquet(f"{base}/landing/{i:03d}")
        if i == len(stretches) - 1:
            ingest.close_feed(spark, f"{base}/landing/*", f"{base}/landing/end", wait)
        for query in ingest.run_ingest(spark, f"{base}/landing/*", f"{base}/out", f"{base}/checkpoint", wait=wait):
            query.awaitTermination()
    return f"{base}/out"


POLLS = [poll(10_000, 10.0), poll(10_060, 70.0), poll(10_030, 40.0), poll(15_400, 20.0), (15_430, 15_430, None), poll(9_940, 10.0)]


@pytest.mark.parametrize("cuts", [[], [1, 2, 5]])
def test_landing_order_does_not_matter(spark, tmp_path, cuts):
    stretches = [POLLS[a:b] for a, b in zip([0, *cuts], [*cuts, None])]
    out = land(spark, str(tmp_path), stretches, 7200)
    rows = ingest.read_stream_states(spark, out).orderBy("seq").collect()
    assert [(r.seq, r.api_time, r.acceleration, r.callsign) for r in rows] == [
        (0, 9_940, 0.0, "X"), (1, 10_000, 0.0, "X"), (2, 10_030, 1.0, "X"), (3, 10_060, 1.0, "X"), (4, 15_400, 0.0, "X"),
    ]
    assert [(r.api_time, r.total) for r in ingest.stream_progress(spark, out).orderBy("api_time").collect()][-1] == (15_400, 5)


def test_every_report_is_saved_rejected_or_overdue(spark, tmp_path):
    polls = [[poll(10_000, 10.0), poll(20_000, 20.0)], [poll(11_000, 15.0), poll(11_030, 999.0), poll(19_000, 10.0)]]
    out = land(spark, str(tmp_path), polls, 1200)
    times = lambda table: sorted(r.api_time for r in table(spark, out).collect())
    assert times(ingest.read_stream_states) == [10_000, 19_000, 20_000]
    assert times(ingest.read_overdue) == [11_000] and times(ingest.read_rejected) == [11_030]


def test_an_hour_of_a_micro_batch_is_one_file(spark, tmp_path):
    out = land(spark, str(tmp_path), [[poll(at, 10.0) for at in range(7_200, 14_400, 300)]], 7200)
    files = [str(f.parent.relative_to(f"{out}/states")) for f in Path(out, "states").rglob("*.parquet")]
    assert sorted(files) == [f"y=1970/m=01/d=01/h={h}/batch=1" for h in ("02", "03")]
    assert [r.seq for r in ingest.read_stream_states(spark, out).orderBy("api_time").collect()] == list(range(24))
