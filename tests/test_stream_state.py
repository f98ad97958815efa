"""The stream's per-aircraft state: the same reports in any order and any batches."""

import random
import time

import pandas as pd
import pytest

from contrail.streaming.state import advance, advance_group


class State:
    """The part of a group's stream state that the ingest uses."""

    exists = hasTimedOut = False
    get = None
    wake = None

    def __init__(self):
        self.watermark = 0

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark
        self.wake = at

    def getCurrentWatermarkMs(self):
        return self.watermark


def report(at, event=None, speed=10.0, pos=0):
    event = at if event is None else event
    return {
        "poll_id": at, "api_time": at, "pos": pos, "icao24": "abc123", "callsign": "X", "time_position": event, "latitude": 1.0,
        "longitude": 1.0, "baro_altitude": None, "velocity": speed, "true_track": 350.0 if at % 60 else 10.0, "on_ground": False,
        "category": 1, "event_time": pd.Timestamp(event, unit="s"), "event_epoch": event, "_poll_ts": pd.NaT,
    }


def run(batches, wait, state=None, function=advance):
    """Emitted reports of one aircraft as Spark would call the function: each
    micro-batch with the watermark of those before, then until nothing is held."""
    state = state or State()
    out, newest = [], 0

    def call(rows):
        out.extend(r for frame in function(("abc123",), iter([pd.DataFrame(rows)] if rows else []), state) for r in frame.to_dict("records"))

    for rows in batches:
        state.watermark = max(0, newest - wait) * 1000
        call(rows)
        newest = max([newest, *[r["api_time"] for r in rows]])
    state.watermark = (newest + 1) * 1000
    call([])
    return out, state


def brief(rows):
    number = lambda x: None if pd.isna(x) else round(float(x), 9)
    return [(r["api_time"], r["event_time"].timestamp(), number(r["dt"]), *[number(r[c]) for c in ("acceleration", "vertical_rate", "turn_rate")], r["overdue"]) for r in rows]


def test_a_poll_that_lands_late_takes_its_place():
    polls = [report(1000, speed=10.0), report(1060, speed=70.0), report(1030, speed=40.0)]
    one, _ = run([polls], 3600)
    each, _ = run([[p] for p in polls], 3600)
    assert brief(one) == brief(each)
    assert [(r["api_time"], r["acceleration"]) for r in one] == [(1000, 0.0), (1030, 1.0), (1060, 1.0)]


@pytest.mark.parametrize("seed", range(6))
def test_landing_order_and_batches_do_not_matter(seed):
    draw = random.Random(seed)
    rows = []
    for at in range(10_000, 20_000, 30):
        if draw.random() < 0.8:
            stale = at - draw.choice([0, 0, 0, 30, 700, 650])
            rows.append(report(at, stale, draw.choice([None, 5.0, 9.0, 200.0])))
    rows += draw.sample(rows, 20)  # repeated deliveries
    expected, _ = run([sorted(rows, key=lambda r: r["api_time"])], 6000)
    for _ in range(3):
        landed = sorted(rows, key=lambda r: r["api_time"] + draw.choice([0, 0, 0, 5400]))
        cuts = sorted(draw.sample(range(len(landed)), 15))
        got, _ = run([landed[a:b] for a, b in zip([0, *cuts], [*cuts, None])], 6000)
        assert brief(got) == brief(expected)
    assert not any(r["overdue"] for r in expected)


def test_a_poll_beyond_the_wait_comes_out_overdue():
    out, _ = run([[report(1000)], [report(9000)], [report(2000, speed=99.0)], [report(9030, speed=40.0)]], 3600)
    out.sort(key=lambda r: r["api_time"])
    assert [(r["api_time"], r["overdue"]) for r in out] == [(1000, False), (2000, True), (9000, False), (9030, False)]
    assert out[3]["acceleration"] == 1.0  # the overdue report changed nothing


def test_keys_are_forgotten_after_ten_minutes():
    out, state = run([[report(at, 500)] for at in range(990, 1700, 30)], 0)
    assert [r["api_time"] for r in out] == [990, 1590]
    state.watermark = 10_000_000
    assert list(advance(("abc123",), iter([]), state)) == []
    assert state.get == (500, None, None, None, [], [], [], [])


def test_a_group_treats_each_aircraft_as_if_alone():
    draw = random.Random(4)
    rows = [
        report(at, at - draw.choice([0, 0, 0, 30, 650]), draw.choice([None, 5.0, 9.0])) | {"icao24": f"a{n}"}
        for at in range(10_000, 20_000, 30) for n in range(5) if draw.random() < 0.6 and at // 3000 != n
    ]
    landed = sorted(rows, key=lambda r: r["api_time"] + draw.choice([0, 0, 0, 1700]))
    batches = [landed[i : i + 60] for i in range(0, len(landed), 60)]
    together, _ = run(batches, 1800, function=advance_group)
    for aircraft in {r["icao24"] for r in rows}:
        alone, _ = run([[r for r in batch if r["icao24"] == aircraft] for batch in batches], 1800)
        assert brief(r for r in together if r["icao24"] == aircraft) == brief(alone)


def test_return_after_thirty_hours_tells_the_silence():
    _, state = run([[report(1000)]], 0)
    out, _ = run([[report(1000 + 30 * 3600, speed=99.0)]], 0, state)
    assert (out[0]["dt"], out[0]["prev_event"], out[0]["acceleration"]) == (30 * 3600, 1000, 0)


def test_a_call_costs_little_beside_its_rows():
    """Most calls bring a few reports, so holding and releasing them may take no more
    than a few times what it takes to make one frame of them."""
    rows = pd.DataFrame([report(at) for at in range(1000, 2200, 30)])
    columns = {c: rows[c].to_numpy() for c in rows}

    def hold_and_release():
        state = State()
        assert not list(advance(("abc123",), iter([rows]), state))
        state.watermark = 10_000_000
        assert len(next(advance(("abc123",), iter([]), state))) == len(rows)

    def seconds(work):
        times = []
        for _ in range(100):
            began = time.perf_counter()
            work()
            times.append(time.perf_counter() - began)
        return min(times)

    assert seconds(hold_and_release) < 8 * seconds(lambda: pd.DataFrame(columns))
