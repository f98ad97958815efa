"""Per-aircraft state for the live feed: reports that wait for their turn,
recently emitted report keys and the last emitted report.

Polls land out of order.  A report is therefore held in the state of its aircraft
until the watermark on the poll time has passed it; only then is it compared with
the aircraft's previous report.  So the result doesn't depend on the order in which
polls land within the wait, nor on where micro-batches end.

There are far more aircraft than reports of one in a micro-batch, so what a call costs
besides its rows counts most: columns are plain arrays, and each call makes one frame.
For Spark, the stream's keys are groups of aircraft, since a call from Spark costs several
times as much as the reports of one aircraft: :func:`advance_group` has :func:`advance` do
the work for each aircraft that has news or whose time has come.

Used with ``applyInPandasWithState`` on rows grouped by :func:`aircraft_group`, and an
event-time timeout on the poll time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Groups that aircraft are dealt to.  A checkpoint holds its state by group, so another
#: number needs a new checkpoint.
AIRCRAFT_GROUPS = 1024
KEY_TTL_SECONDS = 600
STATE_TTL_SECONDS = 3600
ARRIVAL = ["api_time", "poll_id", "pos"]

#: The state of one aircraft.  ``held`` has one Arrow batch for each call that brought
#: reports, ``held_from`` the earliest poll time in it.  A call adds its own and opens only
#: those that are due.
STATE_SCHEMA = (
    "last_event long, last_velocity double, last_alt double, last_track double, "
    "key_events array<long>, key_emits array<long>, held array<binary>, held_from array<long>"
)

#: The state of a group.  ``wake`` is the watermark, in milliseconds, that an aircraft waits for.
GROUP_STATE_SCHEMA = f"aircraft array<struct<icao24 string, wake long, {STATE_SCHEMA}>>"

EMITTED_SCHEMA = (
    "poll_id long, api_time long, pos int, icao24 string, callsign string, time_position long, "
    "latitude double, longitude double, baro_altitude double, velocity double, true_track double, "
    "on_ground boolean, category int, event_time timestamp, prev_event long, dt long, "
    "acceleration double, vertical_rate double, turn_rate double, overdue boolean"
)

OUTPUT_COLUMNS = [f.split()[0] for f in EMITTED_SCHEMA.split(", ")]
HELD_COLUMNS = [*OUTPUT_COLUMNS[: OUTPUT_COLUMNS.index("prev_event")], "event_epoch"]


def _packed(reports: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, reports.schema) as writer:
        writer.write_table(reports)
    return sink.getvalue().to_pybytes()


def _release(held: Sequence[bytes], held_from: Sequence[int], before: float) -> tuple[pa.Table | None, list[bytes], list[int]]:
    """Reports of polls before the given time in arrival order, and what stays held."""
    due, left, left_from = [], [], []
    for packed, first in zip(held, held_from):
        if first >= before:
            left.append(packed)
            left_from.append(first)
            continue
        reports = pa.ipc.open_stream(packed).read_all()
        at = reports["api_time"].to_numpy()
        waits = at >= before
        if waits.any():
            left.append(_packed(reports.filter(pa.array(waits))))
            left_from.append(int(at[waits].min()))
            reports = reports.filter(pa.array(~waits))
        due.append(reports)
    if not due:
        return None, left, left_from
    # A column can be empty in one part and filled in another.
    released = pa.concat_tables(due, promote_options="permissive") if len(due) > 1 else due[0]
    order = np.lexsort([released[c].to_numpy() for c in reversed(ARRIVAL)])
    return released.take(pa.array(order)), left, left_from


def _first_emissions(reports: pa.Table, keys: dict[int, int], key_ttl: int) -> list[int]:
    """Rows whose event time wasn't emitted in the ``key_ttl`` seconds before;
    ``keys`` goes on with them."""
    rows = []
    for i, (event, at) in enumerate(zip(reports["event_epoch"].to_numpy().tolist(), reports["api_time"].to_numpy().tolist())):
        if event not in keys or at - keys[event] >= key_ttl:
            keys[event] = at
            rows.append(i)
    return rows


def _rated(reports: pa.Table, last: tuple, ttl: int) -> tuple[pd.DataFrame, tuple]:
    """Adds the rates of each report against the one before, the first against ``last``
    (event time, speed, altitude and heading, each None if unknown).  Also returns the
    ``last`` of the reports that follow."""
    event = reports["event_epoch"].to_numpy()
    known = np.ones(len(event), bool)
    known[0] = last[0] is not None
    before = np.concatenate([[last[0] or 0], event[:-1]])
    dt = event - before
    live = known & (dt > 0) & (reports["api_time"].to_numpy() - before <= ttl)
    seconds = np.where(live, dt, 1)
    values = [reports[c].to_numpy().astype(np.float64) for c in ("velocity", "baro_altitude", "true_track")]
    speed, climb, turn = (
        now - np.concatenate([[np.nan if first is None else first], now[:-1]]) for now, first in zip(values, last[1:])
    )

    def rate(difference: np.ndarray) -> np.ndarray:
        return np.where(live & ~np.isnan(difference), difference / seconds, 0.0)

    added = [
        pa.array(before, mask=~known),
        pa.array(dt, mask=~known),
        *[rate(difference) for difference in (speed, climb, (turn + 180.0) % 360.0 - 180.0)],
        np.zeros(len(event), bool),
    ]
    rated = pa.table([*reports.select(HELD_COLUMNS[:-1]).columns, *added], OUTPUT_COLUMNS).to_pandas(use_threads=False)
    return rated, (int(event[-1]), *[None if np.isnan(now[-1]) else float(now[-1]) for now in values])


def advance(
    key,
    batches: Iterator[pd.DataFrame],
    state,
    key_ttl: int = KEY_TTL_SECONDS,
    ttl: int = STATE_TTL_SECONDS,
) -> Iterator[pd.DataFrame]:
    """Dedup and rate the reports of one aircraft in arrival order, once the
    watermark has passed their poll.

    A report is emitted unless its event time was last emitted less than
    ``key_ttl`` seconds of poll time earlier (suppressed repeats do not extend
    it).  Each emitted report is rated against the previous emitted one:
    zero rates without one, when ``dt <= 0`` or when the poll time is more
    than ``ttl`` seconds after the previous report's time; every emitted
    report becomes the next reference.

    A report whose poll the watermark had passed before it landed comes out at once
    with ``overdue`` set and without rates; it changes nothing else.

    When the watermark passes ``last + ttl`` the keys and values are freed.  The last
    report time stays, so that an aircraft's return tells its silence however long it
    was; that is one number per address.  ``event_epoch`` is the event time in epoch
    seconds.
    """
    event, velocity, altitude, track, key_events, key_emits, held, held_from = (
        state.get if state.exists else (None, None, None, None, [], [], [], [])
    )
    keys, held, held_from = dict(zip(key_events or [], key_emits or [])), list(held or []), list(held_from or [])
    now = state.getCurrentWatermarkMs() / 1000

    for reports in batches:
        at = reports["api_time"].to_numpy()
        late = at < now
        if late.any():
            overdue = reports[late].assign(
                prev_event=pd.NA, dt=pd.NA, acceleration=0.0, vertical_rate=0.0, turn_rate=0.0, overdue=True
            )
            yield overdue.astype({"prev_event": "Int64", "dt": "Int64"})[OUTPUT_COLUMNS]
            reports, at = reports[~late], at[~late]
        if len(at):
            held.append(_packed(pa.table([pa.array(reports[c].to_numpy(), from_pandas=True) for c in HELD_COLUMNS], HELD_COLUMNS)))
            held_from.append(int(at.min()))

    due, held, held_from = _release(held, held_from, now)
    if due is not None and (rows := _first_emissions(due, keys, key_ttl)):
        emitted, (event, velocity, altitude, track) = _rated(due.take(pa.array(rows)), (event, velocity, altitude, track), ttl)
        yield emitted

    # Later reports are of polls from the watermark on.
    keys = {e: at for e, at in keys.items() if now - at < key_ttl}
    if event is not None and now - event > ttl:
        velocity = altitude = track = None
    state.update((event, velocity, altitude, track, list(keys), list(keys.values()), held, held_from))
    wake = list(held_from)
    if keys:
        wake.append(max(keys.values()) + key_ttl)
    if velocity is not None or altitude is not None or track is not None:
        wake.append(event + ttl)
    if wake:
        # At the earliest once the watermark has moved.
        state.setTimeoutTimestamp(max(min(wake) * 1000, state.getCurrentWatermarkMs() + 1))


def aircraft_group(icao24: str) -> Column:
    """The group of an aircraft address."""
    return F.pmod(F.xxhash64(icao24), F.lit(AIRCRAFT_GROUPS))


class AircraftState:
    """The state of one aircraft inside its group's, as :func:`advance` uses it."""

    def __init__(self, watermark: int, value: tuple | None):
        self.exists, self.get, self.wake = value is not None, value, None
        self._watermark = watermark

    def update(self, value: tuple) -> None:
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at: int) -> None:
        self.wake = int(at)

    def getCurrentWatermarkMs(self) -> int:
        return self._watermark


def advance_group(
    key,
    batches: Iterator[pd.DataFrame],
    state,
    key_ttl: int = KEY_TTL_SECONDS,
    ttl: int = STATE_TTL_SECONDS,
) -> Iterator[pd.DataFrame]:
    """:func:`advance` for each aircraft of a group that has new reports or whose timeout
    the watermark has passed.  The others stay as they are."""
    now = state.getCurrentWatermarkMs()
    aircraft = {icao24: (wake, tuple(value)) for icao24, wake, *value in (state.get[0] if state.exists else [])}
    news = {icao24: [] for icao24, (wake, _) in aircraft.items() if wake is not None and wake < now}
    for reports in batches:
        for icao24, rows in reports.groupby("icao24", sort=False):
            news.setdefault(icao24, []).append(rows)

    emitted, overdue = [], []
    for icao24, frames in news.items():
        own = AircraftState(now, aircraft[icao24][1] if icao24 in aircraft else None)
        for out in advance((icao24,), iter(frames), own, key_ttl=key_ttl, ttl=ttl):
            (overdue if out["overdue"].iat[0] else emitted).append(out)
        aircraft[icao24] = own.wake, own.get
    for frames in (emitted, overdue):
        if frames:
            yield pd.concat(frames, ignore_index=True)

    state.update(([(icao24, wake, *value) for icao24, (wake, value) in aircraft.items()],))
    wakes = [wake for wake, _ in aircraft.values() if wake is not None]
    if wakes:
        state.setTimeoutTimestamp(max(min(wakes), now + 1))
