"""Small frames built by the tests."""

import datetime as dt

from contrail.schemas import POSITIONS_SCHEMA

T0 = dt.datetime(2026, 2, 1, 0, 0, 0)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def positions(spark, rows):
    """rows: dicts with any positions columns; the rest are NULL, seq is the
    row index unless given, icao24 defaults to 'abc123'."""
    full = []
    for i, r in enumerate(rows):
        rec = {f: None for f in POSITIONS_SCHEMA.fieldNames()}
        rec.update({"seq": i, "icao24": "abc123", "acceleration": 0.0, "turn_rate": 0.0, "vertical_rate": 0.0,
                    "lat": 1.0, "lon": 2.0, "callsign": "X", "api_time": 0, "source_file": "f"})
        rec.update(r)
        if isinstance(rec["timestamp"], (int, float)):
            rec["timestamp"] = ts(rec["timestamp"])
        full.append(tuple(rec[f] for f in POSITIONS_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, POSITIONS_SCHEMA)
