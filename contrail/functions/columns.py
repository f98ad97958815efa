"""Scalar rules written as Spark column expressions.

Each function returns a ``Column`` so that the rule stays inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(time_position: ColumnOrName, poll_time: ColumnOrName) -> Column:
    """Report time as a TIMESTAMP: the measured position time unless it is
    NULL or 0, else the poll time (both epoch seconds)."""
    tp = _col(time_position)
    secs = F.when(tp.isNull() | (tp == 0), _col(poll_time)).otherwise(tp)
    return F.timestamp_seconds(secs)


def normalize_callsign(raw: ColumnOrName) -> Column:
    """NULL or '' become 'Unknown'; anything else loses leading and trailing
    white space, so an all-blank callsign becomes ''."""
    c = _col(raw)
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.isNull() | (c == ""), F.lit("Unknown")).otherwise(stripped)


def in_range(c: ColumnOrName, lo: float, hi: float, null_passes: bool) -> Column:
    """Inclusive range test; ``null_passes`` decides what a NULL gives."""
    c = _col(c)
    inside = c.between(lo, hi)
    return (c.isNull() | inside) if null_passes else (c.isNotNull() & inside)


def clip(c: ColumnOrName, lo: float, hi: float) -> Column:
    """Caps a value to [lo, hi]; NULL stays NULL (unlike greatest/least)."""
    c = _col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def heading_delta(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Shortest signed turn from ``previous`` to ``current`` in [-180, 180);
    0 when either heading is NULL.  A half turn is -180."""
    cur, prev = _col(current), _col(previous)
    wrapped = F.pmod(cur - prev + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    return F.coalesce(wrapped, F.lit(0.0))


def rate(current: ColumnOrName, previous: ColumnOrName, dt: ColumnOrName) -> Column:
    """(current - previous) / dt, or 0 when either value is NULL or dt <= 0."""
    dt = _col(dt)
    value = (_col(current) - _col(previous)) / dt.cast("double")
    return F.coalesce(F.when(dt > 0, value), F.lit(0.0))
