"""Column expressions: the scalar rules of the pipeline, all JVM-side."""

from contrail.functions.columns import (
    clip,
    event_time,
    heading_delta,
    in_range,
    normalize_callsign,
    rate,
)
