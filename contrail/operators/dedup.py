"""First arrival per aircraft report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ["api_time", "poll_id", "pos"]


def dedup_reports(
    reports: DataFrame,
    keys: Sequence[str] = ("icao24", "event_time"),
    arrival: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Keeps the earliest arriving row of each ``keys`` value.

    Written as a hash aggregation of ``min(struct(arrival..., row))`` rather
    than a ranking window: it combines map-side before the shuffle and the
    shuffle key is the fine-grained report key, so a busy aircraft spreads
    over many tasks.  Rows tying on the whole arrival order are copies of one
    delivery, so which one stands does not matter.  Run it after validation
    so that a rejected row never claims a key.
    """
    keys, arrival = list(keys), list(arrival)
    others = [c for c in reports.columns if c not in keys]
    packed = F.struct(
        *[F.col(c).alias(f"_a{i}") for i, c in enumerate(arrival)],
        *[F.col(c) for c in others],
    )
    first = reports.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in reports.columns])
