"""Cuts, shuffles, quantiles and densities that move keys or counts instead of rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators.ordering import first_rows, permuted


@pytest.mark.parametrize("n", [0, 1, 7, 24, 25, 26, 59, 60, 99])
def test_first_rows_are_those_of_a_sort(spark, n):
    draw = random.Random(n)
    rows = [(draw.choice("ab"), draw.choice([None, 1, 2]), dt.datetime(2026, 3, 29, draw.randrange(4), 30), [0.0]) for _ in range(60)]
    df = spark.createDataFrame(rows, "k string, s long, t timestamp, wide array<double>")
    out = first_rows(df, n, ["k", "s", "t"], "first")
    key = lambda r: (r[0], r[1] is not None, r[1] or 0, r[2])
    first = [r[:3] for r in out.collect() if r["first"]]
    assert sorted(map(key, first)) == sorted(map(key, rows))[:n] and out.count() == 60


@pytest.mark.parametrize("n", [*range(1, 20), 256, 257, 10_007])
def test_permuted_gives_each_place_once(spark, n):
    place = permuted(F.col("id") + 1, n, 42)
    got = [r[0] for r in spark.range(n).select(place).collect()]
    assert sorted(got) == list(range(1, n + 1))
    if n > 250:
        other = [r[0] for r in spark.range(n).select(permuted(F.col("id") + 1, n, 43)).collect()]
        steps = np.diff(got)
        assert other != got and len(set(steps)) > n / 4  # no regular pattern
