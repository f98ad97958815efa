"""Cutting and shuffling rows by their keys alone, so that wide rows stay in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.ranking import running_total


def first_rows(df: DataFrame, n: int, order: Sequence[str], flag: str) -> DataFrame:
    """Adds the boolean ``flag``: whether a row is among the first ``n`` in ``order``.

    Of rows that tie on the whole order at the cut, as many as fit are first.  The key
    at the cut is found column by column: rows are counted by the values of the first
    column, then, only where the cut falls, by those of the next.  So rows are neither
    sorted nor moved; what is sorted is one count for each value.
    """
    order, left, place = list(order), n, df.select(*order)
    cut: list[Column] = []
    for column in order:
        if left <= 0:
            break
        counts = running_total(place.groupBy(column).agg(F.count(F.lit(1)).alias("_rows")), [column], "_rows", "_upto")
        # As text and back, since a timestamp would reach Python in a time zone of its own.
        reached = counts.where(F.col("_upto") >= left).orderBy("_upto").select(F.col(column).cast("string").alias("value"), "_upto", "_rows")
        at = reached.first()
        if at is None:
            return df.withColumn(flag, F.lit(True))
        value = F.lit(at["value"]).cast(df.schema[column].dataType)
        cut.append(value.alias(column))
        place = place.where(F.col(column).eqNullSafe(value))
        left -= at["_upto"] - at["_rows"]
    if not cut:
        return df.withColumn(flag, F.lit(False))
    key, limit = F.struct(*order), F.struct(*cut)
    ties = place.count()
    if ties == left:
        return df.withColumn(flag, key <= limit)
    # Equal keys on both sides of the cut: only these few rows are numbered.
    number = F.row_number().over(Window.partitionBy(*order).orderBy(F.lit(1)))
    tied = df.where(key == limit).withColumn(flag, number <= left)
    return df.where(key != limit).withColumn(flag, key < limit).unionByName(tied)


#: Steps that always lead back into 1 to n for n up to 256; beyond, one step in sqrt(n)
#: leaves it, so that none of 10**18 rows needs more.
_STEPS = 17


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of row ``number`` (1 to n) in a random order that ``seed`` fixes.

    Numbers are written as a row and a column of an almost square grid of just over n
    cells.  Four times, one of the two moves on by a hash of the other, which can be
    undone, so no two numbers meet.  A number that ends outside 1 to n goes on from there.
    """
    high = max(1, int(n**0.5))
    low = -(-n // high)

    def moved(x: Column) -> Column:
        a, b = F.floor(x / low).cast("long"), F.pmod(x, F.lit(low))
        for turn in range(2):
            a = F.pmod(a + F.pmod(F.xxhash64(b, F.lit(seed), F.lit(2 * turn)), F.lit(high)), F.lit(high))
            b = F.pmod(b + F.pmod(F.xxhash64(a, F.lit(seed), F.lit(2 * turn + 1)), F.lit(low)), F.lit(low))
        return a * low + b

    first = moved((number - 1).cast("long"))
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), first, lambda x, _: F.when(x >= n, moved(x)).otherwise(x))
    return (walked + 1).cast("long")
