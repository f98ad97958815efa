"""Mixing of sources by temperature.

Source shares are raised to an exponent between 0 (all sources alike) and 1
(as they come) and made to sum to one again.  The exponent is the one that
meets a target entropy, or the smallest at which no source repeats too often.
The mix is made of whole passes over each source and a part of one more, which
takes whole blocks of a random permutation until its token budget is used up.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import stored

BLOCK_TOKENS = 1_000_000
#: Each pass over the source totals narrows the exponent to one part of so many.
PARTS, PASSES = 32, 3


def token_count(text: Column) -> Column:
    """Words of a text, and one token for its end."""
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + F.lit(1)


def exponent(totals: DataFrame, budget: float, entropy: float | None, most_repeats: float | None) -> float:
    """The exponent for (source, tokens) that meets ``entropy`` (in nats), else
    the smallest that reads no source over ``most_repeats`` times.

    Entropy and repeats both fall as the exponent grows.  Where no exponent
    from 0 to 1 meets the target, the nearest end is returned.
    """
    low, high = 0.0, 1.0
    total = totals.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("tokens") / F.lit(float(total))
    for _ in range(PASSES):
        step = (high - low) / PARTS
        steps = F.explode(F.sequence(F.lit(0), F.lit(PARTS))).alias("i")
        each = totals.select(share.alias("p"), steps).withColumn("e", F.lit(low) + F.col("i") * step)
        power = F.pow("p", "e")
        rows = each.groupBy("i").agg(
            F.sum(power).alias("sum"), F.sum(power * F.ln("p")).alias("logs"), F.max(power / F.col("p")).alias("most"), F.first("e").alias("e")
        ).orderBy("i").collect()  # PARTS + 1 rows
        if entropy is not None:
            over = [r["i"] for r in rows if log(r["sum"]) - r["e"] * r["logs"] / r["sum"] > entropy]
        else:
            over = [r["i"] for r in rows if budget / total * r["most"] / r["sum"] > most_repeats]
        last = max(over, default=-1)
        if last < 0:
            return low
        if last == PARTS:
            return high
        low, high = low + last * step, low + (last + 1) * step
    return high


def mix_sources(
    docs: DataFrame,
    source_col: str = "source",
    text_col: str = "text",
    entropy: float | None = None,
    most_repeats: float = 4.0,
    budget: int | None = None,
    seed: int = 7,
) -> DataFrame:
    """The rows of ``docs`` in the mix, once for each time that they are read,
    with ``mix_pass`` (from 1) added.  Sort by ``mix_pass`` and a hash to read it.

    ``budget`` is the number of tokens to read, by default as many as ``docs``
    has.  A null source is a source of its own.  Each source stays within its
    part of the budget, by less than one text.
    """
    kept = docs.columns
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
        token_count(F.col(text_col)).cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), *kept).alias("hash"),
    )
    totals = stored(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "totals")
    total = totals.agg(F.sum("tokens")).first()[0] or 1
    budget = budget or total
    e = exponent(totals, budget, entropy, most_repeats)
    power = F.pow(F.col("tokens") / float(total), F.lit(e))
    norm = totals.agg(F.sum(power)).first()[0] or 1.0
    part = F.col("share") / F.col("tokens")
    plan = totals.withColumn("share", power / norm * budget).select(
        "source",
        F.floor(part + 1e-9).cast("int").alias("passes"),
        (F.col("share") - F.floor(part + 1e-9) * F.col("tokens")).alias("rest"),
        F.ceil(F.col("tokens") / BLOCK_TOKENS).alias("blocks"),
    )
    dealt = rows.join(plan, "source").withColumn("block", F.pmod("hash", "blocks"))
    upto = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = dealt.groupBy("source", "block", "passes", "rest").agg(F.sum("tokens").alias("size"))
    left = F.col("rest") - F.coalesce(F.sum("size").over(upto), F.lit(0))
    blocks = stored(blocks.select("source", "block", "passes", left.alias("left"), "size"), "blocks")

    placed = rows.join(plan.select("source", "blocks"), "source").withColumn("block", F.pmod("hash", "blocks"))
    placed = placed.drop("blocks").join(blocks, ["source", "block"])
    cut = (F.col("left") > 0) & (F.col("left") < F.col("size"))
    whole = placed.where(~cut).withColumn("reads", F.col("passes") + (F.col("left") >= F.col("size")).cast("int"))
    # One block of each source is cut within, between two texts.
    within = Window.partitionBy("source").orderBy("hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partly = placed.where(cut).withColumn("reads", F.col("passes") + (F.sum("tokens").over(within) <= F.col("left")).cast("int"))
    reads = whole.select("row", "reads").unionAll(partly.select("row", "reads")).where("reads > 0")
    return reads.select("row.*", F.explode(F.sequence(F.lit(1), F.col("reads"))).alias("mix_pass"))
