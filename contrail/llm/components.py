"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) to (node, component), the smallest node that
    ``node`` reaches; nodes without links are absent.

    Each round every node moves to whichever of itself and its neighbours
    comes first in a fixed random order, and the links move along.  That
    shrinks chains as well as stars, so the number of rounds grows with the
    logarithm of the largest component.  A node's neighbours are only ever
    reduced to one, never gathered.
    """
    links = stored(links.where("a != b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        ends = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("node"))
        moves = stored(
            ends.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("m")).select(
                "node", F.least("m", order("node"))["node"].alias("to")
            ),
            "moves",
        )
        if labels is None:
            labels = moves.select("node", F.col("to").alias("label"))
        else:
            step = moves.select(F.col("node").alias("label"), "to")
            labels = labels.join(step, "label", "left").select("node", F.coalesce("to", "label").alias("label"))
        labels = stored(labels, "labels")
        at = lambda c, to: moves.select(F.col("node").alias(c), F.col("to").alias(to))
        links = stored(
            links.join(at("a", "x"), "a").join(at("b", "y"), "b").where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links",
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
