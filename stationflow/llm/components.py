"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.tables import store


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    Each round maps every node to its lowest neighbour and replaces the links by those
    between the images, until none is left.  A chain of any length shrinks by a constant
    share per round.  Nodes of one component, and only those, get the same number.
    """
    left = _distinct(links.select("a", "b"))
    steps = []
    while not left.isEmpty():
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = store(ends.groupBy("a").agg(F.min("b").alias("low"))
                    .select(F.col("a").alias("node"), F.least("a", "low").alias("component")), "lowest")
        steps.append(low)
        left = _distinct(
            left.join(low.select(F.col("node").alias("a"), F.col("component").alias("to_a")), "a")
            .join(low.select(F.col("node").alias("b"), F.col("component").alias("to_b")), "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("component"), F.col("component").alias("next"))
        found = (found.join(later, "component", "left")
                 .select("node", F.coalesce("next", "component").alias("component")))
    return found


def _distinct(links: DataFrame) -> DataFrame:
    return store(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .distinct(), "links")
