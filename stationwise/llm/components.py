"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.llm.common import staged


def _to_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node among them and itself."""
    smallest = (links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
                .withColumnRenamed("a", "node"))
    joined = links.join(smallest, F.col("a") == F.col("node"))
    if keep_larger:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node in ``links``.

    ``links`` has two columns of numbers. Large and small stars alternate until
    every node points at its root: each pass replaces a node's links by links to
    its smallest neighbour, so the graph keeps its components, never grows, and
    becomes flat after a few passes.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    pairs, before = staged(pairs, "links"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct())
        before = state
        both = pairs.union(pairs.select("b", "a"))
        larger = _to_smallest(both, keep_larger=True).distinct()
        pairs = staged(_to_smallest(larger, keep_larger=False).filter("a > b").distinct(), "links")
