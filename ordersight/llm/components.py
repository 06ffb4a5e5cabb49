"""Connected components of a graph whose links are spread over the cluster.

Stars are contracted in turns: every node hands its larger neighbours to the smallest one it
knows, then all of its smaller ones. Each turn only groups and joins links, so no component
has to fit in one task, and a node with very many links is pre-aggregated. The number of
turns grows with the logarithm of a component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.sources.outputs import materialize


def _shrink(links: DataFrame) -> DataFrame:
    """One turn over links (a, b) with a > b, each pointing to a smaller node."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node: rows of (``node``, ``component``).

    Links have no direction; links of a node to itself, and links with a null end, count for
    nothing. A component's smallest node is not listed, nor are nodes without links.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("apart"))
    links = materialize(links.where("apart").select("a", "b").distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        links = materialize(_shrink(links), "links")
