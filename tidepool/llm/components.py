"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has columns a and b (each link once or more, either way round;
    null ends and links to itself count for nothing).  Returns node and
    component for every node but the smallest of each component.

    Every round points each node's larger neighbours at its smallest
    neighbour, then does the same for its smaller neighbours, until all nodes
    point at the smallest of their component.  The rounds grow with the
    logarithm of a component's diameter.  A node with very many links is
    reduced by partial minima and a join that Spark splits.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    pairs = stored(links.where(F.col("a") != F.col("b")).select(high, low).distinct(), "links")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        pairs = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = pairs.distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        near = pairs.join(least, "a")
        pairs = stored(near.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                           .unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
